"""Bookseller page jobs: classify stored responses, parse breadcrumbs,
settle each ISBN's retry loop and attach genres to books and export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.genres import (FOUND, NO_GENRE, NOT_FOUND, THROTTLED, classify_page,
                                         genre_from_nodes)
from shelfspark.functions.html import breadcrumb_udf, has_path_list_candidate

NO_ISBN, PENDING = "no_isbn", "pending"


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``status``: found, throttled or not_found."""
    return pages.withColumn("status", classify_page("html"))


def with_breadcrumbs(pages: DataFrame, only: Column | None = None) -> DataFrame:
    """Add ``bc``: the parsed breadcrumb list (``has_list``, ``nodes``,
    ``subjects``, ``subject_ids``).

    Only rows passing the JVM pre-filter (and ``only``, when given) are sent to
    the Python parser; the rest get an empty result without leaving the JVM.
    The parser gets null instead of the others' HTML, so one scan serves all.
    """
    candidate = F.coalesce(has_path_list_candidate("html"), F.lit(False))
    if only is not None:
        candidate = candidate & F.coalesce(only, F.lit(False))
    return pages.withColumn("bc", breadcrumb_udf()(F.when(candidate, F.col("html"))))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Per stored response: isbn, attempt, fetched_at, status and, for found
    pages, genre and subject labels. Runs without a shuffle and drops the
    HTML, so later steps only move short strings."""
    classified = classify_pages(pages)
    parsed = with_breadcrumbs(classified, F.col("status") == FOUND)
    found = F.col("status") == FOUND
    return parsed.select(
        "isbn", "attempt", "fetched_at", "status",
        F.when(found, genre_from_nodes(F.col("bc.nodes"))).alias("genre"),
        F.when(found, F.col("bc.subjects")).alias("subjects"))


def settle(outcomes: DataFrame) -> DataFrame:
    """The response that ended each ISBN's retry loop: the lowest attempt
    that was not throttled. ISBNs with only throttle pages have no row.
    A partial-then-final ``min_by`` aggregation over short columns."""
    answered = outcomes.where(F.col("status") != THROTTLED)
    payload = F.struct(*[c for c in answered.columns if c != "isbn"])
    return (answered.groupBy("isbn").agg(F.min_by(payload, F.col("attempt")).alias("s"))
            .select("isbn", "s.*"))


def attach_settled(records: DataFrame, isbn: str, settled: DataFrame) -> DataFrame:
    """Left-join records to settled answers by exact ISBN text and derive
    ``status`` and ``genre``. Records without an ISBN skip the join (so null
    keys never pile up in one partition) and get ``no_isbn``."""
    has_isbn = F.col(isbn).isNotNull() & (F.col(isbn) != "")
    answers = settled.select(F.col("isbn").alias("_s_isbn"), F.col("status").alias("_s_status"),
                             F.col("genre").alias("_s_genre"))
    with_isbn = records.where(has_isbn).join(answers, F.col(isbn) == F.col("_s_isbn"), "left")
    with_isbn = with_isbn.select(
        *records.columns,
        F.coalesce(F.col("_s_status"), F.lit(PENDING)).alias("status"),
        F.when(F.col("_s_status") == FOUND, F.col("_s_genre")).otherwise(F.lit(NO_GENRE)).alias("genre"))
    without = records.where(~F.coalesce(has_isbn, F.lit(False))).select(
        *records.columns, F.lit(NO_ISBN).alias("status"), F.lit(NO_GENRE).alias("genre"))
    return with_isbn.unionByName(without)


def line_isbn(line: str | Column = "line", index: int = 4) -> Column:
    """The tab-separated field at ``index`` exactly as written; null when the
    line is shorter or the field is empty."""
    line = F.col(line) if isinstance(line, str) else line
    field = F.get(F.split(line, "\t"), index)
    return F.when(field != "", field)


def genre_segments(books_with_genre: DataFrame) -> DataFrame:
    """(book_id, genre) for each distinct non-empty comma segment of found books."""
    found = books_with_genre.where(F.col("status") == FOUND)
    return (found.select("book_id", F.explode(F.split("genre", ",")).alias("genre"))
            .where(F.col("genre") != "").distinct())


__all__ = ["FOUND", "NOT_FOUND", "THROTTLED", "NO_ISBN", "PENDING", "classify_pages",
           "with_breadcrumbs", "page_outcomes", "settle", "attach_settled", "line_isbn",
           "genre_segments"]
