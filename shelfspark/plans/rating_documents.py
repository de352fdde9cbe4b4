"""Nested rating and to-read documents, one per user or per book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.ratings import (ratings_by_book, ratings_by_book_bucketed,
                                          ratings_by_user)
from shelfspark.sources.sinks import write_documents
from shelfspark.sources.tables import read_table


def user_rating_documents(spark: SparkSession, base_dir: str, output: str | None = None,
                          mode: str = "append") -> DataFrame:
    """Every vote nested under its user: ``{id_utente, ratings: [{id_goodreadBook, vote}]}``.

    Votes are kept as stored (nulls, odd values and repeats included), so
    exploding the arrays gives back the ratings table. With ``output`` the
    documents are written as JSON Lines (``mode='overwrite'`` for reruns).
    """
    ratings = read_table(spark, base_dir, "ratings").select("user_id", "book_id", "rating")
    docs = ratings_by_user(ratings)
    if output:
        write_documents(docs, output, mode=mode)
    return docs


USER_RATING_DOCUMENTS_SQL = """
SELECT user_id AS id_utente,
       list({'id_goodreadBook': book_id, 'vote': rating}
            ORDER BY book_id ASC NULLS FIRST, rating ASC NULLS FIRST) AS ratings
FROM ratings GROUP BY user_id
"""


def book_rating_documents(spark: SparkSession, base_dir: str, output: str | None = None,
                          mode: str = "append") -> DataFrame:
    """Every vote nested under its book: ``{goodreads_book_id, ratings: [{id_user, vote}]}``.

    The most voted book becomes one large document; see
    :func:`book_rating_documents_bucketed` for the bounded variant.
    """
    ratings = read_table(spark, base_dir, "ratings").select("user_id", "book_id", "rating")
    docs = ratings_by_book(ratings)
    if output:
        write_documents(docs, output, mode=mode)
    return docs


BOOK_RATING_DOCUMENTS_SQL = """
SELECT book_id AS goodreads_book_id,
       list({'id_user': user_id, 'vote': rating}
            ORDER BY user_id ASC NULLS FIRST, rating ASC NULLS FIRST) AS ratings
FROM ratings WHERE book_id IS NOT NULL GROUP BY book_id
"""


def book_rating_documents_bucketed(spark: SparkSession, base_dir: str, buckets: int = 16,
                                   output: str | None = None, mode: str = "append") -> DataFrame:
    """Per-book rating documents split into at most ``buckets`` parts by a hash
    of (book, user), so no single document or task holds a hot book whole."""
    ratings = read_table(spark, base_dir, "ratings").select("user_id", "book_id", "rating")
    docs = ratings_by_book_bucketed(ratings, buckets).withColumn("bucket", F.col("bucket").cast("bigint"))
    docs = docs.select("goodreads_book_id", "bucket", "ratings")
    if output:
        write_documents(docs, output, mode=mode)
    return docs


def to_read_documents(spark: SparkSession, base_dir: str, output: str | None = None,
                      mode: str = "append") -> DataFrame:
    """Each user's to-read list as one document: the book ids (repeats kept,
    ascending), the list length and the number of distinct books."""
    to_read = read_table(spark, base_dir, "to_read")
    docs = (to_read.groupBy("user_id")
            .agg(F.sort_array(F.collect_list("book_id")).alias("book_ids"),
                 F.count(F.lit(1)).alias("n_entries"),
                 F.count_distinct("book_id").alias("n_books")))
    if output:
        write_documents(docs, output, mode=mode)
    return docs


TO_READ_DOCUMENTS_SQL = """
SELECT user_id, list(book_id ORDER BY book_id) AS book_ids,
       count(*) AS n_entries, count(DISTINCT book_id) AS n_books
FROM to_read GROUP BY user_id
"""

