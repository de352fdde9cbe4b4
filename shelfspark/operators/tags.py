"""Tag joins, per-book ranking and tag-based nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.nesting import nest_sorted


def name_tags(book_tags: DataFrame, tags: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``tag_name`` by ``tag_id``: ``left`` keeps unknown tags with a null
    name, ``inner`` drops them. A tag id listed twice in ``tags`` matches twice.

    ``tags`` is a small vocabulary; Catalyst broadcasts it when its measured
    size is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    return book_tags.join(tags.select("tag_id", "tag_name"), "tag_id", how)


def filter_tag_names(df: DataFrame, names=("fiction", "biography")) -> DataFrame:
    """Keep rows whose tag name is exactly one of ``names`` (case and spaces matter)."""
    return df.where(F.col("tag_name").isin(*names))


def rank_tags(book_tags: DataFrame) -> DataFrame:
    """``rank`` of each row within its book by ``count`` descending; ties share
    a rank and leave gaps."""
    w = Window.partitionBy("goodreads_book_id").orderBy(F.col("count").desc())
    return book_tags.withColumn("rank", F.rank().over(w).cast("bigint"))


def top_ranked_tags(book_tags: DataFrame, n: int = 10) -> DataFrame:
    """Rows with rank <= n. Catalyst turns rank-then-filter into a window group
    limit applied before and after the shuffle, so only each book's best rows
    are moved."""
    return rank_tags(book_tags).where(F.col("rank") <= n)


def top_tags_per_book(book_tags: DataFrame, tags: DataFrame, n: int = 10) -> DataFrame:
    """Each book's top-``n`` tags, ties included, named after the cut: an
    unknown tag keeps its slot and then drops out."""
    kept = top_ranked_tags(book_tags, n).select("goodreads_book_id", "tag_id")
    return name_tags(kept, tags, "inner").select("goodreads_book_id", "tag_id", "tag_name")


def top_tag_ids(book_tags: DataFrame, n: int = 10) -> DataFrame:
    """Distinct (book, tag_id) among each book's top-``n`` rows, unknown tags included."""
    return top_ranked_tags(book_tags, n).select("goodreads_book_id", "tag_id").distinct()


def tags_by_book(book_tags: DataFrame, tags: DataFrame,
                 names=("fiction", "biography")) -> DataFrame:
    """Books' tag counts for the named tags as one document per book:
    ``{gr_id, data: [{tag_id, count, tag_name}]}``.

    The name filter reaches the ``tags`` scan before the join, and the
    outer join becomes an inner one since a null name never passes it.
    """
    named = filter_tag_names(name_tags(book_tags, tags, "left"), names)
    return nest_sorted(named.withColumnRenamed("goodreads_book_id", "gr_id"), "gr_id",
                       {"tag_id": "tag_id", "count": "count", "tag_name": "tag_name"}, "data")


def tag_popularity(top_tags: DataFrame) -> DataFrame:
    """How many top-tag rows carry each tag name, most frequent first."""
    return (top_tags.groupBy("tag_name").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("tag_name").asc_nulls_first()))
