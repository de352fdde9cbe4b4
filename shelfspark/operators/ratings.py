"""Rating profiles, summaries and clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.ratings import invalid_reason, is_valid_vote, utc_month
from shelfspark.operators.nesting import bucket_of, nest_sorted
from shelfspark.operators.projection import project_rename


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """One document per user listing every ``{id_goodreadBook, vote}`` as stored."""
    renamed = project_rename(ratings, {"user_id": "id_utente", "book_id": "book_id", "rating": "rating"})
    return nest_sorted(renamed, "id_utente", {"id_goodreadBook": "book_id", "vote": "rating"}, "ratings")


def ratings_by_book(ratings: DataFrame) -> DataFrame:
    """One document per book listing every ``{id_user, vote}`` as stored.

    The book id keeps the name ``goodreads_book_id`` used by the document
    store, although it is the catalogue id of the ratings table.
    """
    return nest_sorted(ratings.where(F.col("book_id").isNotNull())
                       .withColumnRenamed("book_id", "goodreads_book_id"),
                       "goodreads_book_id", {"id_user": "user_id", "vote": "rating"}, "ratings")


def ratings_by_book_bucketed(ratings: DataFrame, buckets: int = 16) -> DataFrame:
    """Per-book documents split into at most ``buckets`` parts.

    A vote's bucket is a hash of (book, user), so one user's votes on a book
    share a bucket, and the most voted book is spread over ``buckets`` rows and
    tasks instead of one.
    """
    keyed = (ratings.where(F.col("book_id").isNotNull())
             .withColumn("bucket", bucket_of("book_id", "user_id", buckets=buckets))
             .withColumnRenamed("book_id", "goodreads_book_id"))
    return nest_sorted(keyed, ["goodreads_book_id", "bucket"],
                       {"id_user": "user_id", "vote": "rating"}, "ratings")


def valid_votes(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_valid_vote())


def latest_vote_per_pair(ratings: DataFrame) -> DataFrame:
    """Each user's current valid vote per book, with the number of valid votes.

    The current vote has the latest ``rated_at`` (null oldest), then the
    highest rating. ``max_by`` over an ordering struct keeps this a single
    partial-then-final aggregation.
    """
    valid = valid_votes(ratings)
    order = F.struct(F.col("rated_at").isNotNull().alias("has_time"),
                     F.col("rated_at"), F.col("rating"))
    return (valid.groupBy("user_id", "book_id")
            .agg(F.max_by(F.struct("rating", "rated_at"), order).alias("cur"),
                 F.count(F.lit(1)).alias("n_votes"))
            .select("user_id", "book_id", F.col("cur.rating").alias("rating"),
                    F.col("cur.rated_at").alias("rated_at"), "n_votes"))


def rating_stats_by(ratings: DataFrame, key: str) -> DataFrame:
    """Row and vote counts, distinct voters and the rating histogram per key."""
    valid = is_valid_vote()
    return (ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("n_raters"),
        F.avg(F.when(valid, F.col("rating"))).alias("mean_rating"),
        *[F.count(F.when(valid & (F.col("rating") == v), 1)).alias(f"n_{v}") for v in range(1, 6)]))


def votes_by_label(ratings: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``(user_id, book_id, label, rating)``: valid votes, once for each of their book's ``labels(book_id, label)``.

    Rows are dealt out by user, so counts per user and label need no further shuffle. Votes
    travel with a list of labels and become a row per label only there. Books are the side
    held in memory, as the votes on a much-read book may be too many to sort. A fixed number of
    partitions, as votes take far more room in memory than their size in a shuffle suggests.
    """
    listed = labels.groupBy("book_id").agg(F.collect_list(label).alias("_labels"))
    partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (valid_votes(ratings).select("user_id", "book_id", "rating").join(listed.hint("shuffle_hash"), "book_id")
            .repartition(partitions, "user_id")
            .select("user_id", "book_id", F.explode("_labels").alias(label), "rating"))


def with_rejection_reason(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Ratings rows with ``reason``: the first failing check, null if usable.

    The catalogue check is a left join against the distinct book ids; the id
    list is a tiny fraction of the ratings and Catalyst broadcasts it when its
    measured size allows, shuffling otherwise.
    """
    known = books.select("book_id").distinct().withColumn("_known", F.lit(True))
    joined = ratings.join(known, "book_id", "left")
    return joined.select("user_id", "book_id", "rating", "rated_at",
                         invalid_reason(F.coalesce(F.col("_known"), F.lit(False))).alias("reason"))


def usable_ratings(ratings: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into (kept rows without exact repeats, with rated_month;
    rejected rows with their reason)."""
    checked = with_rejection_reason(ratings, books)
    rejected = checked.where(F.col("reason").isNotNull())
    # Repeats go first: after the join, all votes on one book would be compared in one task.
    distinct = ratings.dropDuplicates(["user_id", "book_id", "rating", "rated_at"])
    kept = (with_rejection_reason(distinct, books).where(F.col("reason").isNull()).drop("reason")
            .withColumn("rated_month", utc_month("rated_at")))
    return kept, rejected


def ranked_by(df: DataFrame, value: str, n: int, descending: bool = True) -> DataFrame:
    """Keep rows whose rank (1 + rows with a strictly better value) is at most n.

    The global rank needs one ordered pass; Catalyst's window group limit cuts
    each partition to its best rows before the single-partition window, so
    only about n rows per input partition reach it.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.orderBy(order)
    return df.withColumn("rank", F.rank().over(w).cast("bigint")).where(F.col("rank") <= n)
