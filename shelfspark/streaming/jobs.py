"""Streaming jobs over the ratings, bookseller page and place feeds.

Every ``start_*`` function takes a streaming DataFrame and output locations
and returns the running query; the job functions of ``(spark, base_dir)`` run
the stream over the stored table to completion (``availableNow``) in a fresh
folder under the session's checkpoint root and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfspark.config import new_run_dir
from shelfspark.functions.genres import FOUND, NO_GENRE, THROTTLED
from shelfspark.functions.ratings import is_valid_vote
from shelfspark.operators import pages as page_ops
from shelfspark.operators.places import PLACE_FIELDS, current_order_key
from shelfspark.operators.ratings import with_rejection_reason
from shelfspark.plans.pages import PAGE_OUTCOMES_CTE
from shelfspark.functions.ratings import utc_month
from shelfspark.sources.tables import read_table, stream_table
from shelfspark.streaming.upsert import read_current, run_upsert_stream

BOOK_COUNTS_SCHEMA = T.StructType([
    T.StructField("book_id", T.LongType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_valid", T.LongType()), T.StructField("sum_rating", T.LongType())])


def start_book_counts(ratings: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running rows, valid votes and vote sum per book; each batch upserts the
    books it touched with their new totals."""
    valid = is_valid_vote()
    counts = (ratings.where(F.col("book_id").isNotNull()).groupBy("book_id")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(valid, 1)).alias("n_valid"),
                   F.coalesce(F.sum(F.when(valid, F.col("rating"))), F.lit(0)).alias("sum_rating")))
    return run_upsert_stream(counts, target, checkpoint, **kw)


def read_book_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, ["book_id"], BOOK_COUNTS_SCHEMA)


def rating_stream_book_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running vote counts per book, computed by streaming the ratings table."""
    work = work_dir or new_run_dir(spark, "rating_stream_book_counts")
    start_book_counts(stream_table(spark, base_dir, "ratings"), f"{work}/table",
                      f"{work}/checkpoint").awaitTermination()
    return read_book_counts(spark, f"{work}/table")


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("user_id", T.LongType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_valid", T.LongType())])


def start_hourly_counts(ratings: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Rows and valid votes per (hour of ``rated_at``, user). Windows follow the
    voting time, not arrival, and have no watermark, so a late row still
    counts in its own hour. Keeping the user in the key makes distinct users
    per hour exact and additive across batches."""
    hours = (ratings.where(F.col("rated_at").isNotNull())
             .groupBy(F.window("rated_at", "1 hour").start.alias("window_start"), "user_id")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(is_valid_vote(), 1)).alias("n_valid")))
    return run_upsert_stream(hours, target, checkpoint, **kw)


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    per_user = read_current(spark, target, ["window_start", "user_id"], HOURLY_SCHEMA)
    return per_user.groupBy("window_start").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_valid").alias("n_valid"),
        F.count(F.lit(1)).alias("n_users"))


def rating_stream_hourly_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Votes per UTC hour of voting time, late rows included, computed by
    streaming the ratings table."""
    work = work_dir or new_run_dir(spark, "rating_stream_hourly_counts")
    start_hourly_counts(stream_table(spark, base_dir, "ratings"), f"{work}/table",
                        f"{work}/checkpoint").awaitTermination()
    return read_hourly_counts(spark, f"{work}/table")


USER_DOCS_SCHEMA = T.StructType([
    T.StructField("id_utente", T.LongType()),
    T.StructField("ratings", T.ArrayType(T.StructType([
        T.StructField("id_goodreadBook", T.LongType()), T.StructField("vote", T.LongType())])))])


_NO_TIME = -(1 << 63)       # before every stored time


def start_user_documents(ratings: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per-user documents holding each book's current vote.

    The state store keeps each user's different votes, so an older vote arriving late never
    replaces a newer one (latest ``rated_at``, then highest rating). A batch reads and writes
    only the state and the documents of the users it touches, however much came before it.
    """
    time = F.coalesce(F.unix_micros("rated_at"), F.lit(_NO_TIME)).alias("time")
    votes = (ratings.where(is_valid_vote()).groupBy("user_id")
             .agg(F.sort_array(F.collect_set(F.struct("book_id", time, "rating"))).alias("votes")))
    last_of_book = F.filter("votes", lambda vote, i: ~vote["book_id"].eqNullSafe(F.get("votes", i + 1)["book_id"]))
    documents = votes.select(F.col("user_id").alias("id_utente"), F.transform(last_of_book, lambda vote: F.struct(
        vote["book_id"].alias("id_goodreadBook"), vote["rating"].alias("vote"))).alias("ratings"))
    return run_upsert_stream(documents, target, checkpoint, **kw)


def read_user_documents(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, ["id_utente"], USER_DOCS_SCHEMA)


def user_documents_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-user rating documents maintained from a stream of votes."""
    work = work_dir or new_run_dir(spark, "user_documents_upsert")
    start_user_documents(stream_table(spark, base_dir, "ratings"), f"{work}/table",
                         f"{work}/checkpoint").awaitTermination()
    return read_user_documents(spark, f"{work}/table")


def start_ratings_ingest(ratings: DataFrame, books: DataFrame, kept_path: str, quarantine_path: str,
                         checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Validate streamed ratings against the catalogue (a stream-static join).

    Rejected rows go to the quarantine table with their reason; usable rows
    are de-duplicated across batches by the state store and appended to a
    table partitioned by ``rated_month``. Both use Spark's file sink, whose
    commit log makes every batch land exactly once across restarts.
    """
    checked = with_rejection_reason(ratings, books)
    kept = (checked.where(F.col("reason").isNull()).drop("reason")
            .dropDuplicates(["user_id", "book_id", "rating", "rated_at"])
            .withColumn("rated_month", utc_month("rated_at")))
    rejected = checked.where(F.col("reason").isNotNull())

    def start(df, path, name, partition=None):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{checkpoint}/{name}"))
        if partition:
            w = w.partitionBy(partition)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start(path)

    return [start(kept, kept_path, "kept", "rated_month"), start(rejected, quarantine_path, "quarantine")]


def ratings_stream_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Usable ratings stored once each, by streaming the ratings table."""
    work = work_dir or new_run_dir(spark, "ratings_stream_ingest")
    books = read_table(spark, base_dir, "books").select("book_id")
    for q in start_ratings_ingest(stream_table(spark, base_dir, "ratings"), books, f"{work}/kept",
                                  f"{work}/quarantine", f"{work}/checkpoint"):
        q.awaitTermination()
    return spark.read.parquet(f"{work}/kept").select("user_id", "book_id", "rating", "rated_at",
                                                      "rated_month")


SETTLED_SCHEMA = T.StructType([
    T.StructField("isbn", T.StringType()), T.StructField("attempt", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("genre", T.StringType())])


def start_page_settlement(pages: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Settle each ISBN as its stored responses arrive: the answered page
    with the lowest attempt wins, whenever it arrives."""
    outcomes = page_ops.page_outcomes(pages).where(F.col("status") != THROTTLED)
    settled = (outcomes.groupBy("isbn")
               .agg(F.min_by(F.struct("attempt", "status", "genre"), F.col("attempt")).alias("s"))
               .select("isbn", F.col("s.attempt").alias("attempt"), F.col("s.status").alias("status"),
                       F.when(F.col("s.status") == FOUND, F.col("s.genre"))
                       .otherwise(F.lit(NO_GENRE)).alias("genre")))
    return run_upsert_stream(settled, target, checkpoint, **kw)


def read_settlement(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, ["isbn"], SETTLED_SCHEMA)


def page_stream_settlement(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each ISBN's settled genre, by streaming the stored bookseller pages."""
    work = work_dir or new_run_dir(spark, "page_stream_settlement")
    start_page_settlement(stream_table(spark, base_dir, "book_pages"), f"{work}/table",
                          f"{work}/checkpoint").awaitTermination()
    return read_settlement(spark, f"{work}/table")


PLACE_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
    T.StructField("types", T.ArrayType(T.StringType())), T.StructField("updated_at", T.TimestampType())])


def start_place_merge(places: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep each place's current snapshot as the feed streams in; a snapshot
    older than the stored one never replaces it, and ties resolve by the
    same order as the batch job."""
    row = F.struct(*PLACE_FIELDS)
    current = (places.groupBy("place_id").agg(F.min_by(row, current_order_key()).alias("cur"))
               .select("place_id", *[F.col(f"cur.{f}").alias(f) for f in PLACE_FIELDS]))
    return run_upsert_stream(current, target, checkpoint, **kw)


def read_places(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, ["place_id"], PLACE_SCHEMA)


def place_snapshot_merge(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current row of each place, by streaming the place feed into a keyed table."""
    work = work_dir or new_run_dir(spark, "place_snapshot_merge")
    start_place_merge(stream_table(spark, base_dir, "places"), f"{work}/table",
                      f"{work}/checkpoint").awaitTermination()
    return read_places(spark, f"{work}/table")


RATING_STREAM_BOOK_COUNTS_SQL = """
SELECT book_id, count(*) AS n_rows,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
       CAST(coalesce(sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5), 0) AS BIGINT) AS sum_rating
FROM ratings WHERE book_id IS NOT NULL GROUP BY book_id
"""

RATING_STREAM_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', rated_at) AS window_start, count(*) AS n_rows,
       count(*) FILTER (WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5) AS n_valid,
       count(DISTINCT user_id) AS n_users
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""

USER_DOCUMENTS_UPSERT_SQL = """
WITH cur AS (SELECT user_id, book_id,
                    arg_max(rating, (rated_at IS NOT NULL, rated_at, rating)) AS vote
             FROM ratings WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5
             GROUP BY user_id, book_id)
SELECT user_id AS id_utente, list({'id_goodreadBook': book_id, 'vote': vote} ORDER BY book_id) AS ratings
FROM cur GROUP BY user_id
"""

RATINGS_STREAM_INGEST_SQL = """
SELECT DISTINCT user_id, book_id, rating, rated_at,
       CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS rated_month
FROM ratings r
WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5
  AND EXISTS (SELECT 1 FROM books b WHERE b.book_id = r.book_id)
"""

PLACE_SNAPSHOT_MERGE_SQL = """
WITH cur AS (
  SELECT place_id, arg_min((name, lat, lng, types, updated_at),
           (-epoch_us(updated_at), lat IS NULL OR lng IS NULL, name, lat IS NULL, lat, lng IS NULL, lng)) AS c
  FROM places GROUP BY place_id)
SELECT place_id, c[1] AS name, c[2] AS lat, c[3] AS lng, c[4] AS types, c[5] AS updated_at FROM cur
"""


PAGE_STREAM_SETTLEMENT_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT isbn, attempt, status, CASE WHEN status = 'found' THEN genre ELSE 'NA' END AS genre
FROM settled_outcomes
"""
