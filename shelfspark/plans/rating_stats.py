"""Summaries, validation and clean-up of the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.ratings import is_valid_vote, utc_month
from shelfspark.operators.ratings import (latest_vote_per_pair, ranked_by, rating_stats_by,
                                          usable_ratings, votes_by_label, with_rejection_reason)
from shelfspark.sources.tables import read_table


def _ratings(spark, base_dir, *cols):
    df = read_table(spark, base_dir, "ratings")
    return df.select(*cols) if cols else df


def book_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per book: all rows, valid votes, distinct voters, mean vote and the 1..5 histogram."""
    ratings = _ratings(spark, base_dir, "user_id", "book_id", "rating").where(F.col("book_id").isNotNull())
    return rating_stats_by(ratings, "book_id")


BOOK_RATING_STATS_SQL = """
SELECT book_id, count(*) AS n_rows,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
       count(DISTINCT user_id) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_raters,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating,
       count(*) FILTER (WHERE rating = 1) AS n_1, count(*) FILTER (WHERE rating = 2) AS n_2,
       count(*) FILTER (WHERE rating = 3) AS n_3, count(*) FILTER (WHERE rating = 4) AS n_4,
       count(*) FILTER (WHERE rating = 5) AS n_5
FROM ratings WHERE book_id IS NOT NULL GROUP BY book_id
"""


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: rows, valid votes, distinct books voted, mean vote, first and last vote time."""
    valid = is_valid_vote()
    return (_ratings(spark, base_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.count_distinct(F.when(valid, F.col("book_id"))).alias("n_books"),
        F.avg(F.when(valid, F.col("rating"))).alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at")))


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_rows,
       count(*) FILTER (WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5) AS n_valid,
       count(DISTINCT book_id) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_books,
       avg(rating) FILTER (WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5) AS mean_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""


def rating_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct users and share of all rows for each stored rating value
    (null and out-of-range values included)."""
    per_value = (_ratings(spark, base_dir, "user_id", "rating").groupBy("rating")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")))
    # One row per distinct rating value: the total is a window over a handful of rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_value.withColumn("share", F.col("n_rows") / total)


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""


def latest_rating_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current valid vote per book (latest time, then highest
    rating) with the number of valid votes on the pair."""
    return latest_vote_per_pair(_ratings(spark, base_dir))


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, book_id,
       arg_max(rating, (rated_at IS NOT NULL, rated_at, rating)) AS rating,
       arg_max(rated_at, (rated_at IS NOT NULL, rated_at, rating)) AS rated_at,
       count(*) AS n_votes
FROM ratings WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY user_id, book_id
"""


def repeated_rating_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and book pairs with two or more rows: exact repeats, distinct
    ratings and the rating range."""
    ratings = _ratings(spark, base_dir).where(F.col("book_id").isNotNull())
    return (ratings.groupBy("user_id", "book_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("rating", "rated_at")).alias("_combos"),
        F.count_distinct("rating").alias("n_distinct_ratings"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
        .where(F.col("n_rows") >= 2)
        .select("user_id", "book_id", "n_rows",
                (F.col("n_rows") - F.col("_combos")).alias("n_exact_repeats"),
                "n_distinct_ratings", "min_rating", "max_rating"))


REPEATED_RATING_PAIRS_SQL = """
SELECT user_id, book_id, count(*) AS n_rows,
       count(*) - count(DISTINCT (rating, rated_at)) AS n_exact_repeats,
       count(DISTINCT rating) AS n_distinct_ratings, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM ratings WHERE book_id IS NOT NULL
GROUP BY user_id, book_id HAVING count(*) >= 2
"""


def invalid_ratings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unusable ratings row with the first failing check:
    null_book, null_rating, rating_out_of_range or unknown_book."""
    books = read_table(spark, base_dir, "books").select("book_id")
    checked = with_rejection_reason(_ratings(spark, base_dir), books)
    return checked.where(F.col("reason").isNotNull())


INVALID_RATINGS_QUARANTINE_SQL = """
SELECT user_id, book_id, rating, rated_at,
       CASE WHEN book_id IS NULL THEN 'null_book'
            WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
            ELSE 'unknown_book' END AS reason
FROM ratings r
WHERE book_id IS NULL OR rating IS NULL OR rating NOT BETWEEN 1 AND 5
   OR NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = r.book_id)
"""


def ratings_ingest(spark: SparkSession, base_dir: str, output: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """Validated ratings without exact repeats, with their UTC month.

    With ``output`` the kept rows are written as Parquet partitioned by
    ``rated_month``; with ``quarantine`` the rejected rows and their reason are
    written too. Both writes replace earlier output, so a rerun after a failure
    leaves the same tables without duplicates.
    """
    books = read_table(spark, base_dir, "books").select("book_id")
    kept, rejected = usable_ratings(_ratings(spark, base_dir), books)
    if output:
        (kept.write.mode("overwrite").partitionBy("rated_month").parquet(output))
    if quarantine:
        rejected.write.mode("overwrite").parquet(quarantine)
    return kept


RATINGS_INGEST_SQL = """
SELECT DISTINCT user_id, book_id, rating, rated_at,
       CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS rated_month
FROM ratings r
WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5
  AND EXISTS (SELECT 1 FROM books b WHERE b.book_id = r.book_id)
"""


def _titled(ranked: DataFrame, books: DataFrame) -> DataFrame:
    return ranked.join(books.select("book_id", "title"), "book_id", "left")


def most_rated_books(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The books with the most valid votes (ties at the cut all kept), with titles."""
    counts = (_ratings(spark, base_dir, "book_id", "rating").where(is_valid_vote())
              .groupBy("book_id").agg(F.count(F.lit(1)).alias("n_valid")))
    top_books = ranked_by(counts, "n_valid", top)
    books = read_table(spark, base_dir, "books")
    return _titled(top_books, books).select("book_id", "title", "n_valid", "rank")


MOST_RATED_BOOKS_SQL = """
WITH c AS (SELECT book_id, count(*) AS n_valid FROM ratings
           WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY book_id),
r AS (SELECT *, rank() OVER (ORDER BY n_valid DESC) AS rank FROM c)
SELECT r.book_id, b.title, r.n_valid, r.rank FROM r LEFT JOIN books b USING (book_id)
WHERE r.rank <= 100
"""


def best_rated_books(spark: SparkSession, base_dir: str, top: int = 100,
                     min_votes: int = 20) -> DataFrame:
    """Books with at least ``min_votes`` valid votes ranked by mean vote
    (equal means tie), top ``top`` with titles."""
    stats = (_ratings(spark, base_dir, "book_id", "rating").where(is_valid_vote())
             .groupBy("book_id").agg(F.count(F.lit(1)).alias("n_valid"),
                                     F.avg("rating").alias("mean_rating"))
             .where(F.col("n_valid") >= min_votes))
    top_books = ranked_by(stats, "mean_rating", top)
    books = read_table(spark, base_dir, "books")
    return _titled(top_books, books).select("book_id", "title", "n_valid", "mean_rating", "rank")


BEST_RATED_BOOKS_SQL = """
WITH c AS (SELECT book_id, count(*) AS n_valid, avg(rating) AS mean_rating FROM ratings
           WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY book_id
           HAVING count(*) >= 20),
r AS (SELECT *, rank() OVER (ORDER BY mean_rating DESC) AS rank FROM c)
SELECT r.book_id, b.title, r.n_valid, r.mean_rating, r.rank
FROM r LEFT JOIN books b USING (book_id) WHERE r.rank <= 100
"""


def ratings_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid votes, distinct books and mean vote per stored language code."""
    books = read_table(spark, base_dir, "books").select("book_id", "language_code")
    valid = _ratings(spark, base_dir, "book_id", "rating").where(is_valid_vote())
    # Pre-aggregate per book before joining, so the hot book is one row.
    per_book = valid.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return (per_book.join(books, "book_id").groupBy("language_code")
            .agg(F.sum("n").alias("n_ratings"), F.count_distinct("book_id").alias("n_books"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating")))


RATINGS_BY_LANGUAGE_SQL = """
SELECT b.language_code, count(*) AS n_ratings, count(DISTINCT r.book_id) AS n_books,
       avg(r.rating) AS mean_rating
FROM ratings r JOIN books b USING (book_id)
WHERE r.rating BETWEEN 1 AND 5
GROUP BY b.language_code
"""


def monthly_rating_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, valid votes, active users and books per UTC calendar month."""
    ratings = _ratings(spark, base_dir).where(F.col("rated_at").isNotNull())
    return (ratings.groupBy(utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_valid_vote(), 1)).alias("n_valid"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("book_id").alias("n_books")))


MONTHLY_RATING_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5) AS n_valid,
       count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""


def book_monthly_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each book's valid votes per UTC month, mean vote and running total."""
    valid = _ratings(spark, base_dir).where(is_valid_vote() & F.col("rated_at").isNotNull())
    monthly = (valid.groupBy("book_id", utc_month("rated_at").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_valid"), F.avg("rating").alias("mean_rating")))
    running = (Window.partitionBy("book_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_valid", F.sum("n_valid").over(running))


BOOK_MONTHLY_RATING_TREND_SQL = """
WITH m AS (
  SELECT book_id, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
         count(*) AS n_valid, avg(rating) AS mean_rating
  FROM ratings WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
  GROUP BY 1, 2)
SELECT *, CAST(sum(n_valid) OVER (PARTITION BY book_id ORDER BY month) AS BIGINT) AS cumulative_valid
FROM m
"""


def author_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author over all of the author's books: books, valid votes,
    distinct voters and mean vote. Authors are split on ', ' and trimmed."""
    books = read_table(spark, base_dir, "books").select("book_id", "authors")
    book_authors = (books.select("book_id", F.explode(F.split("authors", ", ")).alias("author"))
                    .select("book_id", F.trim("author").alias("author"))
                    .where(F.col("author") != "").distinct())
    n_books = book_authors.groupBy("author").agg(F.count(F.lit(1)).alias("n_books"))
    # Per author and user first, so that no task meets all voters of a much-read author.
    per_author = (votes_by_label(_ratings(spark, base_dir), book_authors, "author").groupBy("author", "user_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).groupBy("author")
                  .agg(F.sum("n").alias("n_ratings"), F.count("user_id").alias("n_raters"),
                       (F.sum("s") / F.sum("n")).alias("mean_rating")))
    return (n_books.join(per_author, "author", "left")
            .select("author", "n_books", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                    F.coalesce("n_raters", F.lit(0)).alias("n_raters"), "mean_rating"))


AUTHOR_RATING_STATS_SQL = """
WITH ba AS (
  SELECT DISTINCT book_id, trim(a) AS author
  FROM books, unnest(string_split(authors, ', ')) AS t(a)
  WHERE trim(a) <> ''),
v AS (SELECT * FROM ratings WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT ba.author, count(DISTINCT ba.book_id) AS n_books, count(v.rating) AS n_ratings,
       count(DISTINCT v.user_id) AS n_raters, avg(v.rating) AS mean_rating
FROM ba LEFT JOIN v ON v.book_id = ba.book_id
GROUP BY ba.author
"""


def rated_books_enriched(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Valid votes on catalogue books with the book's title, authors, language
    and publication year. With ``output`` the rows are written as Parquet."""
    books = read_table(spark, base_dir, "books").select(
        "book_id", "title", "authors", "language_code", "original_publication_year")
    rows = _ratings(spark, base_dir).where(is_valid_vote()).join(books, "book_id").select(
        "user_id", "book_id", "rating", "rated_at", "title", "authors", "language_code",
        "original_publication_year")
    if output:
        rows.write.mode("overwrite").parquet(output)
    return rows


RATED_BOOKS_ENRICHED_SQL = """
SELECT r.user_id, r.book_id, r.rating, r.rated_at, b.title, b.authors, b.language_code,
       b.original_publication_year
FROM ratings r JOIN books b USING (book_id) WHERE r.rating BETWEEN 1 AND 5
"""


def to_read_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wanted book: users wanting it, how many of them voted on it, and all its voters."""
    wants = read_table(spark, base_dir, "to_read").distinct()
    rated = (_ratings(spark, base_dir, "user_id", "book_id", "rating").where(is_valid_vote())
             .select("user_id", "book_id").distinct())
    flagged = wants.join(rated.withColumn("_rated", F.lit(1)), ["user_id", "book_id"], "left")
    demand = flagged.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_wanting"),
                                            F.count("_rated").alias("n_wanting_rated"))
    raters = rated.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_raters"))
    return (demand.join(raters, "book_id", "left")
            .select("book_id", "n_wanting", "n_wanting_rated",
                    F.coalesce("n_raters", F.lit(0)).alias("n_raters")))


TO_READ_DEMAND_SQL = """
WITH w AS (SELECT DISTINCT user_id, book_id FROM to_read),
v AS (SELECT DISTINCT user_id, book_id FROM ratings WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5)
SELECT w.book_id, count(*) AS n_wanting, count(v.user_id) AS n_wanting_rated,
       (SELECT count(*) FROM v v2 WHERE v2.book_id = w.book_id) AS n_raters
FROM w LEFT JOIN v USING (user_id, book_id)
GROUP BY w.book_id
"""


def to_read_unrated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wanted (user, book) pairs without a valid vote by that user on that book."""
    wants = read_table(spark, base_dir, "to_read").distinct()
    rated = _ratings(spark, base_dir, "user_id", "book_id", "rating").where(is_valid_vote())
    return wants.join(rated, ["user_id", "book_id"], "left_anti")


TO_READ_UNRATED_SQL = """
SELECT DISTINCT user_id, book_id FROM to_read t
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = t.user_id AND r.book_id = t.book_id
                  AND r.rating BETWEEN 1 AND 5)
"""

