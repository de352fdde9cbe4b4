"""Approximate summaries of the ratings: distinct voters, activity quantiles,
heavy books and similar books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.ratings import is_valid_vote
from shelfspark.operators.minhash import band_candidates, signatures
from shelfspark.sources.tables import read_table


def approx_distinct_raters_per_book(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct voters per book estimated with HyperLogLog sketches of
    2**``lg_k`` buckets (14: errors of about 0.7%); each task keeps one fixed-size sketch per book, so the
    hot book costs no more memory than any other."""
    ratings = read_table(spark, base_dir, "ratings").select("user_id", "book_id").where(
        F.col("book_id").isNotNull())
    return ratings.groupBy("book_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_k))).cast("double").alias("raters_est"))


def approx_user_activity_quantiles(spark: SparkSession, base_dir: str,
                                   quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Quantiles of valid votes per user (users without a valid vote count as
    0), from a mergeable quantile sketch with rank error 1/``accuracy``."""
    per_user = (read_table(spark, base_dir, "ratings").groupBy("user_id")
                .agg(F.count(F.when(is_valid_vote(), 1)).alias("c")))
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = per_user.agg(F.percentile_approx("c", qs, accuracy).alias("v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.quantile").cast("double").alias("quantile"), F.col("z.value").cast("bigint").alias("value"))


def approx_heavy_books(spark: SparkSession, base_dir: str, phi: float = 0.001) -> DataFrame:
    """Books drawing at least ``phi`` of all valid votes, with their counts.

    Per-book counts are combined map-side, so only one small row per book and
    partition is shuffled; the counts are therefore exact, well inside any
    error allowance. The total is one scalar aggregate, applied as a literal
    threshold.
    """
    valid = read_table(spark, base_dir, "ratings").select("book_id", "rating").where(is_valid_vote())
    counts = valid.groupBy("book_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(phi * total)).select("book_id", "est_count")

def similar_books_by_raters(spark: SparkSession, base_dir: str, min_raters: int = 5,
                            threshold: float = 0.5, bands: int = 32, rows: int = 4) -> DataFrame:
    """Pairs of books whose voter sets have Jaccard similarity at least
    ``threshold``, found by MinHash banding and then measured exactly.

    Candidates come from shared signature bands; their Jaccard is computed
    from the voter lists joined on (book, user), so reported values are exact
    and only candidate pairs are ever examined.
    """
    raters = (read_table(spark, base_dir, "ratings").select("user_id", "book_id", "rating")
              .where(is_valid_vote()).select("book_id", "user_id").distinct())
    sizes = raters.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = sizes.where(F.col("n") >= min_raters)
    members = raters.join(eligible.select("book_id"), "book_id")
    sigs = signatures(members, "book_id", "user_id", bands * rows)
    pairs = band_candidates(sigs, "book_id", bands, rows)
    ra = members.select(F.col("book_id").alias("a"), "user_id")
    rb = members.select(F.col("book_id").alias("b"), "user_id")
    common = (pairs.join(ra, "a").join(rb, ["b", "user_id"])
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("inter")))
    na = eligible.select(F.col("book_id").alias("a"), F.col("n").alias("na"))
    nb = eligible.select(F.col("book_id").alias("b"), F.col("n").alias("nb"))
    scored = (common.join(na, "a").join(nb, "b")
              .withColumn("jaccard_est", F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))))
    return scored.where(F.col("jaccard_est") >= threshold).select(
        F.col("a").alias("book_a"), F.col("b").alias("book_b"), "jaccard_est")
