"""Catalogue records of works: the editions of a book taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.ratings import latest_vote_per_pair
from shelfspark.plans.catalog import EDITION_CLUSTERS_SQL, edition_clusters
from shelfspark.sources.tables import read_table


def merged_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per work, in which each reader's opinion counts once.

    A reader of several editions counts with the latest vote on any of them. Title and
    authors come from the edition with the most voters, ``lead_book_id``. Votes are
    combined inside each task before they move, so a much-read work is no hot spot.
    """
    editions = edition_clusters(spark, base_dir).select("book_id", "cluster_id").checkpoint()
    votes = latest_vote_per_pair(read_table(spark, base_dir, "ratings")).join(editions, "book_id")
    newest = F.struct(F.col("rated_at").isNotNull(), "rated_at", "rating")
    opinions = (votes.groupBy("cluster_id", "user_id").agg(F.max_by("rating", newest).alias("rating"))
                .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating")))
    voters = votes.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_voters"))
    books = (read_table(spark, base_dir, "books")
             .select("book_id", "title", "authors", "original_publication_year").join(editions, "book_id")
             .join(voters, "book_id", "left"))
    lead = F.min_by(F.struct("book_id", "title", "authors"), F.struct(-F.coalesce("n_voters", F.lit(0)), "book_id"))
    works = books.groupBy("cluster_id").agg(F.sort_array(F.collect_list("book_id")).alias("book_ids"), lead.alias("lead"),
                                            F.min("original_publication_year").alias("first_year"))
    return works.join(opinions, "cluster_id", "left").select(
        "cluster_id", "book_ids", F.col("lead.book_id").alias("lead_book_id"), "lead.title", "lead.authors", "first_year",
        F.coalesce("n_users", F.lit(0)).alias("n_users"), "mean_rating")


MERGED_WORKS_SQL = f"""
WITH editions AS ({EDITION_CLUSTERS_SQL}),
v AS (SELECT user_id, book_id, arg_max((rating, rated_at), (rated_at IS NOT NULL, rated_at, rating)) AS c
      FROM ratings WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY user_id, book_id),
o AS (SELECT cluster_id, user_id, arg_max(c[1], (c[2] IS NOT NULL, c[2], c[1])) AS rating
      FROM v JOIN editions USING (book_id) GROUP BY 1, 2),
w AS (SELECT cluster_id, count(*) AS n_users, avg(rating) AS mean_rating FROM o GROUP BY 1),
n AS (SELECT book_id, count(*) AS n FROM v GROUP BY 1),
b AS (SELECT e.cluster_id, b.*, row_number() OVER (PARTITION BY e.cluster_id ORDER BY coalesce(n.n, 0) DESC, b.book_id) AS place
      FROM books b JOIN editions e USING (book_id) LEFT JOIN n USING (book_id))
SELECT b.cluster_id, list(b.book_id ORDER BY b.book_id) AS book_ids, max(b.book_id) FILTER (WHERE place = 1) AS lead_book_id,
       max(title) FILTER (WHERE place = 1) AS title, max(authors) FILTER (WHERE place = 1) AS authors,
       min(original_publication_year) AS first_year, coalesce(any_value(w.n_users), 0) AS n_users,
       any_value(w.mean_rating) AS mean_rating
FROM b LEFT JOIN w USING (cluster_id) GROUP BY b.cluster_id
"""
