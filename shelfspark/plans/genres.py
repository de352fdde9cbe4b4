"""Jobs that bring together the genres of bookseller pages and those that tags name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import ascii_fold
from shelfspark.operators.tags import top_tag_ids
from shelfspark.plans.pages import PAGE_OUTCOMES_CTE, books_with_genre
from shelfspark.plans.tags import GENRE_VOCABULARY_TAGS_SQL, genre_vocabulary_tags
from shelfspark.sources.tables import read_table


def page_genre_of_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """``book_id`` and the first genre of its page, for books whose page names one."""
    named = books_with_genre(spark, base_dir).where((F.col("status") == "found") & (F.col("genre") != "NA"))
    return (named.select("book_id", F.substring_index("genre", ",", 1).alias("page_genre"))
            .where(F.col("page_genre") != ""))


_PAGE_GENRES_SQL = "WITH" + PAGE_OUTCOMES_CTE + f""",
page_genre AS (SELECT book_id, split_part(genre, ',', 1) AS page_genre FROM books_with_genre
               WHERE status = 'found' AND genre <> 'NA' AND split_part(genre, ',', 1) <> ''),
vocabulary AS ({GENRE_VOCABULARY_TAGS_SQL})"""


def book_genre_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """One genre for every book: from its own page, else the commonest among the
    other editions of its work, else from its most counted genre tag."""
    books = read_table(spark, base_dir, "books").select("book_id", "goodreads_book_id", "work_id")
    pages = books.join(page_genre_of_books(spark, base_dir), "book_id", "left")
    editions = (pages.where(F.col("page_genre").isNotNull()).groupBy("work_id", "page_genre")
                .agg(F.count(F.lit(1)).alias("n")).groupBy("work_id")
                .agg(F.min_by("page_genre", F.struct(-F.col("n"), "page_genre")).alias("edition_genre")))
    tagged = (read_table(spark, base_dir, "book_tags").where(F.col("count") > 0)
              .join(genre_vocabulary_tags(spark, base_dir).select("tag_id", "genre"), "tag_id")
              .groupBy("goodreads_book_id")
              .agg(F.min_by("genre", F.struct(-F.col("count"), "genre")).alias("tag_genre")))
    source = (F.when(F.col("page_genre").isNotNull(), F.lit("page"))
              .when(F.col("edition_genre").isNotNull(), F.lit("edition"))
              .when(F.col("tag_genre").isNotNull(), F.lit("tags")).otherwise(F.lit("none")))
    return (pages.join(editions, "work_id", "left").join(tagged, "goodreads_book_id", "left")
            .select("book_id", F.coalesce("page_genre", "edition_genre", "tag_genre").alias("genre"),
                    source.alias("source")))


BOOK_GENRE_COMPLETION_SQL = _PAGE_GENRES_SQL + """,
editions AS (SELECT work_id, arg_min(page_genre, (-n, page_genre)) AS genre FROM (
               SELECT b.work_id, p.page_genre, count(*) AS n FROM books b JOIN page_genre p USING (book_id)
               GROUP BY 1, 2) GROUP BY work_id),
tagged AS (SELECT bt.goodreads_book_id, arg_min(v.genre, (-bt.count, v.genre)) AS genre
           FROM book_tags bt JOIN vocabulary v USING (tag_id) WHERE bt.count > 0 GROUP BY 1)
SELECT b.book_id, coalesce(p.page_genre, e.genre, t.genre) AS genre,
       CASE WHEN p.page_genre IS NOT NULL THEN 'page' WHEN e.genre IS NOT NULL THEN 'edition'
            WHEN t.genre IS NOT NULL THEN 'tags' ELSE 'none' END AS source
FROM books b LEFT JOIN page_genre p USING (book_id) LEFT JOIN editions e ON e.work_id = b.work_id
LEFT JOIN tagged t ON t.goodreads_book_id = b.goodreads_book_id
"""


def tag_genre_drift_by_year(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per year of first publication: books with a page genre, those whose top ``n``
    tags name any genre, and those whose tags name the page's genre. Shows
    whether readers shelve older books differently from the bookseller."""
    books = read_table(spark, base_dir, "books").select("book_id", "goodreads_book_id", "original_publication_year")
    labels = genre_vocabulary_tags(spark, base_dir).select("tag_id", ascii_fold("genre").alias("label"))
    named = (top_tag_ids(read_table(spark, base_dir, "book_tags"), n).join(labels, "tag_id")
             .groupBy("goodreads_book_id").agg(F.collect_set("label").alias("labels")))
    agrees = F.array_contains("labels", ascii_fold("page_genre"))
    return (page_genre_of_books(spark, base_dir).join(books, "book_id").join(named, "goodreads_book_id", "left")
            .groupBy("original_publication_year")
            .agg(F.count(F.lit(1)).alias("n_books"), F.count("labels").alias("n_tagged"),
                 F.count(F.when(agrees, 1)).alias("n_agree"))
            .withColumn("agree_share", F.when(F.col("n_tagged") > 0, F.col("n_agree") / F.col("n_tagged"))))


TAG_GENRE_DRIFT_BY_YEAR_SQL = _PAGE_GENRES_SQL + """,
ranked AS (SELECT goodreads_book_id, tag_id, rank() OVER (PARTITION BY goodreads_book_id ORDER BY count DESC) AS rk
           FROM book_tags),
named AS (SELECT r.goodreads_book_id, list(DISTINCT regexp_replace(lower(v.genre), '[^a-z0-9]', '', 'g')) AS labels
          FROM ranked r JOIN vocabulary v USING (tag_id) WHERE r.rk <= 10 GROUP BY 1),
shelved AS (SELECT b.original_publication_year, n.labels IS NOT NULL AS tagged, coalesce(list_contains(
              n.labels, regexp_replace(lower(p.page_genre), '[^a-z0-9]', '', 'g')), false) AS agrees
            FROM page_genre p JOIN books b USING (book_id) LEFT JOIN named n USING (goodreads_book_id))
SELECT original_publication_year, count(*) AS n_books, count(*) FILTER (WHERE tagged) AS n_tagged,
       count(*) FILTER (WHERE agrees) AS n_agree,
       CASE WHEN count(*) FILTER (WHERE tagged) > 0
            THEN count(*) FILTER (WHERE agrees) / count(*) FILTER (WHERE tagged) END AS agree_share
FROM shelved GROUP BY 1
"""
