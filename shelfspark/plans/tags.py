"""Tag jobs: naming, ranking, top tags per book and tag statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import ascii_fold, fold_tag_name
from shelfspark.operators import tags as ops
from shelfspark.operators.ratings import latest_vote_per_pair
from shelfspark.sources.sinks import write_documents, write_records
from shelfspark.sources.tables import read_table

# The forty genre labels of the catalogue's genre vocabulary.
GENRE_LABELS = (
    "Art", "Biography", "Business", "Chick Lit", "Children's", "Christian", "Classics",
    "Comics", "Contemporary", "Cookbooks", "Crime", "Ebooks", "Fantasy", "Fiction",
    "Gay and Lesbian", "Graphic Novels", "Historical Fiction", "History", "Horror",
    "Humor and Comedy", "Manga", "Memoir", "Music", "Mystery", "Nonfiction", "Paranormal",
    "Philosophy", "Poetry", "Psychology", "Religion", "Romance", "Science",
    "Science Fiction", "Self Help", "Suspense", "Spirituality", "Sports", "Thriller",
    "Travel", "Young Adult",
)


def _book_tags(spark, base_dir):
    return read_table(spark, base_dir, "book_tags")


def _tags(spark, base_dir):
    return read_table(spark, base_dir, "tags")


def book_tags_named_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each book tag count with its tag name; unknown tags keep a null name."""
    return ops.name_tags(_book_tags(spark, base_dir), _tags(spark, base_dir), "left").select(
        "goodreads_book_id", "tag_id", "count", "tag_name")


BOOK_TAGS_NAMED_LEFT_SQL = """
SELECT bt.goodreads_book_id, bt.tag_id, bt.count, t.tag_name
FROM book_tags bt LEFT JOIN tags t ON bt.tag_id = t.tag_id
"""


def book_tags_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each book tag count with its tag name; counts of unknown tags dropped."""
    return ops.name_tags(_book_tags(spark, base_dir), _tags(spark, base_dir), "inner").select(
        "goodreads_book_id", "tag_id", "tag_name")


BOOK_TAGS_NAMED_SQL = """
SELECT bt.goodreads_book_id, bt.tag_id, t.tag_name
FROM book_tags bt JOIN tags t ON bt.tag_id = t.tag_id
"""


def book_tag_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each book's tags ranked by how many users used them (ties share a rank)."""
    return ops.rank_tags(_book_tags(spark, base_dir)).select(
        "goodreads_book_id", "tag_id", "count", "rank")


BOOK_TAG_RANKS_SQL = """
SELECT goodreads_book_id, tag_id, count,
       rank() OVER (PARTITION BY goodreads_book_id ORDER BY count DESC) AS rank
FROM book_tags
"""


def top_tags_per_book(spark: SparkSession, base_dir: str, n: int = 10,
                      output: str | None = None, mode: str = "append") -> DataFrame:
    """Each book's ``n`` most-counted tags, ties included, with their names,
    ordered by book as the last step. With ``output`` the flat rows are written
    in that order."""
    top = ops.top_tags_per_book(_book_tags(spark, base_dir), _tags(spark, base_dir), n)
    ordered = top.orderBy("goodreads_book_id", "tag_id", F.col("tag_name").asc_nulls_first())
    if output:
        write_records(ordered, output, mode=mode)
    return ordered


TOP_TAGS_PER_BOOK_SQL = """
WITH r AS (SELECT goodreads_book_id, tag_id,
                  rank() OVER (PARTITION BY goodreads_book_id ORDER BY count DESC) AS rk
           FROM book_tags)
SELECT r.goodreads_book_id, r.tag_id, t.tag_name
FROM r JOIN tags t ON r.tag_id = t.tag_id WHERE r.rk <= 10
"""


def tag_popularity(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """How often each tag name appears in the books' top-``n`` lists."""
    top = ops.top_tags_per_book(_book_tags(spark, base_dir), _tags(spark, base_dir), n)
    return ops.tag_popularity(top)


TAG_POPULARITY_SQL = """
WITH r AS (SELECT goodreads_book_id, tag_id,
                  rank() OVER (PARTITION BY goodreads_book_id ORDER BY count DESC) AS rk
           FROM book_tags)
SELECT t.tag_name, count(*) AS count
FROM r JOIN tags t ON r.tag_id = t.tag_id WHERE r.rk <= 10
GROUP BY t.tag_name
"""


def fiction_biography_tag_documents(spark: SparkSession, base_dir: str,
                                    names=("fiction", "biography"),
                                    output: str | None = None, mode: str = "append") -> DataFrame:
    """One document per book listing its counts for the tags named exactly
    ``fiction`` or ``biography``. With ``output`` the documents are written as JSON."""
    docs = ops.tags_by_book(_book_tags(spark, base_dir), _tags(spark, base_dir), names)
    if output:
        write_documents(docs, output, mode=mode)
    return docs


FICTION_BIOGRAPHY_TAG_DOCUMENTS_SQL = """
SELECT bt.goodreads_book_id AS gr_id,
       list({'tag_id': bt.tag_id, 'count': bt.count, 'tag_name': t.tag_name}
            ORDER BY bt.tag_id, bt.count, t.tag_name) AS data
FROM book_tags bt JOIN tags t ON bt.tag_id = t.tag_id
WHERE t.tag_name IN ('fiction', 'biography')
GROUP BY bt.goodreads_book_id
"""


def genre_vocabulary_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags whose name equals one of the forty genre labels once both are
    lower-cased and reduced to ASCII letters and digits."""
    labels = spark.createDataFrame([(g,) for g in GENRE_LABELS], "genre string")
    # Forty rows: broadcasting the vocabulary is always safe.
    vocabulary = F.broadcast(labels.withColumn("_key", ascii_fold("genre")))
    tags = _tags(spark, base_dir).withColumn("_key", ascii_fold("tag_name")).where(F.col("_key") != "")
    return tags.join(vocabulary, "_key").select("tag_id", "tag_name", "genre")


GENRE_VOCABULARY_TAGS_SQL = """
WITH labels(genre) AS (VALUES """ + ", ".join("('" + g.replace("'", "''") + "')" for g in GENRE_LABELS) + """),
l AS (SELECT genre, regexp_replace(lower(genre), '[^a-z0-9]', '', 'g') AS k FROM labels),
t AS (SELECT tag_id, tag_name, regexp_replace(lower(tag_name), '[^a-z0-9]', '', 'g') AS k FROM tags)
SELECT t.tag_id, t.tag_name, l.genre FROM t JOIN l ON t.k = l.k WHERE t.k <> ''
"""


def tag_book_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tag id: rows, distinct books and the summed count."""
    return (_book_tags(spark, base_dir).groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("goodreads_book_id").alias("n_books"),
        F.sum("count").alias("total_count")))


TAG_BOOK_COUNTS_SQL = """
SELECT tag_id, count(*) AS n_rows, count(DISTINCT goodreads_book_id) AS n_books,
       CAST(sum(count) AS BIGINT) AS total_count
FROM book_tags GROUP BY tag_id
"""


def tag_cooccurrence(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Books carrying each pair of tags among their top ``n``.

    Pairs are formed inside each book's top-``n`` list only, which the window
    group limit keeps short (about ``n`` rows, more only on tied counts).
    """
    top = ops.top_tag_ids(_book_tags(spark, base_dir), n)
    a = top.select("goodreads_book_id", F.col("tag_id").alias("tag_a"))
    b = top.select("goodreads_book_id", F.col("tag_id").alias("tag_b"))
    return (a.join(b, "goodreads_book_id").where(F.col("tag_a") < F.col("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_books")))


TAG_COOCCURRENCE_SQL = """
WITH r AS (SELECT DISTINCT goodreads_book_id, tag_id FROM (
             SELECT goodreads_book_id, tag_id,
                    rank() OVER (PARTITION BY goodreads_book_id ORDER BY count DESC) AS rk
             FROM book_tags) WHERE rk <= 10)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS n_books
FROM r a JOIN r b ON a.goodreads_book_id = b.goodreads_book_id AND a.tag_id < b.tag_id
GROUP BY 1, 2
"""


def tag_name_folding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag ids grouped by folded name (NFKC, case folding, trimmed, separator
    runs as '-'), with their distinct ids and stored names."""
    tags = _tags(spark, base_dir).where(F.col("tag_name").isNotNull())
    folded = tags.withColumn("folded_name", fold_tag_name("tag_name"))
    return (folded.groupBy("folded_name").agg(
        F.sort_array(F.collect_set("tag_id")).alias("tag_ids"),
        F.sort_array(F.collect_set("tag_name")).alias("names"),
        F.count_distinct("tag_id").alias("n_ids")))


def merged_book_tags(spark: SparkSession, base_dir: str, output: str | None = None,
                     quarantine: str | None = None, mode: str = "overwrite") -> DataFrame:
    """One count per book and folded tag name, summed over the spellings of the tag.

    Repeated rows of a book and tag id count once, with their greatest count.
    Rows of unknown books, of tags without a usable name and with a count below
    one are left out. With ``output`` the merged counts are written as a table,
    with ``quarantine`` the rows left out, as stored, with their reason.
    """
    folded = (_tags(spark, base_dir).select("tag_id", fold_tag_name("tag_name").alias("folded_name"))
              .where(F.col("folded_name") != "").groupBy("tag_id").agg(F.min("folded_name").alias("folded_name")))
    known = (read_table(spark, base_dir, "books").select("goodreads_book_id").distinct()
             .withColumn("known", F.lit(True)))
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_book"))
              .when(F.col("folded_name").isNull(), F.lit("unknown_tag"))
              .when(F.coalesce(F.col("count") < 1, F.lit(True)), F.lit("bad_count")))
    # Dealt out by book once, which serves the check and both counts. A fixed number of partitions,
    # as tag counts take far more room in memory than their size in a shuffle suggests.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checked = (_book_tags(spark, base_dir).join(folded, "tag_id", "left").repartition(partitions, "goodreads_book_id")
               .join(known.hint("shuffle_hash"), "goodreads_book_id", "left").withColumn("reason", reason))
    merged = (checked.where(F.col("reason").isNull())
              .groupBy("goodreads_book_id", "folded_name", "tag_id").agg(F.max("count").alias("count"))
              .groupBy("goodreads_book_id", "folded_name")
              .agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("n_tag_ids")))
    if output:
        write_documents(merged, output, fmt="parquet", mode=mode)
    if quarantine:
        rejected = checked.where(F.col("reason").isNotNull())
        write_documents(rejected.select("goodreads_book_id", "tag_id", "count", "reason"), quarantine,
                        fmt="parquet", mode=mode)
    return merged


def user_tag_affinity(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per user and tag: books the user currently votes on that carry the tag
    among their top ``n``, and the mean current vote on them."""
    current = latest_vote_per_pair(read_table(spark, base_dir, "ratings")).select("user_id", "book_id", "rating")
    books = read_table(spark, base_dir, "books").select("book_id", "goodreads_book_id")
    top = (ops.top_tag_ids(_book_tags(spark, base_dir), n).groupBy("goodreads_book_id")
           .agg(F.collect_list("tag_id").alias("tag_ids")))
    # Votes move to their users before they are multiplied by their tags. A fixed number of
    # partitions, as their size at that point says little about the work in them.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (current.join(books.join(top, "goodreads_book_id").select("book_id", "tag_ids"), "book_id")
            .repartition(partitions, "user_id")
            .select("user_id", "book_id", "rating", F.explode("tag_ids").alias("tag_id"))
            .groupBy("user_id", "tag_id")
            .agg(F.count_distinct("book_id").alias("n_books"), F.avg("rating").alias("mean_rating")))


USER_TAG_AFFINITY_SQL = """
WITH cur AS (SELECT user_id, book_id,
                    arg_max(rating, (rated_at IS NOT NULL, rated_at, rating)) AS rating
             FROM ratings WHERE book_id IS NOT NULL AND rating BETWEEN 1 AND 5
             GROUP BY user_id, book_id),
top AS (SELECT DISTINCT goodreads_book_id, tag_id FROM (
          SELECT goodreads_book_id, tag_id,
                 rank() OVER (PARTITION BY goodreads_book_id ORDER BY count DESC) AS rk
          FROM book_tags) WHERE rk <= 10)
SELECT c.user_id, top.tag_id, count(DISTINCT c.book_id) AS n_books, avg(c.rating) AS mean_rating
FROM cur c JOIN books b ON c.book_id = b.book_id
JOIN top ON top.goodreads_book_id = b.goodreads_book_id
GROUP BY c.user_id, top.tag_id
"""


def genre_tag_agreement(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For every book whose bookseller page settled as found: its first genre
    segment, the genre labels named by its top ``n`` tags, and whether they
    agree. Compares the two genre sources of the catalogue."""
    from shelfspark.plans.pages import books_with_genre

    found = (books_with_genre(spark, base_dir).where(F.col("status") == "found")
             .select("book_id", F.substring_index("genre", ",", 1).alias("first_genre")))
    books = read_table(spark, base_dir, "books").select("book_id", "goodreads_book_id")
    labelled = genre_vocabulary_tags(spark, base_dir).select("tag_id", "genre")
    top = ops.top_tag_ids(_book_tags(spark, base_dir), n)
    tag_genres = (top.join(labelled, "tag_id").groupBy("goodreads_book_id")
                  .agg(F.sort_array(F.collect_set("genre")).alias("tag_genres")))
    return (found.join(books, "book_id").join(tag_genres, "goodreads_book_id", "left")
            .select("book_id", "first_genre",
                    F.coalesce("tag_genres", F.array().cast("array<string>")).alias("tag_genres"))
            .withColumn("agrees", F.array_contains("tag_genres", F.col("first_genre"))))


def _genre_tag_agreement_sql() -> str:
    from shelfspark.plans.pages import PAGE_OUTCOMES_CTE

    labels = ", ".join("('" + g.replace("'", "''") + "')" for g in GENRE_LABELS)
    return "WITH" + PAGE_OUTCOMES_CTE + f""",
labels(genre) AS (VALUES {labels}),
l AS (SELECT genre, regexp_replace(lower(genre), '[^a-z0-9]', '', 'g') AS k FROM labels),
vt AS (SELECT t.tag_id, l.genre FROM tags t JOIN l
       ON regexp_replace(lower(t.tag_name), '[^a-z0-9]', '', 'g') = l.k
       WHERE regexp_replace(lower(t.tag_name), '[^a-z0-9]', '', 'g') <> ''),
top AS (SELECT DISTINCT goodreads_book_id, tag_id FROM (
          SELECT goodreads_book_id, tag_id,
                 rank() OVER (PARTITION BY goodreads_book_id ORDER BY count DESC) AS rk
          FROM book_tags) WHERE rk <= 10),
tg AS (SELECT top.goodreads_book_id, list(DISTINCT vt.genre ORDER BY vt.genre) AS tag_genres
       FROM top JOIN vt USING (tag_id) GROUP BY 1),
f AS (SELECT book_id, split_part(genre, ',', 1) AS first_genre FROM books_with_genre WHERE status = 'found')
SELECT f.book_id, f.first_genre, coalesce(tg.tag_genres, []) AS tag_genres,
       list_contains(coalesce(tg.tag_genres, []), f.first_genre) AS agrees
FROM f JOIN books b USING (book_id) LEFT JOIN tg ON tg.goodreads_book_id = b.goodreads_book_id
"""


GENRE_TAG_AGREEMENT_SQL = _genre_tag_agreement_sql()


def genre_source_agreement_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first genre segment of found pages: books, books whose top tags
    name any genre, books whose tags name this one, and the agreeing share."""
    per_book = genre_tag_agreement(spark, base_dir)
    return (per_book.groupBy("first_genre").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count(F.when(F.size("tag_genres") > 0, 1)).alias("n_tagged"),
        F.count(F.when(F.col("agrees"), 1)).alias("n_agree"))
        .withColumn("agree_share", F.col("n_agree") / F.col("n_books")))


GENRE_SOURCE_AGREEMENT_BY_GENRE_SQL = """
SELECT first_genre, count(*) AS n_books, count(*) FILTER (WHERE len(tag_genres) > 0) AS n_tagged,
       count(*) FILTER (WHERE agrees) AS n_agree, count(*) FILTER (WHERE agrees) / count(*) AS agree_share
FROM (""" + GENRE_TAG_AGREEMENT_SQL + """) GROUP BY first_genre
"""
