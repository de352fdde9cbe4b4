"""Genre enrichment from stored bookseller pages.

The pages are the stored responses of a bookseller search per ISBN (attempts
1, 2, ... while the site throttles). Each page is classified and parsed where
it is stored; only short strings (status, genre, subject labels) are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.genres import (FOUND, GENRE_STEPS, NOT_FOUND, PY_SPACE, PY_SPACE_RE2,
                                         THROTTLED)
from shelfspark.functions.ratings import is_valid_vote
from shelfspark.operators import pages as ops
from shelfspark.operators.ratings import rating_stats_by, votes_by_label
from shelfspark.operators.tags import top_tags_per_book as top_named_tags
from shelfspark.sources.sinks import write_documents, write_enriched_lines
from shelfspark.sources.lines import number_lines, scan_keyed_lines
from shelfspark.sources.tables import read_table

# Default search address for the retry list: the caller supplies the real
# prefix; the suffix selects books.
DEFAULT_SEARCH_PREFIX = "https://bookseller.example/booksearch?keyword="
DEFAULT_SEARCH_SUFFIX = "&mtype=B"


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "book_pages")


def _settled(spark, base_dir) -> DataFrame:
    return ops.settle(ops.page_outcomes(_pages(spark, base_dir)))


# The found test of the classification in DuckDB's regular-expression syntax.
_FOUND_RE2 = "red/home.gif.+?<li>.+?<li>" + PY_SPACE_RE2 + r"+?<a.+?>(.+?)</a>"

_CLASSIFIED_SQL = f"""
classified AS (
  SELECT isbn, attempt, fetched_at,
         CASE WHEN regexp_matches(html, '{_FOUND_RE2}') THEN 'found'
              WHEN contains(html, 'due to the high volume of visitors') THEN 'throttled'
              ELSE 'not_found' END AS status
  FROM book_pages)"""

_SETTLED_SQL = _CLASSIFIED_SQL + """,
settled AS (
  SELECT isbn, arg_min(attempt, attempt) AS attempt, arg_min(fetched_at, attempt) AS fetched_at,
         arg_min(status, attempt) AS status
  FROM classified WHERE status <> 'throttled' GROUP BY isbn)"""


def _re2(pattern: str) -> str:
    """A Java pattern of the clean-up as an RE2 pattern inside a SQL literal."""
    return pattern.replace("(?d)", "").replace("}+", "}").replace(PY_SPACE, PY_SPACE_RE2).replace("'", "''")


def _genre_sql(text: str) -> str:
    for pattern, replacement in GENRE_STEPS:
        text = f"regexp_replace({text}, '{_re2(pattern)}', '{replacement}', 'g')"
    return f"nullif({text}, '')"


def _decode_sql(x: str) -> str:
    return f"replace(replace({x}, '&gt;', '>'), '&amp;', '&')"


# The breadcrumb pipeline for flat lists (no nested lists or comments inside
# the breadcrumb, entities limited to &gt; and &amp;), in DuckDB's dialect.
_PATH_UL = '<ul class="(?:[^"]* )?path(?: [^"]*)?"[^>]*>'
_JOINED_NODES = "coalesce(array_to_string(list_transform(nodes, lambda x: x || chr(10)), ''), '')"
PAGE_OUTCOMES_CTE = _CLASSIFIED_SQL.replace("  SELECT isbn, attempt, fetched_at,",
                                        "  SELECT isbn, attempt, fetched_at, html,") + f""",
crumbs AS (
  SELECT *, regexp_matches(html, '{_PATH_UL}') AS has_list,
         regexp_extract(html, '(?s){_PATH_UL}(.*?)</ul>', 1) AS inner_html
  FROM classified),
parsed AS (
  SELECT isbn, attempt, fetched_at, status, has_list,
         CASE WHEN has_list THEN list_transform(list_filter(regexp_split_to_array(inner_html, '<[^>]*>'),
                                                            lambda x: x <> ''), lambda x: {_decode_sql('x')}) END AS nodes,
         CASE WHEN has_list THEN list_transform(
                regexp_extract_all(inner_html, '(?s)<a href="/search/books/subject/[^"]*"[^>]*>(.*?)</a>', 1),
                lambda x: {_decode_sql("regexp_replace(x, '<[^>]*>', '', 'g')")}) END AS subjects,
         CASE WHEN has_list THEN list_transform(
                regexp_extract_all(inner_html, '<a href="/search/books/subject/([^"]*)"', 1),
                lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN CAST(x AS BIGINT) END) END AS subject_ids
  FROM crumbs),
outcomes AS (
  SELECT isbn, attempt, fetched_at, status, has_list, nodes, subject_ids,
         CASE WHEN status = 'found' THEN coalesce({_genre_sql(_JOINED_NODES)}, 'NA') END AS genre,
         CASE WHEN status = 'found' THEN subjects END AS subjects,
         subjects AS all_subjects
  FROM parsed),
settled_outcomes AS (
  SELECT isbn, arg_min(attempt, attempt) AS attempt, arg_min(status, attempt) AS status,
         arg_min(genre, attempt) AS genre, arg_min(subjects, attempt) AS subjects
  FROM outcomes WHERE status <> 'throttled' GROUP BY isbn),
books_with_genre AS (
  SELECT b.book_id, b.isbn,
         CASE WHEN b.isbn IS NULL OR b.isbn = '' THEN 'no_isbn' ELSE coalesce(s.status, 'pending') END AS status,
         CASE WHEN b.isbn <> '' AND s.status = 'found' THEN s.genre ELSE 'NA' END AS genre
  FROM books b LEFT JOIN settled_outcomes s ON b.isbn = s.isbn),
segments AS (
  SELECT DISTINCT book_id, g AS genre FROM (
    SELECT book_id, unnest(string_split(genre, ',')) AS g FROM books_with_genre WHERE status = 'found')
  WHERE g <> '')"""


def page_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored response as found, throttled or not_found."""
    return ops.classify_pages(_pages(spark, base_dir)).select("isbn", "attempt", "status")


PAGE_CLASSIFICATION_SQL = "WITH" + _CLASSIFIED_SQL + "\nSELECT isbn, attempt, status FROM classified"


def page_breadcrumbs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text nodes of each page's first breadcrumb list (null without one)."""
    parsed = ops.with_breadcrumbs(_pages(spark, base_dir))
    return parsed.select("isbn", "attempt",
                         F.when(F.col("bc.has_list"), F.col("bc.nodes")).alias("nodes"))


PAGE_BREADCRUMBS_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT isbn, attempt, nodes FROM outcomes
"""



def page_subject_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject link labels and ids of each page's breadcrumb list."""
    parsed = ops.with_breadcrumbs(_pages(spark, base_dir))
    return (parsed.where(F.col("bc.has_list"))
            .select("isbn", "attempt", F.col("bc.subjects").alias("subjects"),
                    F.col("bc.subject_ids").alias("subject_ids")))


PAGE_SUBJECT_LINKS_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT isbn, attempt, all_subjects AS subjects, subject_ids FROM outcomes WHERE has_list
"""



def page_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comma-separated genre path of each found page."""
    outcomes = ops.page_outcomes(_pages(spark, base_dir))
    return outcomes.where(F.col("status") == FOUND).select("isbn", "attempt", "genre")


PAGE_GENRES_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT isbn, attempt, genre FROM outcomes WHERE status = 'found'
"""



def settled_isbn_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ISBN, the first response that was not throttled."""
    settled = ops.settle(ops.classify_pages(_pages(spark, base_dir)).drop("html"))
    return settled.select("isbn", "attempt", "fetched_at", "status")


SETTLED_ISBN_ATTEMPTS_SQL = "WITH" + _SETTLED_SQL + "\nSELECT * FROM settled"


def books_with_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue book with the status and genre of its ISBN's settled page."""
    books = read_table(spark, base_dir, "books").select("book_id", "isbn")
    return ops.attach_settled(books, "isbn", _settled(spark, base_dir))


BOOKS_WITH_GENRE_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT * FROM books_with_genre
"""



def _enriched_lines(spark: SparkSession, base_dir: str, lines_path: str | None, numbered: bool = True) -> DataFrame:
    """``line_no`` (null if not ``numbered``), ``value``, ``isbn``, ``status`` and ``genre`` of every export line."""
    lines = scan_keyed_lines(spark, lines_path) if lines_path else read_table(spark, base_dir, "book_lines")
    lines = number_lines(lines) if numbered else lines.withColumn("line_no", F.lit(None).cast("long"))
    lines = lines.withColumn("isbn", ops.line_isbn("line"))
    enriched = ops.attach_settled(lines, "isbn", _settled(spark, base_dir))
    return enriched.select("line_no", F.concat(F.col("line"), F.lit("\t"), F.col("genre")).alias("value"),
                           "isbn", "status", "genre")


def isbn_genre_enrichment(spark: SparkSession, base_dir: str, output: str | None = None,
                          lines_path: str | None = None) -> DataFrame:
    """Every export line with the genre of its ISBN: ``value`` is the line, a
    tab and the genre. Lines come from the ``book_lines`` table or, with
    ``lines_path``, from a raw text export. With ``output`` the value lines
    replace the text folder there, in the order of the export; the result depends
    only on the inputs, so a rerun after a stop gives the same files."""
    result = _enriched_lines(spark, base_dir, lines_path, numbered=output is not None)
    if output:
        write_enriched_lines(result, output, order_by="line_no")
    return result.drop("line_no")


ISBN_GENRE_ENRICHMENT_SQL = "WITH" + PAGE_OUTCOMES_CTE + """,
lines AS (SELECT line, nullif(string_split(line, chr(9))[5], '') AS isbn FROM book_lines),
e AS (SELECT l.line, l.isbn,
             CASE WHEN l.isbn IS NULL THEN 'no_isbn' ELSE coalesce(s.status, 'pending') END AS status,
             CASE WHEN s.status = 'found' THEN s.genre ELSE 'NA' END AS genre
      FROM lines l LEFT JOIN settled_outcomes s ON l.isbn = s.isbn)
SELECT line || chr(9) || genre AS value, isbn, status, genre FROM e
"""



def genre_export_in_order(spark: SparkSession, base_dir: str, output: str | None = None,
                          lines_path: str | None = None) -> DataFrame:
    """The lines of :func:`isbn_genre_enrichment` with their numbers in the export,
    so that the result can take the export's place."""
    result = _enriched_lines(spark, base_dir, lines_path).select("line_no", "value")
    if output:
        write_enriched_lines(result, output, order_by="line_no")
    return result


def pending_isbn_lookups(spark: SparkSession, base_dir: str,
                         prefix: str = DEFAULT_SEARCH_PREFIX,
                         suffix: str = DEFAULT_SEARCH_SUFFIX) -> DataFrame:
    """ISBNs of the export with no settled answer yet, with the search URL to
    fetch and the number of stored attempts: the retry list after a stop."""
    candidates = (read_table(spark, base_dir, "book_lines")
                  .select(ops.line_isbn("line").alias("isbn")).where(F.col("isbn").isNotNull()).distinct())
    classified = ops.classify_pages(_pages(spark, base_dir)).drop("html")
    per_isbn = classified.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") != THROTTLED, 1)).alias("_answered"))
    joined = candidates.join(per_isbn, "isbn", "left")
    return (joined.where(F.coalesce(F.col("_answered"), F.lit(0)) == 0)
            .select("isbn", F.concat(F.lit(prefix), F.col("isbn"), F.lit(suffix)).alias("url"),
                    F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts")))


PENDING_ISBN_LOOKUPS_SQL = "WITH" + _CLASSIFIED_SQL + f""",
lines AS (SELECT DISTINCT nullif(string_split(line, chr(9))[5], '') AS isbn FROM book_lines),
per AS (SELECT isbn, count(*) AS attempts, count(*) FILTER (WHERE status <> 'throttled') AS answered
        FROM classified GROUP BY isbn)
SELECT l.isbn, '{DEFAULT_SEARCH_PREFIX}' || l.isbn || '{DEFAULT_SEARCH_SUFFIX}' AS url,
       coalesce(p.attempts, 0) AS attempts
FROM lines l LEFT JOIN per p USING (isbn)
WHERE l.isbn IS NOT NULL AND coalesce(p.answered, 0) = 0
"""


def page_fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per attempt number: pages, found / throttled / not_found pages and distinct ISBNs."""
    classified = ops.classify_pages(_pages(spark, base_dir))
    status = F.col("status")
    return classified.groupBy("attempt").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(status == FOUND, 1)).alias("n_found"),
        F.count(F.when(status == THROTTLED, 1)).alias("n_throttled"),
        F.count(F.when(status == NOT_FOUND, 1)).alias("n_not_found"),
        F.count_distinct("isbn").alias("n_isbns"))


PAGE_FETCH_OUTCOMES_SQL = "WITH" + _CLASSIFIED_SQL + """
SELECT attempt, count(*) AS n_pages, count(*) FILTER (WHERE status = 'found') AS n_found,
       count(*) FILTER (WHERE status = 'throttled') AS n_throttled,
       count(*) FILTER (WHERE status = 'not_found') AS n_not_found,
       count(DISTINCT isbn) AS n_isbns
FROM classified GROUP BY attempt
"""


def isbn_fetch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ISBN: attempts, throttled attempts, the settling attempt, time to
    settle and whether a later answered page disagrees with the settled one."""
    classified = ops.classify_pages(_pages(spark, base_dir)).drop("html")
    answered = F.col("status") != THROTTLED
    agg = classified.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(~answered, 1)).alias("n_throttled"),
        F.min_by(F.when(answered, F.struct("attempt", "fetched_at")),
                 F.when(answered, F.col("attempt"))).alias("s"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count_distinct(F.when(answered, F.col("status"))).alias("_statuses"))
    return agg.select(
        "isbn", "n_attempts", "n_throttled", F.col("s.attempt").alias("settled_attempt"),
        "first_fetched_at",
        (F.unix_micros(F.col("s.fetched_at")) - F.unix_micros("first_fetched_at")).cast("double")
        .__truediv__(F.lit(1e6)).alias("settle_seconds"),
        (F.col("_statuses") > 1).alias("disagrees"))


ISBN_FETCH_HISTORY_SQL = "WITH" + _SETTLED_SQL + """
SELECT c.isbn, count(*) AS n_attempts, count(*) FILTER (WHERE c.status = 'throttled') AS n_throttled,
       any_value(s.attempt) AS settled_attempt, min(c.fetched_at) AS first_fetched_at,
       (epoch_us(any_value(s.fetched_at)) - epoch_us(min(c.fetched_at))) / 1e6 AS settle_seconds,
       count(DISTINCT c.status) FILTER (WHERE c.status <> 'throttled') > 1 AS disagrees
FROM classified c LEFT JOIN settled s USING (isbn)
GROUP BY c.isbn
"""


def subject_label_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many ISBNs show each subject label on their settled found page."""
    settled = _settled(spark, base_dir).where(F.col("status") == FOUND)
    return (settled.select("isbn", F.explode("subjects").alias("subject"))
            .groupBy("subject").agg(F.count_distinct("isbn").alias("n_isbns")))


SUBJECT_LABEL_FREQUENCY_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT subject, count(DISTINCT isbn) AS n_isbns
FROM (SELECT isbn, unnest(subjects) AS subject FROM settled_outcomes WHERE status = 'found')
GROUP BY subject
"""



def genre_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many ISBNs settle on each genre path, with its first segment."""
    settled = _settled(spark, base_dir).where(F.col("status") == FOUND)
    return (settled.groupBy("genre").agg(F.count_distinct("isbn").alias("n_isbns"))
            .withColumn("first_segment", F.substring_index("genre", ",", 1)))


GENRE_FREQUENCY_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT genre, count(DISTINCT isbn) AS n_isbns, split_part(genre, ',', 1) AS first_segment
FROM settled_outcomes WHERE status = 'found' GROUP BY genre
"""



def _segments(spark, base_dir) -> DataFrame:
    return ops.genre_segments(books_with_genre(spark, base_dir))


def genre_book_documents(spark: SparkSession, base_dir: str, output: str | None = None,
                         mode: str = "append") -> DataFrame:
    """One document per genre segment listing its books (ascending)."""
    docs = (_segments(spark, base_dir).groupBy("genre")
            .agg(F.sort_array(F.collect_list("book_id")).alias("book_ids"),
                 F.count(F.lit(1)).alias("n_books")))
    if output:
        write_documents(docs, output, mode=mode)
    return docs


GENRE_BOOK_DOCUMENTS_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT genre, list(book_id ORDER BY book_id) AS book_ids, count(*) AS n_books FROM segments GROUP BY genre
"""



def ratings_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid votes, books and mean vote per genre segment."""
    per_book = (read_table(spark, base_dir, "ratings").where(is_valid_vote())
                .groupBy("book_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    return (per_book.join(_segments(spark, base_dir), "book_id").groupBy("genre")
            .agg(F.sum("n").alias("n_ratings"), F.count_distinct("book_id").alias("n_books"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating")))


RATINGS_BY_GENRE_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT s.genre, count(*) AS n_ratings, count(DISTINCT r.book_id) AS n_books, avg(r.rating) AS mean_rating
FROM ratings r JOIN segments s USING (book_id) WHERE r.rating BETWEEN 1 AND 5
GROUP BY s.genre
"""



def user_genre_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and genre segment: valid votes, books and mean vote."""
    return (votes_by_label(read_table(spark, base_dir, "ratings"), _segments(spark, base_dir), "genre")
            .groupBy("user_id", "genre", "book_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
            .groupBy("user_id", "genre")
            .agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_books"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating")))


USER_GENRE_PROFILE_SQL = "WITH" + PAGE_OUTCOMES_CTE + """
SELECT r.user_id, s.genre, count(*) AS n_ratings, count(DISTINCT r.book_id) AS n_books,
       avg(r.rating) AS mean_rating
FROM ratings r JOIN segments s USING (book_id) WHERE r.rating BETWEEN 1 AND 5
GROUP BY r.user_id, s.genre
"""



def book_profile_documents(spark: SparkSession, base_dir: str, output: str | None = None,
                           mode: str = "append") -> DataFrame:
    """One combined document per book: title, genre status and path, top tag
    names and vote summary. Written as JSON with null fields kept."""
    books = read_table(spark, base_dir, "books").select("book_id", "goodreads_book_id", "title", "isbn")
    genres = ops.attach_settled(books, "isbn", _settled(spark, base_dir))
    top = top_named_tags(read_table(spark, base_dir, "book_tags"), read_table(spark, base_dir, "tags"))
    names = (top.where(F.col("tag_name").isNotNull()).groupBy("goodreads_book_id")
             .agg(F.sort_array(F.collect_set("tag_name")).alias("top_tag_names")))
    ratings = read_table(spark, base_dir, "ratings").where(F.col("book_id").isNotNull())
    stats = rating_stats_by(ratings.select("user_id", "book_id", "rating"), "book_id").select(
        "book_id", "n_valid", "mean_rating")
    docs = (genres.join(names, "goodreads_book_id", "left").join(stats, "book_id", "left")
            .select("book_id", "title", "status", "genre",
                    F.coalesce("top_tag_names", F.array().cast("array<string>")).alias("top_tag_names"),
                    F.coalesce("n_valid", F.lit(0)).alias("n_valid"), "mean_rating"))
    if output:
        write_documents(docs, output, mode=mode)
    return docs


BOOK_PROFILE_DOCUMENTS_SQL = "WITH" + PAGE_OUTCOMES_CTE + """,
ranked AS (SELECT goodreads_book_id, tag_id,
                  rank() OVER (PARTITION BY goodreads_book_id ORDER BY count DESC) AS rk FROM book_tags),
names AS (SELECT r.goodreads_book_id, list(DISTINCT t.tag_name ORDER BY t.tag_name) AS top_tag_names
          FROM ranked r JOIN tags t ON r.tag_id = t.tag_id
          WHERE r.rk <= 10 AND t.tag_name IS NOT NULL GROUP BY r.goodreads_book_id),
stats AS (SELECT book_id, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
                 avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
          FROM ratings WHERE book_id IS NOT NULL GROUP BY book_id)
SELECT b.book_id, b.title, g.status, g.genre, coalesce(n.top_tag_names, []) AS top_tag_names,
       coalesce(st.n_valid, 0) AS n_valid, st.mean_rating
FROM books b JOIN books_with_genre g USING (book_id)
LEFT JOIN names n ON n.goodreads_book_id = b.goodreads_book_id
LEFT JOIN stats st ON st.book_id = b.book_id
"""


