"""Declared schemas of the catalogue, page and place tables.

Reading with a declared schema keeps ids as BIGINT and ISBNs as text (no
leading zeros lost to type inference) and makes schema drift in the input
fail loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("rated_at", T.TimestampType()),
])

BOOKS = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("goodreads_book_id", T.LongType()),
    T.StructField("work_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("isbn13", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("original_publication_year", T.LongType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("language_code", T.StringType()),
])

BOOK_TAGS = T.StructType([
    T.StructField("goodreads_book_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("count", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("tag_id", T.LongType()),
    T.StructField("tag_name", T.StringType()),
])

TO_READ = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
])

BOOK_LINES = T.StructType([
    T.StructField("line", T.StringType()),
])

BOOK_PAGES = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

PLACES = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("updated_at", T.TimestampType()),
])

PLACE_SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("radius_m", T.DoubleType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

PLACE_RESPONSES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "books": BOOKS,
    "book_tags": BOOK_TAGS,
    "tags": TAGS,
    "to_read": TO_READ,
    "book_lines": BOOK_LINES,
    "book_pages": BOOK_PAGES,
    "places": PLACES,
    "place_searches": PLACE_SEARCHES,
    "place_responses": PLACE_RESPONSES,
}

CATALOG_TABLES = ("ratings", "books", "book_tags", "tags", "to_read")
