"""The catalogue's nested documents, published to a document store in one run."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.config import new_run_dir
from shelfspark.operators.projection import project_rename
from shelfspark.operators.tags import filter_tag_names, name_tags
from shelfspark.sources.document_store import Collection, DocumentStore, FolderStore, publish
from shelfspark.sources.tables import read_table


def _collections(spark: SparkSession, base_dir: str) -> list[Collection]:
    """Votes by user, votes by book, and fiction and biography tags by book."""
    ratings = read_table(spark, base_dir, "ratings")
    by_user = project_rename(ratings, {"user_id": "id_utente", "book_id": "id_goodreadBook", "rating": "vote"})
    by_book = project_rename(ratings.where(F.col("book_id").isNotNull()),
                             {"book_id": "goodreads_book_id", "user_id": "id_user", "rating": "vote"})
    tags = filter_tag_names(name_tags(read_table(spark, base_dir, "book_tags"), read_table(spark, base_dir, "tags")))
    return [Collection("usersRatings", by_user, "id_utente", "ratings", ("id_goodreadBook", "vote")),
            Collection("booksRatings", by_book, "goodreads_book_id", "ratings", ("id_user", "vote")),
            Collection("BooksTags", tags.withColumnRenamed("goodreads_book_id", "gr_id"), "gr_id", "data",
                       ("tag_id", "count", "tag_name"))]


def document_store_export(spark: SparkSession, base_dir: str, store: DocumentStore | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Publish all user, book and tag documents, and list what the store then holds.

    A stopped or failed run shows nothing and can be started again under its
    ``run_id``; a finished one adds nothing. Without a ``store``, a new folder under the
    session's checkpoint folder is one.
    """
    store = store or FolderStore(new_run_dir(spark, "document_store_export"))
    collections = _collections(spark, base_dir)
    publish(spark, store, run_id or uuid.uuid4().hex, collections)
    held = [store.read(spark, c.name, f"{c.key} long, {c.entries} array<struct<{c.fields[0]}:long>>")
            .select(F.lit(c.name).alias("collection"), F.col(c.key).alias("doc_id"),
                    F.size(c.entries).cast("long").alias("n_entries")) for c in collections]
    return reduce(DataFrame.unionByName, held)


DOCUMENT_STORE_EXPORT_SQL = """
SELECT 'usersRatings' AS collection, user_id AS doc_id, count(*) AS n_entries FROM ratings GROUP BY user_id
UNION ALL
SELECT 'booksRatings', book_id, count(*) FROM ratings WHERE book_id IS NOT NULL GROUP BY book_id
UNION ALL
SELECT 'BooksTags', goodreads_book_id, count(*) FROM book_tags JOIN tags USING (tag_id)
WHERE tag_name IN ('fiction', 'biography') GROUP BY goodreads_book_id
"""
