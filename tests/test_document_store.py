"""The document store: every document once, whatever happens to the run that writes it."""

from __future__ import annotations

import json
import os

import pytest

from shelfspark.plans import rating_documents, tags
from shelfspark.plans.document_export import document_store_export
from shelfspark.sources.document_store import Collection, FolderStore, publish
from tests.oracle import normalise


class Unreliable(FolderStore):
    """Fails while it writes one collection until the file ``mended`` exists."""

    def __init__(self, uri, broken, mended):
        super().__init__(uri)
        self.broken, self.mended = broken, mended

    def stage(self, collection, pieces):
        name = super().stage(collection, pieces)
        if collection == self.broken and not os.path.exists(self.mended):
            raise OSError("made-up failure")
        return name


def _documents(spark, store):
    schemas = {"usersRatings": "id_utente long, ratings array<struct<id_goodreadBook:long,vote:long>>",
               "booksRatings": "goodreads_book_id long, ratings array<struct<id_user:long,vote:long>>",
               "BooksTags": "gr_id long, data array<struct<tag_id:long,count:long,tag_name:string>>"}
    return {name: normalise(store.read(spark, name, schema).collect()) for name, schema in schemas.items()}


@pytest.mark.parametrize("broken", ["usersRatings", "BooksTags"])
def test_a_run_is_visible_whole_and_once(spark, odd_dir, tmp_out, broken):
    from shelfspark.sources import document_store
    mended = os.path.join(tmp_out, "mended")
    store = Unreliable(os.path.join(tmp_out, "store"), broken, mended)
    document_store.cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
    with pytest.raises(Exception, match="made-up failure"):
        document_store_export(spark, odd_dir, store, "monday")
    assert not any(_documents(spark, store).values())

    open(mended, "w").close()
    first = document_store_export(spark, odd_dir, store, "monday").collect()
    want = {"usersRatings": rating_documents.user_rating_documents, "booksRatings": rating_documents.book_rating_documents,
            "BooksTags": tags.fiction_biography_tag_documents}
    want = {name: normalise(job(spark, odd_dir).collect()) for name, job in want.items()}
    assert _documents(spark, store) == want
    assert sorted(document_store_export(spark, odd_dir, store, "monday").collect()) == sorted(first)
    assert sorted(document_store_export(spark, odd_dir, store, "tuesday/2").collect()) == sorted(first * 2)


def test_documents_are_written_entry_by_entry(spark, tmp_out):
    """Entries of one document arrive in many batches; names and nulls are kept as they are."""
    rows = spark.range(30_000).selectExpr("id % 2 AS k", "30000 - id AS n", "if(id = 7, NULL, 'a \"}]') AS s")
    store = FolderStore("file://" + os.path.join(tmp_out, "a-store"))
    publish(spark, store, "r", [Collection("c/1", rows, "k", "list", ("n", "s"))])
    [folder] = [d for d in os.listdir(os.path.join(tmp_out, "a-store")) if d.startswith("c")]
    lines = [json.loads(line) for f in os.listdir(os.path.join(tmp_out, "a-store", folder))
             for line in open(os.path.join(tmp_out, "a-store", folder, f))]
    assert sorted(d["k"] for d in lines) == [0, 1]
    for d in lines:
        assert d["list"] == [{"n": n, "s": None if n == 29_993 else 'a "}]'} for n in range(1, 30_001) if n % 2 == d["k"]]
