"""Publishing nested documents to a document store, each exactly once.

A run writes one or more collections and becomes visible in one step at its end.
Tasks stage documents through Spark's data source interface; what a failed or
repeated task left behind is never part of the run. A run is known by the id that
its caller gives it: started again after it ended, it adds nothing.

Where documents go is up to the caller, who passes a :class:`DocumentStore`.
:class:`FolderStore` keeps collections as JSON Lines files in any folder that
Arrow's file systems reach. A store for a database implements the same methods
with the database's client.
"""

from __future__ import annotations

import json
import sys
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# Python workers receive this module's code with the writers they run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DocumentStore(ABC):
    """Where documents are kept. Stores travel to tasks, so they must be picklable."""

    @abstractmethod
    def stage(self, collection: str, pieces: Iterator[str]) -> str:
        """Store the text of some documents, out of sight, and return a name for them. Runs in a task."""

    @abstractmethod
    def prepare(self, attempt: str, collection: str, staged: list[str]) -> None:
        """Remember what an attempt at a run has staged for a collection."""

    @abstractmethod
    def publish(self, run: str, attempt: str) -> None:
        """Make everything that an attempt prepared visible at once, unless the run already is."""

    @abstractmethod
    def is_published(self, run: str) -> bool:
        """Whether a run is visible."""

    @abstractmethod
    def discard(self, staged: list[str]) -> None:
        """Forget documents that were staged by a write that failed."""

    @abstractmethod
    def read(self, spark: SparkSession, collection: str, schema: str) -> DataFrame:
        """The visible documents of a collection."""


class FolderStore(DocumentStore):
    """Collections as JSON Lines files below a folder, which must be shared storage on a cluster."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")

    def _place(self, *names: str) -> tuple[FileSystem, str]:
        files, folder = FileSystem.from_uri(self.uri)
        return files, "/".join([folder, *names])

    def _put(self, text: str, folder: str, name: str) -> None:
        """Write a small file that is either whole or absent."""
        files, path = self._place(folder)
        files.create_dir(path)
        temporary = f"{path}/.{uuid.uuid4().hex}"
        with files.open_output_stream(temporary) as out:
            out.write(text.encode())
        files.move(temporary, f"{path}/{name}")

    def _get(self, folder: str, name: str) -> str:
        files, path = self._place(folder, name)
        with files.open_input_stream(path) as file:
            return file.read().decode()

    def stage(self, collection: str, pieces: Iterator[str]) -> str:
        name = f"{quote(collection, safe='')}/{uuid.uuid4().hex}.json"
        files, path = self._place(name)
        files.create_dir(path.rpartition("/")[0])
        with files.open_output_stream(path, buffer_size=1 << 20) as out:
            for piece in pieces:
                out.write(piece.encode())
        return name

    def prepare(self, attempt: str, collection: str, staged: list[str]) -> None:
        self._put(json.dumps(staged), f"_attempts/{attempt}", quote(collection, safe=""))

    def publish(self, run: str, attempt: str) -> None:
        if not self.is_published(run):
            self._put(attempt, "_runs", quote(run, safe=""))

    def is_published(self, run: str) -> bool:
        files, path = self._place("_runs", quote(run, safe=""))
        return files.get_file_info(path).type != FileType.NotFound

    def discard(self, staged: list[str]) -> None:
        for name in staged:
            files, path = self._place(name)
            files.delete_file(path)

    def _staged(self, collection: str) -> Iterator[str]:
        files, path = self._place("_runs")
        for run in files.get_file_info(FileSelector(path, allow_not_found=True)):
            if not run.base_name.startswith("."):
                attempt = f"_attempts/{self._get('_runs', run.base_name)}"
                files, prepared = self._place(attempt, quote(collection, safe=""))
                if files.get_file_info(prepared).type != FileType.NotFound:
                    yield from json.loads(self._get(attempt, quote(collection, safe="")))

    def read(self, spark: SparkSession, collection: str, schema: str) -> DataFrame:
        names = [f"{self.uri}/{name}" for name in self._staged(collection)]
        return spark.read.schema(schema).json(names) if names else spark.createDataFrame([], schema)


@dataclass
class _Staged(WriterCommitMessage):
    name: str


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    """Texts that make up one document per line, from rows of (start of the document, entry) in order.

    A document is never held whole, so it may be larger than the memory of a task.
    """
    current = None
    for batch in batches:
        runs, entries, start = pc.run_end_encode(batch.column(0)), batch.column(1).to_pylist(), 0
        for head, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            if head == current:
                yield ","
            else:
                yield head if current is None else f"]}}\n{head}"
                current = head
            yield ",".join(entries[start:end])
            start = end
    if current is not None:
        yield "]}\n"


class _Writer(DataSourceArrowWriter):
    def __init__(self, store: DocumentStore, options: dict[str, str]):
        self.store, self.attempt, self.collection = store, options["attempt"], options["collection"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Staged:
        return _Staged(self.store.stage(self.collection, _documents(iterator)))

    def commit(self, messages: list[_Staged | None]) -> None:
        self.store.prepare(self.attempt, self.collection, [m.name for m in messages if m])

    def abort(self, messages: list[_Staged | None]) -> None:
        self.store.discard([m.name for m in messages if m])


def _source(store: DocumentStore) -> type[DataSource]:
    class Documents(DataSource):
        @classmethod
        def name(cls) -> str:
            return "documents"

        def writer(self, schema, overwrite: bool) -> _Writer:
            return _Writer(store, self.options)

    return Documents


@dataclass(frozen=True)
class Collection:
    """Documents ``{key: ..., entries: [{...}, ...]}``, one per value of ``key``.

    ``rows`` has one row per entry, with the key and the fields of the entries, by
    which each document's entries are sorted, nulls first.
    """
    name: str
    rows: DataFrame
    key: str
    entries: str
    fields: tuple[str, ...]

    def lines(self) -> DataFrame:
        """Start of the document, and entry, of each row; a document's rows stand together in one task."""
        as_json = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
        head = F.concat(F.regexp_replace(as_json(self.key), r"\}$", ""), F.lit(f',"{self.entries}":['))
        return (self.rows.repartition(self.key).sortWithinPartitions(self.key, *self.fields)
                .select(head.alias("head"), as_json(*self.fields).alias("entry")))


def publish(spark: SparkSession, store: DocumentStore, run: str, collections: list[Collection]) -> None:
    """Write some collections as one run; nothing is written if the run is already published."""
    if store.is_published(run):
        return
    attempt = uuid.uuid4().hex
    spark.dataSource.register(_source(store))
    for collection in collections:
        (collection.lines().write.format("documents").mode("append")
         .options(attempt=attempt, collection=collection.name).save())
    store.publish(run, attempt)
