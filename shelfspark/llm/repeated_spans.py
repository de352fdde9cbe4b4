"""Long word sequences that a corpus repeats, found on its De Bruijn graph.

Edges are the runs of ``window`` consecutive words. Sending every edge through a
shuffle would cost more than the text itself, so edges travel in bundles:
neighbouring edges whose least inner k-mer is the same go as one row under that
k-mer. Equal edges always meet, since they hold the same k-mers. There each edge
learns the coordinates of its first occurrence.

A repeated path without branches keeps its distance to its source, so its pieces
compact to one span where neighbours on one diagonal of document and source touch.
Spans thus run as far as text and source agree.

Two edges count as equal if 48 bits of the hash of their least k-mer and all 64 bits
of their own hash agree. Bundles repeated within one slice of a task are settled
there; only the earliest is sent on, which keeps common passages from piling up.

Documents without a key are left out. Null and empty texts have no words.
Rows that repeat a key and a text share their coordinates, so neither is a
repetition of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfspark.config import ensure_checkpoint_dir
from shelfspark.llm.id_filter import is_marked, marked_slots, slot
from shelfspark.llm.text import Texts, mix, ranges, span_hashes, text_slices

WINDOW = 20
INNER = 6                  # words of the k-mers that edges are bundled by
EDGE_BYTES = 8             # of an edge's hash
EDGES_AT_ONCE = 2_000_000

BUNDLE = "bundle long, doc long, start long, n long, edges binary"
PIECE = "doc long, start long, n long, source long, source_start long"


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Least of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def _bundles(texts: Texts, docs: np.ndarray, window: int) -> pa.RecordBatch | None:
    """The edges of a slice of texts, in bundles."""
    at, edges = texts.windows(window)
    if not len(at):
        return None
    inner = min(INNER, window)
    places = np.arange(len(texts.starts) - inner + 1)
    key = _least(span_hashes(texts.words, places, places + inner) >> np.uint64(16), window - inner + 1)[at]
    opens = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1)]))
    n = np.diff(np.append(opens, len(at)))
    doc, start = docs[texts.row[at[opens]]], at[opens] - texts.first[texts.row[at[opens]]]

    # Of equal bundles, the earliest goes on as it is; the others are settled and carry no edges.
    order = np.lexsort((start, doc))
    _, earliest, same = np.unique(span_hashes(edges, opens, opens + n)[order], return_index=True, return_inverse=True)
    source = np.empty(len(order), dtype=np.int64)
    source[order] = order[earliest[same]]
    settled = (doc != doc[source]) | (start != start[source])
    sent = np.where(settled, 0, n)
    own = edges[ranges(opens, sent)].tobytes()
    offsets = np.append(0, np.cumsum(sent) * EDGE_BYTES).astype(np.int32)
    # A settled bundle goes where its document's number leads and is passed through; its source fills its edges.
    coordinates = np.stack([doc[source], start[source]], axis=1).astype("<i8")
    if settled.any():
        lengths = np.where(settled, 16, sent * EDGE_BYTES)
        content = np.empty(int(lengths.sum()), dtype=np.uint8)
        begin = np.cumsum(lengths) - lengths
        content[ranges(begin[~settled], lengths[~settled])] = np.frombuffer(own, dtype=np.uint8)
        content[ranges(begin[settled], lengths[settled])] = coordinates[settled].view(np.uint8).ravel()
        own, offsets = content.tobytes(), np.append(0, np.cumsum(lengths)).astype(np.int32)
    bundle = np.where(settled, mix(doc.astype(np.uint64) + start.astype(np.uint64)) >> np.uint64(16), key[opens]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(bundle), pa.array(doc), pa.array(start), pa.array(np.where(settled, -n, n)),
         pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(own)])],
        ["bundle", "doc", "start", "n", "edges"])


def _pieces(rows: pa.Table) -> pa.RecordBatch:
    """Repeated stretches of whole groups of bundles, with the coordinates of their first occurrence."""
    key, doc, start, n = (rows.column(i).to_numpy() for i in range(4))
    column = rows.column(4).combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    settled = np.flatnonzero(n < 0)
    known = content[ranges(offsets[settled], np.full(len(settled), 16))].view("<i8").reshape(-1, 2)

    open_rows = np.flatnonzero(n > 0)
    open_rows = open_rows[np.lexsort((start[open_rows], doc[open_rows]))]
    counts = n[open_rows]
    edges = content[ranges(offsets[open_rows], counts * EDGE_BYTES)].view("<u8")
    _, earliest, same = np.unique(edges, return_index=True, return_inverse=True)
    source, bundle = earliest[same], np.repeat(key[open_rows], counts)
    source = np.where(bundle == bundle[source], source, np.arange(len(source)))
    edge_doc, edge_start = np.repeat(doc[open_rows], counts), ranges(start[open_rows], counts)
    later = np.flatnonzero((edge_doc != edge_doc[source]) | (edge_start != edge_start[source]))
    d, s, sd, ss = edge_doc[later], edge_start[later], edge_doc[source[later]], edge_start[source[later]]
    opens = np.concatenate([[True] * (len(later) > 0), (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1) | (sd[1:] != sd[:-1]) | (ss[1:] != ss[:-1] + 1)])
    opens = np.flatnonzero(opens)
    length = np.diff(np.append(opens, len(later)))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(pair).astype(np.int64)) for pair in (
        (doc[settled], d[opens]), (start[settled], s[opens]), (-n[settled], length),
        (known[:, 0], sd[opens]), (known[:, 1], ss[opens]))], ["doc", "start", "n", "source", "source_start"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Handle rows sorted by bundle in portions that hold whole groups."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        waiting.append(batch)
        held += batch.column(4).nbytes // EDGE_BYTES
        if held > EDGES_AT_ONCE:
            rows = pa.Table.from_batches(waiting)
            keys = rows.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))                   # the last group may go on
            if cut:
                yield _pieces(rows.slice(0, cut))
            waiting = rows.slice(cut).combine_chunks().to_batches()
            held = sum(b.column(4).nbytes for b in waiting) // EDGE_BYTES if cut else 0
    if waiting:
        yield _pieces(pa.Table.from_batches(waiting))


def repeated_spans(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Stretches of words that occur earlier in the corpus, each as long as text and source agree.

    Earlier means in a document with a smaller key, or further up in the same.
    Returns ``doc``, ``start`` (word number), ``length`` (words, at least
    ``window``), ``source`` and ``source_start``.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for first, texts in text_slices(batch.column(1)):
                if found := _bundles(texts, docs[first:first + texts.rows], window):
                    yield found

    pieces = (documents.where(F.col(key).isNotNull())
              .select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(bundle, BUNDLE)
              .repartition("bundle").sortWithinPartitions("bundle").mapInArrow(_meet, PIECE)
              .withColumn("distance", F.col("source_start") - F.col("start")))
    # Pieces of one path lie on one diagonal: document, source and the distance between both.
    path = Window.partitionBy("doc", "source", "distance").orderBy("start")
    opens = F.coalesce(F.col("start") > F.lag(F.col("start") + F.col("n")).over(path), F.lit(True))
    return (pieces.withColumn("opens", opens.cast("int")).withColumn("part", F.sum("opens").over(path))
            .groupBy("doc", "source", "distance", "part")
            .agg(F.min("start").alias("start"), (F.max(F.col("start") + F.col("n")) - F.min("start") + window - 1).alias("length"))
            .select("doc", "start", "length", "source", (F.col("start") + F.col("distance")).alias("source_start")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        found = batch.column(2) if batch.num_columns > 2 else pa.nulls(len(batch))
        for text, spans in zip(batch.column(1), found, strict=True):
            words = (text.as_py() or "").encode().split()
            rest, at = [], 0
            for span in sorted(spans.as_py() or (), key=lambda s: s["start"]):
                rest += words[at:span["start"]]
                at = max(at, span["start"] + span["length"])
            rest += words[at:]
            n_words.append(len(words))
            n_removed.append(len(words) - len(rest))
            kept.append(b" ".join(rest).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["key", "n_words", "n_removed", "kept"])


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``n_words``, ``n_removed`` and the ``kept`` text (words joined by a space) of every document, by its key."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    spans = (repeated_spans(documents, key, text, window)
             .groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("spans")).checkpoint())
    marked = spark.sparkContext.broadcast(marked_slots(spans, "doc"))

    def chosen(batches: Iterator[pa.RecordBatch], repeating: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_marked(marked.value, batch.column(2).to_numpy()) == repeating)).select([0, 1])

    # Only texts that repeat something move to their spans; the others are handled where they are read.
    kind = documents.schema[key].dataType.simpleString()
    cut = f"key {kind}, n_words long, n_removed long, kept string"
    keyed = (documents.where(F.col(key).isNotNull())
             .select(F.col(key).alias("key"), F.col(text).alias("text"), slot(F.col(key).cast("long")).alias("slot")))
    repeating = (keyed.mapInArrow(lambda batches: chosen(batches, True), f"key {kind}, text string")
                 .join(spans, F.col("key").cast("long") == F.col("doc"), "left").select("key", "text", "spans").mapInArrow(_cut, cut))
    others = keyed.mapInArrow(lambda batches: _cut(chosen(batches, False)), cut)
    return repeating.unionByName(others).withColumnRenamed("key", key)


def deduplicated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 20 or more words that occur earlier in the corpus."""
    cut = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
