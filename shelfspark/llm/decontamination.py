"""Benchmark decontamination with one automaton over all test passages.

Both sides are normalised alike: A-Z become lower case, every other ASCII
character that is no letter or digit becomes a space, and words are joined by
one space. Each run of ``window`` consecutive words of a benchmark item (the
whole item if it is shorter) is a pattern of one Aho-Corasick automaton. A text
is read once, whatever the number of patterns, and matches are carried back to
word numbers and character offsets of the original text.

A benchmark is a fixed set of test questions. Its patterns are broadcast in
blocks of at most ``block_bytes``, with an automaton for each, so a task's
memory stays bounded even if somebody passes a very large one.

Null and empty texts have no words and match nothing; repeated items count
once; items without an id mark words but can't be named. An empty benchmark
leaves every document clean.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.text import once_per_process

WINDOW = 10
BLOCK_BYTES = 8 << 20

_NORMAL = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))

HIT_FIELDS = "key {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start:long, end:long>>"


def _words(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_NORMAL).split()


def _joined(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "


def _blocks(benchmark: DataFrame, item: str, text: str, window: int,
            block_bytes: int) -> Iterator[dict[str, set[str]]]:
    """Patterns with the items they come from, in blocks of bounded size."""
    patterns: dict[str, set[str]] = {}
    size = 0
    for item_id, passage in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        words = _words(passage)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = _joined(words[i:i + window])
            size += 0 if pattern in patterns else len(pattern)
            patterns.setdefault(pattern, set()).update(() if item_id is None else (item_id,))
        if size > block_bytes:
            yield patterns
            patterns, size = {}, 0
    yield patterns


def _automaton(patterns: dict[str, set[str]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern, items in patterns.items():
        found.add_word(pattern, (pattern.count(" ") - 1, tuple(items)))
    if patterns:
        found.make_automaton()
    return found


def _original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets, in the text as given, of runs of marked words."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    inside = np.array([c != 32 for c in _NORMAL])[np.minimum(codes, 128)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    runs = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
    return [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(runs[::2], runs[1::2], strict=True)]


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every document: ``n_words``, ``n_hit``, the ``items`` found and the marked ``spans``.

    A word is marked if any occurrence of a pattern holds it. ``spans`` are
    character offsets in the original text, end exclusive.
    """
    context = documents.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in _blocks(benchmark, item, item_text, window, block_bytes)]
    run_id = uuid.uuid4().hex
    kind = documents.schema[key].dataType.simpleString()
    schema = HIT_FIELDS.format(kind=kind)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = once_per_process("automata", lambda: [_automaton(b.value) for b in blocks], run_id)
        for batch in batches:
            n_words, n_hit, items, spans = [], [], [], []
            for value in batch.column(1):
                original = value.as_py() or ""
                words = _words(original)
                normal = _joined(words)
                found: set[str] = set()
                ends = []
                for automaton in automata:
                    if len(automaton):
                        for end, (length, names) in automaton.iter(normal):
                            ends.append((end, length))
                            found.update(names)
                hit = np.zeros(len(words), dtype=bool)
                if ends:
                    # the pattern ends with the space after the word whose last character lies before it
                    word_ends = np.cumsum([len(w) + 1 for w in normal[1:-1].split(" ")])
                    for end, length in ends:
                        last = int(np.searchsorted(word_ends, end))
                        hit[last - length + 1:last + 1] = True
                n_words.append(len(words))
                n_hit.append(int(hit.sum()))
                items.append(sorted(found))
                spans.append(_original_spans(original, hit) if ends else [])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array(items, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["key", "n_words", "n_hit", "items", "spans"])

    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(scan, schema).withColumnRenamed("key", key))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = find_passages(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
