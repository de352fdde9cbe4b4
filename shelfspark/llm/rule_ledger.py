"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule, so a policy is only a mask over the bits: trying
another policy, or asking what a rule costs, never reads a text again.

Texts are measured as a whole. A null text has no words. Repeated rows are
judged alike and all returned; an empty table gives an empty ledger. Columns of
the input whose names the ledger uses are left out of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.text import IS_WORD_BYTE, Texts, row_sums, span_hashes, text_slices, mix

REPEAT_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_LETTER = np.isin(np.arange(256) | 32, list(range(ord("a"), ord("z") + 1))) & (np.arange(256) < 128)
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80     # bytes that begin a character of UTF-8


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, Column]:
    """Name of each rule and the condition under which a document fails it.

    Rule i sets bit i. New rules go at the end, so that stored ledgers stay valid.
    """
    return {
        "too_few_words": F.col("n_words") < 10,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
        "many_symbols": _share("n_symbols", "n_words") > 0.25,
        "repeated_lines": _share("n_dup_lines", "n_lines") > 0.3,
        "shouting": _share("n_upper", "n_letters") > 0.4,
        "odd_word_length": ~_share("word_chars", "n_words").between(2, 20),
    }


# Masks by version, as rule names.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "many_symbols", "repeated_lines", "shouting", "odd_word_length"),
}


def measure_slice(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of each text of a slice."""
    data, offsets, first = texts.data, texts.offsets, texts.first
    in_text = lambda flags: row_sums(flags, offsets)

    # Lines: spans between line feeds; those without a word don't count.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), len(data))
    ends = np.where((ends > starts) & (data[np.maximum(ends, 1) - 1] == 10), ends - 1, ends)
    line_row = np.searchsorted(offsets, starts, side="right") - 1
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends, line_row = starts[worded], ends[worded], line_row[worded]
    lines = span_hashes(data, starts, ends) ^ mix(line_row.astype(np.uint64))
    _, earliest = np.unique(lines, return_index=True)
    again = np.ones(len(lines), dtype=bool)
    again[earliest] = False

    at, runs = texts.windows(REPEAT_WORDS)
    _, inverse, times = np.unique(runs ^ mix(texts.row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = texts.covered(at[times[inverse] > 1], REPEAT_WORDS)
    return {
        "n_words": texts.counts,
        "word_chars": in_text(_CODE_POINT[data] & IS_WORD_BYTE[data]),
        "n_symbols": in_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_row[again], minlength=texts.rows),
        "n_repeat_words": row_sums(repeated, first),
        "n_lines": np.bincount(line_row, minlength=texts.rows),
        "n_letters": in_text(_LETTER[data]),
        "n_upper": in_text(_UPPER[data]),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [measure_slice(texts) for _, texts in text_slices(batch.column(1))]
        if parts:
            columns = [np.concatenate([p[m] for p in parts]).astype(np.int64) for m in MEASURES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["key", *MEASURES])


def ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, measures and ``failed`` (bit i: rule i failed) of every document."""
    kind = documents.schema[key].dataType.simpleString()
    measured = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _measure, f"key {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(fails, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, fails in enumerate(rules().values())]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits)).withColumnRenamed("key", key)


def policy_mask(policy: str | tuple[str, ...]) -> int:
    """Mask of the rules that a named policy, or a list of rules, applies."""
    names = list(rules())
    return reduce(or_, (1 << names.index(r) for r in (POLICIES[policy] if isinstance(policy, str) else policy)), 0)


def keeps(policy: str | tuple[str, ...], failed: str = "failed") -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablations(entries: DataFrame, policy: str | tuple[str, ...]) -> DataFrame:
    """What each rule of a policy costs: documents that fail it, and that only it removes.

    Works on counts by distinct failure bits, of which there are at most two to
    the power of the number of rules.
    """
    mask = policy_mask(policy)
    groups = (entries.select(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
              .groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
    names = [(i, name) for i, name in enumerate(rules()) if mask >> i & 1]
    rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                               for i, name in names])).alias("r")
    return (groups.select("bits", "n", rule).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule")))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures, failure bits and the current policy's verdict for every document."""
    entries = ledger(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~keeps("base")).alias("base_failed"), keeps("v1").alias("kept"), "failed")
