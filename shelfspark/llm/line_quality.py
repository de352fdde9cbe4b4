"""Document quality from lines labelled good or bad by a conditional random field.

A document is a chain of lines. Each line is described by its own shape (length,
symbols, capitals, repetition) and by that of the lines before and after it. The
forward-backward pass gives each line's chance of being good; their mean,
weighted by the lines' words, is turned into the document's score by a logistic
curve fitted on the same labelled documents.

A line inherits its document's label while learning. Null texts and texts
without a word have no lines and get the share of good documents among those
learned from (one half if there are none).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import crf
from shelfspark.llm.text import Texts, mix, row_sums, span_hashes, text_slices

SAMPLE_PER_LABEL = 1500       # labelled documents that the model is fitted on
GOOD_FROM = 0.3

_SYMBOL = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?"])
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LETTER = np.isin(np.arange(256) | 32, list(range(97, 123))) & (np.arange(256) < 128)
_STOP = np.isin(np.arange(256), list(b".?!"))
LINE_FEATURES = 10


def _line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that holds a word, the lines' words and the bounds of each text's lines."""
    data, first_word = texts.data, texts.starts
    if not len(first_word):
        return np.zeros((0, 3 * LINE_FEATURES + 1)), np.zeros(0), np.zeros(texts.rows + 1, dtype=np.int64)
    line = np.cumsum(data == 10)[first_word]                            # line feeds before each word
    opens = np.append(True, (np.diff(line) > 0) | (np.diff(texts.row) > 0))
    word_bounds = np.append(np.flatnonzero(opens), len(first_word))
    start, end = first_word[word_bounds[:-1]], texts.ends[word_bounds[1:] - 1]
    row = texts.row[word_bounds[:-1]]
    words = np.diff(word_bounds)
    length = end - start

    def share(kind: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[data]))
        return (total[end] - total[start]) / np.maximum(of, 1)

    def distinct(values: np.ndarray, group: np.ndarray) -> np.ndarray:
        _, earliest = np.unique(values ^ mix(group.astype(np.uint64)), return_index=True)
        new = np.zeros(len(values), dtype=bool)
        new[earliest] = True
        return new

    letters = share(_LETTER, np.ones(len(start)))
    seen_before = ~distinct(span_hashes(data, start, end), row)
    new_words = row_sums(distinct(texts.words, np.cumsum(opens)), word_bounds)
    own = np.stack([
        np.log1p(words) / 3, np.minimum(length / words, 30) / 10, np.minimum(share(_SYMBOL, words), 2),
        np.minimum(share(_DIGIT, length), 1), share(_UPPER, letters), _STOP[data[end - 1]], seen_before,
        1 - new_words / words, (words < 4), (share(_UPPER, letters) > 0.5)], axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = row[1:] == row[:-1]
    before[1:][same], after[:-1][same] = own[:-1][same], own[1:][same]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), words, np.searchsorted(row, np.arange(texts.rows + 1))


def _goodness(texts: Texts, weights: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word-weighted mean chance of good lines for each text, and whether it has lines."""
    features, words, bounds = _line_features(texts)
    good = crf.marginals(features @ weights, transition, bounds)[:, 1]
    return row_sums(good * words, bounds) / np.maximum(row_sums(words, bounds), 1), np.diff(bounds) > 0


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          most_per_label: int = SAMPLE_PER_LABEL, labels: DataFrame | None = None) -> dict:
    """Fit the field and the logistic curve on a bounded sample of labelled documents.

    Labels may come as a table of their own, ``labels``. The sample is then drawn from
    it, and only the texts of the sample are looked up.
    """
    known = (labelled if labels is None else labels).where(F.col(label).isin(0, 1))
    sample = crf.labelled_sample(known, key, label, most_per_label)
    if labels is not None:
        sample = labelled.select(key, text).join(F.broadcast(sample.select(key, label)), key)
    rows = sorted((value or "", int(good)) for value, good in sample.select(text, label).collect())
    counts = dict(known.groupBy(label).count().collect())
    prior = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    width = 3 * LINE_FEATURES + 1
    model = {"weights": np.zeros((width, 2)), "transition": np.zeros((2, 2)), "slope": 0.0, "offset": 0.0, "prior": prior}
    if len({good for _, good in rows}) < 2:
        model["offset"] = float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))
        return model
    truth = np.array([good for _, good in rows])
    [(_, texts)] = text_slices(pa.array([value for value, _ in rows]), slice_bytes=1 << 62)
    features, _, bounds = _line_features(texts)
    model["weights"], model["transition"] = crf.fit(
        np.repeat(truth, np.diff(bounds)), bounds, (width, 2), lambda w: features @ w, lambda g: features.T @ g, steps=150)
    mean, known = _goodness(texts, model["weights"], model["transition"])
    mean, truth = mean[known], truth[known]
    # The sample holds as many bad as good documents as it can; weights restore their true shares.
    weight = np.where(truth == 1, prior / max(truth.mean(), 1e-9), (1 - prior) / max(1 - truth.mean(), 1e-9))
    inputs, curve = np.stack([mean, np.ones_like(mean)], axis=1), np.zeros(2)
    for _ in range(25):                                                  # Newton's method, slightly regularised
        chance = 1 / (1 + np.exp(-inputs @ curve))
        hessian = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        curve = curve - np.linalg.solve(hessian, inputs.T @ (weight * (chance - truth)) + 0.1 * curve)
    model["slope"], model["offset"] = map(float, curve)
    return model


def score(documents: DataFrame, model: dict, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` from 0 to 1 for every document, by its key."""
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in text_slices(batch.column(1)):
                mean, known = _goodness(texts, model["weights"], model["transition"])
                scores.append(np.where(known, 1 / (1 + np.exp(-model["slope"] * mean - model["offset"])), model["prior"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["key", "score"])

    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~crf.held_out("doc_id")).select("doc_id", "quality")
    model = train(documents, labels=labels)
    return score(documents, model).select("doc_id", crf.held_out("doc_id").alias("held_out"), "score",
                                          (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
