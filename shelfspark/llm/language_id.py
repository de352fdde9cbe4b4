"""Languages of texts, word by word, with a conditional random field.

Every word is a step of a chain, so a text may switch languages. A word is
described by hashed features: its affixes, its character n-grams and the word
itself as an entry of a lexicon. The language of a text is the one with the
largest sum of word probabilities, and the score is its share.

The model is learned from texts that have one language each. Lines of different
texts are joined to chains while learning, which teaches it how often to switch.
Texts that are null or hold no letter are ``und`` with score 0; so is every text
if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import crf
from shelfspark.llm.text import Texts, ranges, row_sums, text_slices

FEATURE_BITS = 15
SAMPLE_PER_LANGUAGE = 80     # texts of each language that the model is fitted on
UNDETERMINED = "und"
ROWS_AT_ONCE = 1000          # of the documents that are passed on


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, one word after the other, with the bounds of each word's."""
    lengths = ends - starts + 2
    padded = np.full(int(lengths.sum()) + 4, 0x20, dtype=np.uint64)      # each word between two spaces
    begin = np.cumsum(lengths) - lengths
    padded[ranges(begin + 1, ends - starts)] = data[ranges(starts, ends - starts)]
    left = np.repeat(lengths, lengths) - (np.arange(lengths.sum()) - np.repeat(begin, lengths))   # bytes to the word's end
    found = np.empty((len(left), 3), dtype=np.uint16)                     # holds FEATURE_BITS
    kept = np.empty((len(left), 3), dtype=bool)
    code = padded[:-4]
    for i, size in enumerate((2, 3, 4)):                 # with the spaces, these cover prefixes and suffixes too
        code = code | padded[size - 1:len(padded) - 5 + size] << np.uint64(8 * (size - 1))
        found[:, i] = (code * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(size)) >> np.uint64(64 - FEATURE_BITS)
        kept[:, i] = left >= size
    counts = row_sums(kept.sum(axis=1), np.append(begin, len(left)))
    lexicon = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.uint16)
    numbers = np.insert(found[kept], np.cumsum(counts) - counts, lexicon)
    return numbers, np.append(0, np.cumsum(counts + 1))


def _word_types(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words of a slice, and which of them each word is."""
    hashes, example, word = np.unique(texts.words, return_index=True, return_inverse=True)
    numbers, bounds = _features(texts.data, texts.starts[example], texts.ends[example], hashes)
    return numbers, bounds, word


def _scores(weights: np.ndarray, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    if len(bounds) < 2:
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[numbers], bounds[:-1], axis=0) / np.sqrt(np.diff(bounds))[:, None]


def train(samples: DataFrame, text: str = "text", language: str = "lang", most_per_language: int = SAMPLE_PER_LANGUAGE,
          key: str = "doc_id") -> LanguageModel:
    """Fit the field on a bounded sample of labelled texts."""
    known = samples.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = crf.labelled_sample(known, key, language, most_per_language).select(text, language).collect()
    rows = [(line, name) for value, name in sorted(map(tuple, rows)) for line in value.split("\n") if line.strip()]
    languages = sorted({name for _, name in rows})
    if not rows:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0)), np.zeros((0, 0)))
    order = np.random.default_rng(0).permutation(len(rows))
    lines = pa.array([rows[i][0] for i in order])
    own = np.array([languages.index(rows[i][1]) for i in order])
    [(_, texts)] = text_slices(lines, lower=True, slice_bytes=1 << 62)
    numbers, bounds, word = _word_types(texts)
    spread = 1 / np.sqrt(np.diff(bounds))
    size, n = 1 << FEATURE_BITS, len(languages)

    def collect(gradient: np.ndarray) -> np.ndarray:
        by_type = [np.bincount(word, gradient[:, i], minlength=len(spread)) * spread for i in range(n)]
        return np.stack([np.bincount(numbers, np.repeat(g, np.diff(bounds)), minlength=size) for g in by_type], axis=1)

    chains = np.append(texts.first[:-1:3], texts.first[-1])            # three lines make a chain
    weights, transition = crf.fit(own[texts.row], chains, (size, n), lambda w: _scores(w, numbers, bounds)[word],
                                  collect, steps=20, rate=0.3)
    return LanguageModel(languages, weights.astype(np.float32), transition)


def _shares(texts: Texts, model: LanguageModel) -> np.ndarray:
    """Share of each language in each text of a slice."""
    if not model.languages:
        return np.zeros((texts.rows, 0))
    numbers, bounds, word = _word_types(texts)
    emission = _scores(model.weights, numbers, bounds)[word]
    del numbers, bounds, word
    chance = crf.marginals(emission, model.transition, texts.first)
    sums = np.stack([row_sums(c, texts.first) for c in chance.T], axis=1)
    return sums / np.maximum(texts.counts, 1)[:, None]


def _languages(column: pa.Array, model: LanguageModel) -> tuple[list[str], list[float]]:
    """Main language and its share for each text of a column."""
    shares = []
    for _, texts in text_slices(column, lower=True):
        shares.append(_shares(texts, model))
        del texts                                        # before the next slice is made, so that one is held at a time
    names, scores = [], []
    for value, share in zip(column, np.concatenate(shares) if shares else [], strict=True):
        known = len(share) and any(map(str.isalpha, value.as_py() or ""))
        names.append(model.languages[int(share.argmax())] if known else UNDETERMINED)
        scores.append(min(1.0, float(share.max())) if known else 0.0)
    return names, scores


def identify(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` of every text, by its key."""
    kind = documents.schema[key].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))     # FEATURE_BITS fixes its size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value)
        for batch in batches:
            names, scores = _languages(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["key", "lang_pred", "score"])

    return (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key))


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents that have a language, with all of their columns, in one pass over the texts.

    Where ``language`` is null, it becomes the text's main language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))
    place, given = documents.columns.index(text), documents.columns.index(language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(**shared.value)
        for batch in batches:
            found = pa.array(_languages(batch.column(place), model)[0], pa.string())
            columns = batch.columns
            columns[given] = pc.coalesce(columns[given], found.cast(columns[given].type))
            known = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            for start in range(0, len(known), ROWS_AT_ONCE):                # whole batches of texts would be held twice
                rows = slice(start, start + ROWS_AT_ONCE)
                yield known[rows].filter(pc.not_equal(found[rows], UNDETERMINED))

    return documents.mapInArrow(run, documents.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document, learned from four fifths of them."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(documents.where(~crf.held_out("doc_id")))
    return identify(documents, model).select("doc_id", crf.held_out("doc_id").alias("held_out"), "lang_pred", "score")
