"""Exact token counts of texts without merging most of their words.

A tokenizer that marks word ends builds each word by merging pieces, yet most
words of a text end up as one token. Which strings do is proved beforehand, by
encoding every string of the vocabulary alone. Words among them count as one
token at a glance; only the others are cut and merged, each once per task.

Texts are counted as a whole. A null text counts as empty, which has no tokens.
Repeated rows are counted alike and all returned; an empty table gives an empty
result. Other columns of the input are left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfspark.llm.text import LOWER, Texts, once_per_process, row_sums, span_hashes, text_slices

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
MAX_KNOWN = 500_000           # words whose counts a task remembers
MAX_KNOWN_BYTES = 64          # longer words are counted each time


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(path: str) -> list[str]:
    """The vocabulary's strings that are one token when they stand alone."""
    tokenizer = load_tokenizer(path)
    end = tokenizer.model.end_of_word_suffix
    if not end:
        raise ValueError(f"{path} does not mark the ends of words")
    added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    ended = (token.removesuffix(end) for token in tokenizer.get_vocab(with_added_tokens=False) if token.endswith(end))
    strings = sorted({s for s in map(_bytes_as_text, ended) if s and s not in added and not any(map(str.isspace, s))})
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1]


def _byte_of_character() -> dict[str, int]:
    """Vocabularies write printable bytes as themselves, the others as characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


_BYTE = _byte_of_character()


def _bytes_as_text(token: str) -> str | None:
    """What a vocabulary entry stands for, or None if it is only part of a character."""
    try:
        return bytes(_BYTE[c] for c in token).decode()
    except (KeyError, UnicodeDecodeError):
        return None


class TokenCounter:
    """Counts tokens, given the strings that are one token alone."""

    def __init__(self, path: str, whole: list[str]):
        self.tokenizer = load_tokenizer(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = frozenset(whole)
        words = [s.encode() for s in whole]
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        self.whole_hashes = np.sort(span_hashes(np.frombuffer(b"".join(words), dtype=np.uint8),
                                                np.append(0, ends[:-1]).astype(np.int64), ends))
        self.known: dict[bytes, int] = {}

    def count_word(self, word: bytes) -> int:
        """Tokens of a string without white space."""
        text = word.decode()
        if any(a in text for a in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        text = self.tokenizer.normalizer.normalize_str(text)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return sum(1 if text[a:b] in self.whole else len(self.tokenizer.model.tokenize(piece)) for piece, (a, b) in pieces)

    def _remembered(self, word: bytes) -> int:
        found = self.known.get(word)
        if found is None:
            found = self.count_word(word)
            if len(word) <= MAX_KNOWN_BYTES:
                if len(self.known) >= MAX_KNOWN:
                    self.known.clear()
                self.known[word] = found
        return found

    def count(self, texts: Texts) -> np.ndarray:
        """Tokens of each text of a slice."""
        # The tokenizer lower-cases words itself, so the case of A-Z makes no difference to a whole token.
        hashes = span_hashes(LOWER[texts.data], texts.starts, texts.ends)
        at = np.minimum(np.searchsorted(self.whole_hashes, hashes), len(self.whole_hashes) - 1)
        rest = np.flatnonzero(self.whole_hashes[at] != hashes)
        _, example, word = np.unique(texts.words[rest], return_index=True, return_inverse=True)
        data = texts.data
        merged = np.array([self._remembered(data[a:b].tobytes()) for a, b in
                           zip(texts.starts[rest[example]], texts.ends[rest[example]], strict=True)], dtype=np.int64)
        tokens = np.ones(len(hashes), dtype=np.int64)
        tokens[rest] = merged[word]
        return row_sums(tokens, texts.first)


def count_tokens(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (in UTF-8) and ``n_tokens`` of every text, begin and end tokens not counted."""
    whole = whole_tokens(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_process(f"token-counter-{path}", lambda: TokenCounter(path, whole))
        for batch in batches:
            parts = [(np.diff(texts.offsets), counter.count(texts)) for _, texts in text_slices(batch.column(1))]
            if parts:
                n_bytes, n_tokens = (pa.array(np.concatenate(p).astype(np.int64)) for p in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["key", "n_bytes", "n_tokens"])

    kind = documents.schema[key].dataType.simpleString()
    counted = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer: str | None = None,
                          limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one context of ``limit`` tokens."""
    counted = count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer or tokenizer_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
