"""Words and word sequences of many texts at once, as NumPy arrays.

Operators on whole corpora spend most of their time splitting text, so this is
done on the byte buffer of an Arrow column instead of string by string. A
column is handled in slices of a bounded number of bytes (a longer text makes a
slice of its own), which keeps the memory of a task independent of how many
rows an Arrow batch holds.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

# Bytes 0x20 and 0x09-0x0D separate words; every other byte belongs to one.
IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False

# Lower-cases A-Z and leaves all other bytes, so also those of UTF-8, alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def once_per_process(name: str, make: Callable[[], Any], version: Any = None) -> Any:
    """What ``make`` returns, made once in this process and kept for its later tasks.

    Another ``version`` takes the place of the one before.
    """
    kept = sys.modules.setdefault("_corpus_task_cache", ModuleType("_corpus_task_cache")).__dict__
    if name not in kept or kept[name][0] != version:
        kept.pop(name, None)
        kept[name] = version, make()
    return kept[name][1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if size <= SLICE_BYTES:
        return once_per_process("powers", lambda: _make_powers(SLICE_BYTES))
    return _make_powers(size)


def _make_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size + 1, _BASE, dtype=np.uint64)
    down = np.full(size + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many spans, from one running sum."""
    up, down = _powers(len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    total[1:] = values
    total[1:] += np.uint64(1)
    total[1:] *= up[:len(values)]
    np.cumsum(total[1:], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Texts:
    """The words of a slice of texts: byte spans, owning row and hash of each.

    ``word_bytes`` says for each byte whether it is part of a word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                 word_bytes: np.ndarray = IS_WORD_BYTE):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        self.rows = len(offsets) - 1
        inside = word_bytes[self.data]
        before = np.zeros(len(inside) + 1, dtype=bool)
        before[1:] = inside
        before[offsets] = False          # a text never continues the word of the last one
        after = np.zeros(len(inside) + 1, dtype=bool)
        after[:-1] = inside
        after[offsets] = False
        self.starts = np.flatnonzero(inside & ~before[:-1])
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        # first[i]:first[i + 1] are the words of row i
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(self.rows), self.counts)

    @property
    def words(self) -> np.ndarray:
        if not hasattr(self, "_words"):
            self._words = span_hashes(self.data, self.starts, self.ends)
        return self._words

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of ``size`` words inside one text."""
        at = np.arange(len(self.starts) - size + 1) if len(self.starts) >= size else np.empty(0, dtype=np.int64)
        at = at[self.row[at] == self.row[at + size - 1]]
        return at, span_hashes(self.words, at, at + size)

    def covered(self, at: np.ndarray, size: int) -> np.ndarray:
        """Which words lie in any of the runs of ``size`` words that start at ``at``."""
        edges = np.zeros(len(self.starts) + 1, dtype=np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + size, -1)
        return np.cumsum(edges[:-1]) > 0

    def per_row(self, weights: np.ndarray) -> np.ndarray:
        """Sum of a value given for each word, by row."""
        return row_sums(weights, self.first)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_slices(column: pa.Array, lower: bool = False, word_bytes: np.ndarray = IS_WORD_BYTE,
                slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into slices of about ``slice_bytes``; null counts as empty.

    Yields the position of each slice's first row with its words. The slices
    cover every row once, in order.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.empty(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, Texts(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start], lower,
                           word_bytes)
        start = stop
