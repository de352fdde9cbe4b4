"""Token ids of many texts with a byte-level BPE tokenizer file.

Byte-level BPE cuts a text before a space that stands between words, so the ids
of "the old book" are those of "the", " old" and " book" in a row. Words recur,
so each is encoded once, and texts are put together from the ids of their
words. Texts with runs of white space, where that rule fails, are encoded whole,
and so are those that hold the string of an added token such as <|endoftext|>.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shelfspark.llm.text import Texts, once_per_process, ranges, span_hashes, text_slices

# How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KNOWN = 1_000_000
SPACE = 0x20

_NOT_SPACE = np.arange(256) != SPACE
# Bytes that may end, or begin, a white-space character of UTF-8.
_MAYBE_BLANK_END = np.isin(np.arange(256), [*range(9, 14), *range(0x1C, 0x21)]) | (np.arange(256) >= 0x80)
_MAYBE_BLANK_START = np.isin(np.arange(256), [*range(9, 14), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _byte_values() -> dict[str, int]:
    """The byte that each character stands for in the vocabulary of a byte-level tokenizer file.

    Printable bytes are written as themselves, the others as characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts to unsigned 32-bit ids.

    ``path`` names the JSON file of a byte-level BPE tokenizer whose ids follow
    the order of its merges. The string of an added token is that token in a text too.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["id"] for t in vocabulary["added_tokens"]}
        strings = [re.escape(t["content"].encode()) for t in vocabulary["added_tokens"]]
        self.added = re.compile(b"(?=" + b"|".join(strings) + b")") if strings else None
        self.with_added = Tokenizer.from_file(path)
        value = _byte_values()
        ranks = {bytes(value[c] for c in token): i
                 for token, i in vocabulary["model"]["vocab"].items() if i not in special}
        self.tokenizer = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.starts_with_space = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.starts_with_space[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)        # of known words, in order
        self.place = np.empty(0, dtype=np.int64)          # of each word's ids
        self.length = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a text without added tokens."""
        return np.array(self.tokenizer.encode_ordinary(text.decode()), dtype=np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode words that are not known yet; ``hashes`` are in order."""
        second = data[np.minimum(starts + 1, len(data) - 1)]
        joined = (data[starts] == SPACE) & ~_MAYBE_BLANK_START[second]
        lengths = np.zeros(len(starts), dtype=np.int64)
        # Words with a space in front can be encoded together: the tokens that start with a space part them.
        together = self.encode(data[ranges(starts[joined], (ends - starts)[joined])].tobytes())
        cuts = np.flatnonzero(self.starts_with_space[together])
        lengths[joined] = np.diff(np.append(cuts, len(together)))
        alone = [self.encode(data[a:b].tobytes()) for a, b in zip(starts[~joined], ends[~joined], strict=True)]
        lengths[~joined] = [len(a) for a in alone]
        place = np.empty(len(starts), dtype=np.int64)
        place[joined] = len(self.ids) + cuts
        place[~joined] = len(self.ids) + len(together) + np.cumsum([0, *map(len, alone)])[:-1]
        self.ids = np.concatenate([self.ids, together, *alone])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.place = np.insert(self.place, at, place)
        self.length = np.insert(self.length, at, lengths)

    def _encode_slice(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = texts.data, texts.offsets
        starts = texts.starts - ((texts.starts > offsets[texts.row]) & (texts.starts > 0))
        hashes, example, word = np.unique(span_hashes(data, starts, texts.ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > MAX_KNOWN:
            self._forget()
        if len(self.hashes):
            known = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes
        else:
            known = np.zeros(len(hashes), dtype=bool)
        if not known.all():
            new = example[~known]
            self._learn(data, hashes[~known], starts[new], texts.ends[new])
        at = np.searchsorted(self.hashes, hashes)[word]
        lengths = self.length[at]
        ids = self.ids[ranges(self.place[at], lengths)]
        bounds = np.append(0, np.cumsum(lengths))[texts.first]

        # Texts in which a run of white space holds a space that is not its last character.
        space = np.flatnonzero(data == SPACE)
        row = np.searchsorted(offsets, space, side="right") - 1
        last = space + 1 == offsets[row + 1]
        after = data[np.minimum(space + 1, len(data) - 1)]
        before = data[np.maximum(space - 1, 0)]
        loose = np.unique(row[last | (after == SPACE) | (_MAYBE_BLANK_END[before] & _MAYBE_BLANK_START[after])])
        added = [m.start() for m in self.added.finditer(data.tobytes())] if self.added else []
        holds_added = np.unique(np.searchsorted(offsets, added, side="right") - 1)
        if len(loose) or len(holds_added):
            parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            for i in loose:
                parts[i] = self.encode(data[offsets[i]:offsets[i + 1]].tobytes())
            for i in holds_added:
                text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
                parts[i] = np.array(self.with_added.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            ids, bounds = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return ids, bounds

    def encode_column(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of a slice of rows after the other, each with the bounds of its rows' ids."""
        for _, texts in text_slices(column, word_bytes=_NOT_SPACE):
            yield self._encode_slice(texts)


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    return once_per_process(f"encoder-{path}", lambda: Encoder(path))
