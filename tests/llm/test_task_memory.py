"""What tasks keep in memory while they go through a column of texts, and afterwards."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfspark.llm import language_id
from shelfspark.llm.text import SLICE_BYTES, once_per_process


def test_languages_hold_one_slice_at_a_time():
    rng = np.random.default_rng(0)
    model = language_id.LanguageModel(["a", "b"], rng.random((1 << language_id.FEATURE_BITS, 2)).astype(np.float32), np.eye(2))
    words = np.array([f"{n:06x}" for n in rng.integers(0, 1 << 24, 20_000)])
    texts = [" ".join(rng.choice(words, 100)) for _ in range(SLICE_BYTES // 700)]        # fill one slice

    def peak(column: list[str]) -> int:
        column = pa.array(column)
        tracemalloc.start()
        names, _ = language_id._languages(column, model)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(names) == len(column)
        return most

    peak(texts[:10])                                     # what stays for later tasks is made here
    assert peak(3 * texts) < 20 * SLICE_BYTES


def test_a_new_version_takes_the_place_of_the_old():
    made = []
    make = lambda: made.append(None) or len(made)
    assert [once_per_process("counted", make, v) for v in ("x", "x", "y", "y", "x")] == [1, 1, 2, 2, 3]
