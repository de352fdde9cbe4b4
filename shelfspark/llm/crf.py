"""Linear-chain conditional random fields over many sequences at once, in NumPy.

Items of all sequences lie one after the other; ``bounds[i]:bounds[i + 1]`` are
those of sequence i. Step t of the forward and backward passes handles the t-th
item of every sequence that is long enough, so the number of NumPy calls depends
on the longest sequence alone. Probabilities are rescaled at each step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _passes(emission: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward and backward probabilities, and the exponentiated emissions."""
    seen = np.exp(emission - emission.max(axis=1, keepdims=True))
    step = np.exp(transition - transition.max())
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, longest = bounds[:-1][order], int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest + 1), side="left")    # sequences longer than t
    for t in range(longest):
        at = starts[:active[t]] + t
        now = seen[at] * (forward[at - 1] @ step if t else 1.0)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        now = (seen[at + 1] * backward[at + 1]) @ step.T
        backward[at] = now / now.sum(axis=1, keepdims=True)
    return forward, backward, seen


def marginals(emission: np.ndarray, transition: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of each label for each item, given its whole sequence."""
    if not len(emission):
        return emission
    both, backward, _ = _passes(emission, transition, bounds)
    both *= backward
    both /= both.sum(axis=1, keepdims=True)
    return both


def fit(labels: np.ndarray, bounds: np.ndarray, shape: tuple[int, int], emit: Callable[[np.ndarray], np.ndarray],
        collect: Callable[[np.ndarray], np.ndarray], steps: int = 60, rate: float = 0.1,
        decay: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and transitions that make the given labels likeliest.

    ``emit`` turns feature weights into the score of each label for each item;
    ``collect`` sums a gradient by item and label up over the features.
    """
    n_labels = shape[1]
    weights, transition = np.zeros(shape), np.zeros((n_labels, n_labels))
    truth = np.eye(n_labels)[labels]
    inner = np.ones(len(labels), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    after = np.flatnonzero(inner)                        # items with one before them
    observed = truth[after - 1].T @ truth[after]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, transition)]
    for n in range(1, steps + 1):
        forward, backward, seen = _passes(emit(weights), transition, bounds)
        both = forward * backward
        both /= both.sum(axis=1, keepdims=True)
        ahead, step = seen[after] * backward[after], np.exp(transition - transition.max())
        total = ((forward[after - 1] @ step) * ahead).sum(axis=1, keepdims=True)
        expected = step * (forward[after - 1].T @ (ahead / total))
        gradients = (collect(both - truth) / len(labels) + decay * weights, (expected - observed) / len(labels))
        for parameter, gradient, (mean, square) in zip((weights, transition), gradients, moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter -= rate * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
    return weights, transition


def labelled_sample(rows: DataFrame, key: str, label: str, most_per_label: int) -> DataFrame:
    """About ``most_per_label`` rows of each label, chosen by a hash of their key."""
    share: Column = F.lit(0)
    for name, count in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        share = F.when(F.col(label) == name, min(1.0, most_per_label / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))


def held_out(key: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == 0
