"""Whitening against NumPy's eigenvectors and exact integer sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfspark.llm.whitening import principal_components, whiten

SCHEMA = "id long, v array<double>, component string"          # the last one clashes with a column of the result


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "c") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_whitening(spark):
    r = np.random.default_rng(4)
    mixed = r.normal(size=(400, 9)) @ r.normal(size=(9, 9)) + 50
    vectors = [*mixed.tolist(), *[mixed[0].tolist()] * 200, None, [], [None] + [1.0] * 8, [math.nan] * 9,
               [math.inf] + [0.0] * 8, [1e300] * 9, [1.0, 2.0]]
    found = whiten(frame(spark, vectors), "id", "v", components=6).collect()
    scaled = [[math.floor(64 * x) + 1_000_000 for x in v] for v in vectors[:600]]
    fit = np.array(sorted(set(map(tuple, scaled))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 600 * 6 and {f.n for f in found} == {n} and {f.id for f in found} == set(range(600))
    signs = {}
    for f in found:
        x = scaled[f.id]
        assert f.deviation == sum((n * a - int(s))**2 for a, s in zip(x, sums))
        want = (np.array(x) - sums / n) @ axes[:, f.component - 1] / math.sqrt(values[f.component - 1])
        sign = signs.setdefault(f.component, np.sign(want * f.whitened))
        assert f.whitened * sign == pytest.approx(want, abs=1e-9)
        assert f.explained == pytest.approx(values[f.component - 1] / values.sum(), rel=1e-10)
        assert f.identity_error < 1e-10


def test_little_to_whiten(spark):
    assert whiten(frame(spark, []), "id", "v").collect() == []
    assert whiten(frame(spark, [None, [math.nan]]), "id", "v").collect() == []
    assert whiten(frame(spark, [[1.0, 2.0]] * 3), "id", "v").collect() == []            # no variance
    line = whiten(frame(spark, [[0.0, 0.0], [1.0, 2.0], [2.0, 4.0]]), "id", "v").collect()
    assert {f.component for f in line} == {1} and {round(f.explained, 12) for f in line} == {1.0}


def test_deviations_that_no_long_can_hold_are_null(spark):
    found = whiten(frame(spark, [[0.0, 1.0], [1e15, 0.0], [2.0, 5.0]]), "id", "v", components=1).collect()
    assert len(found) == 3 and all(f.deviation is None for f in found)


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_components_of_badly_scaled_covariances(size):
    r = np.random.default_rng(size)
    factor = r.normal(size=(size, size)) * np.logspace(0, -5, size)
    matrix = factor @ factor.T
    values, vectors = principal_components(matrix)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose((vectors * values) @ vectors.T, matrix, atol=1e-13 * np.trace(matrix))
    assert (np.diff(values) <= 0).all()
