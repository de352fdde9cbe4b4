"""Approximate jobs checked against exact answers computed by DuckDB."""

from __future__ import annotations

import os

import pytest

from shelfspark.plans import approx
from tests.conftest import data_root
from tests.oracle import duckdb_rows

VALID = "book_id IS NOT NULL AND rating BETWEEN 1 AND 5"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_distinct_raters(spark, folder):
    got = {r.book_id: r.raters_est for r in approx.approx_distinct_raters_per_book(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT book_id, count(DISTINCT user_id) FROM ratings "
                                   "WHERE book_id IS NOT NULL GROUP BY book_id")
    assert set(got) == {b for b, _ in exact}
    errors = [abs(got[b] - n) / n for b, n in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_activity_quantiles(spark, folder):
    got = {r.quantile: r.value for r in approx.approx_user_activity_quantiles(spark, folder).collect()}
    _, per_user = duckdb_rows(folder, f"SELECT count(*) FILTER (WHERE {VALID}) FROM ratings GROUP BY user_id")
    counts = [c for (c,) in per_user]
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        assert v in counts
        assert sum(c <= v for c in counts) / len(counts) >= q - 0.01
        assert sum(c < v for c in counts) / len(counts) <= q + 0.01


def test_heavy_books(spark, folder):
    got = {r.book_id: r.est_count for r in approx.approx_heavy_books(spark, folder).collect()}
    _, exact = duckdb_rows(folder, f"SELECT book_id, count(*) FROM ratings WHERE {VALID} GROUP BY book_id")
    n = sum(c for _, c in exact)
    true = dict(exact)
    assert {b for b, c in exact if c >= 0.001 * n} <= set(got)
    for b, est in got.items():
        assert true[b] >= (0.001 - 0.0002) * n
        assert abs(est - true[b]) <= 0.0002 * n


def test_similar_books(spark, folder):
    got = {(r.book_a, r.book_b): r.jaccard_est for r in approx.similar_books_by_raters(spark, folder).collect()}
    _, exact = duckdb_rows(folder, f"""
        WITH r AS (SELECT DISTINCT book_id, user_id FROM ratings WHERE {VALID}),
        s AS (SELECT book_id, count(*) AS n FROM r GROUP BY book_id HAVING count(*) >= 5),
        e AS (SELECT r.* FROM r JOIN s USING (book_id)),
        i AS (SELECT a.book_id AS ba, b.book_id AS bb, count(*) AS inter FROM e a JOIN e b
              ON a.user_id = b.user_id AND a.book_id < b.book_id GROUP BY 1, 2)
        SELECT ba, bb, inter / (sa.n + sb.n - inter) FROM i JOIN s sa ON sa.book_id = ba
        JOIN s sb ON sb.book_id = bb""")
    true = {(a, b): j for a, b, j in exact}
    high = [p for p, j in true.items() if j >= 0.6]
    assert sum(p in got for p in high) >= 0.9 * len(high)
    for p, est in got.items():
        assert true.get(p, 0.0) >= 0.3
        assert abs(est - true[p]) <= 0.1
