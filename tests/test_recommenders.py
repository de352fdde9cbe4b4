"""Fair scores against the solved equations, and recommenders against plain loops."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from shelfspark.operators.effects import book_effects
from shelfspark.operators.ratings import latest_vote_per_pair
from shelfspark.sources.tables import read_table


def _votes(spark, folder):
    return latest_vote_per_pair(read_table(spark, folder, "ratings"))


def _exact_scores(votes):
    """Solve for all users and books at once."""
    users, books = (sorted({v[i] for v in votes}) for i in (0, 1))
    column = {("u", u): i for i, u in enumerate(users)} | {("b", b): len(users) + i for i, b in enumerate(books)}
    a = np.zeros((len(votes), len(column)))
    for i, (u, b, _) in enumerate(votes):
        a[i, column["u", u]] = a[i, column["b", b]] = 1
    ratings = np.array([v[2] for v in votes], dtype=float)
    found = np.linalg.solve(a.T @ a + 5 * np.eye(len(column)), a.T @ (ratings - ratings.mean()))
    return {b: ratings.mean() + found[column["b", b]] for b in books}


@pytest.mark.parametrize("rows", [[], [(1, 1, 0.0), (1, 2, 0.0), (2, 1, 0.0)]])
def test_equal_votes_have_no_effects(spark, rows):
    votes = spark.createDataFrame(rows, "user_id long, book_id long, error double")
    assert {r.effect for r in book_effects(votes).collect()} <= {0.0}
