"""Jobs whose results or written tables no SQL statement covers: merged tags, collected places, ISBN repair."""

from __future__ import annotations

import collections
import glob
import json
import os
import re

import pytest
from shelfspark.plans.pages import user_genre_profile
from shelfspark.plans.rating_stats import author_rating_stats
from shelfspark.plans.tags import merged_book_tags, user_tag_affinity


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_votes_are_shuffled_before_they_are_multiplied_by_tags(spark, sf0001):
    plan = _plan(user_tag_affinity(spark, sf0001))
    assert not re.search(r"hashpartitioning\([^)]*tag_id", plan)


@pytest.mark.parametrize("job", [author_rating_stats, user_genre_profile])
def test_votes_are_counted_where_their_user_is(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert re.search(r"hashpartitioning\(user_id#\d+L?, \d+\)", plan) and not re.search("SortMergeJoin .book_id", plan)


def test_tag_counts_are_dealt_out_by_book_once(spark, sf0001):
    assert not re.search(r"hashpartitioning\(goodreads_book_id#\d+L?, folded_name", _plan(merged_book_tags(spark, sf0001)))
