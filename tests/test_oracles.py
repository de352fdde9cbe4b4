"""Every job that has a DuckDB statement of its result is compared with it on
the sf0.01 tables and on the odd-rows tables (nulls, repeats, bad values)."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import shelfspark.plans as plans_pkg
import shelfspark.streaming.jobs as streaming_jobs
from tests.oracle import assert_same_rows


def _modules():
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        yield importlib.import_module(f"shelfspark.plans.{info.name}")
    yield streaming_jobs


def _cases():
    for module in _modules():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                yield pytest.param(fn, sql, id=name)


CASES = list(_cases())


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_sql_sf001(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql)
