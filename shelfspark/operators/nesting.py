"""Nesting rows into one document per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_sorted(df: DataFrame, keys: list[str] | str, fields: dict[str, Column | str],
                array_name: str) -> DataFrame:
    """One row per key with an array of structs, one per input row.

    Duplicates are kept (``collect_list``), and the array is sorted by the
    struct's fields in order, nulls first, so results repeat run after run.
    The aggregation is partial-then-final: each task pre-builds lists for the
    keys it holds and only those lists are shuffled.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    item = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()])
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias(array_name))


def bucket_of(*cols: str | Column, buckets: int) -> Column:
    """A stable bucket in ``0..buckets-1`` from a hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))
