"""MinHash signatures and banding for set similarity, with DataFrame aggregates.

A set's signature is the minimum of ``k`` seeded 64-bit hashes of its members,
computed as ``k`` ``min`` aggregates in one partial-then-final aggregation
(no member lists are collected). Signatures are cut into ``bands`` bands of
``rows`` values; sets sharing any band become candidate pairs. With rows=4
and bands=32, a pair with Jaccard 0.6 is a candidate with probability 0.99
and one with Jaccard 0.3 with probability 0.23.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signatures(members: DataFrame, set_col: str, member_col: str, k: int) -> DataFrame:
    """``(set_col, sig: array<bigint>)`` with ``k`` min-hashes per set."""
    mins = [F.min(F.xxhash64(F.lit(seed), F.col(member_col))).alias(f"h{seed}") for seed in range(k)]
    return members.groupBy(set_col).agg(*mins).select(
        set_col, F.array(*[F.col(f"h{seed}") for seed in range(k)]).alias("sig"))


def band_candidates(sigs: DataFrame, set_col: str, bands: int, rows: int) -> DataFrame:
    """Distinct candidate pairs ``(a, b)`` with ``a < b`` sharing a band."""
    keyed = sigs.select(set_col, F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("key"))
        for b in range(bands)])).alias("bk")).select(set_col, "bk.band", "bk.key")
    left = keyed.select(F.col(set_col).alias("a"), "band", "key")
    right = keyed.select(F.col(set_col).alias("b"), "band", "key")
    return (left.join(right, ["band", "key"]).where(F.col("a") < F.col("b"))
            .select("a", "b").distinct())
