"""A Merkle manifest of a data set: one root digest that vouches for every row.

The rows of a group, in order, are the leaves of a tree in which up to three
neighbours have one parent; the groups' roots are the leaves of the tree above.
With its siblings on the way up, any row can be checked against the root alone.

A tree is cut into superblocks of neighbouring nodes, each of which is hashed in
one task, and so are the few nodes that are left above them. On the way back, a
superblock meets the outer nodes that its paths need, once for all of its rows,
and proofs, roots and checks are finished where the rows are. So no task holds
more than one superblock, however large a group is.

Null values have a digest of their own. Rows that are equal in group and key are
ordered by their digests, so repeated rows each have a place. An empty table has
an empty manifest.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.config import ensure_checkpoint_dir

FANOUT = 3
HEIGHT = 8                       # levels that a superblock is hashed up by: 6,561 nodes at most

_PATH = "before array<string>, after array<string>"


def row_digest(*columns: str | Column) -> Column:
    """Digest of some columns: of each the length in UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digest(parts: str) -> str:
    return sha256(parts.encode()).hexdigest()


def levels_above(nodes: list[str], whole_tree: bool, height: int) -> list[list[str]]:
    """The nodes of a superblock and those above them, level by level.

    A superblock that is a whole tree ends at its root; any other rises by
    ``height`` levels, also where a level has only one node left.
    """
    levels = [nodes]
    while len(levels) <= height and not (whole_tree and len(nodes) == 1):
        nodes = [_digest("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        levels.append(nodes)
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands before and after the path from node ``at``, level by level."""
    before, after = [], []
    for nodes in levels[:-1]:
        first = at - at % FANOUT
        before.append("".join(nodes[first:at]))
        after.append("".join(nodes[at + 1:first + FANOUT]))
        at //= FANOUT
    return before, after


def fold(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that a leaf and the siblings on its path lead to."""
    for left, right in zip(before, after, strict=True):
        leaf = _digest(left + leaf + right)
    return leaf


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, the place from 0 of each row in its group, and ``size``, the group's number of rows.

    Rows are sorted over many tasks; only one row per task and group is needed to number them.
    """
    placed = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("row", F.monotonically_increasing_id())
              .withColumn("task", F.shiftright("row", 33)).checkpoint())
    runs = placed.groupBy(F.col("task").alias("_task"), F.col(group).alias("_group")).agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy("_group")
    runs = runs.select("_task", "_group", F.sum("n").over(same).alias("size"),
                       (F.sum("n").over(same.orderBy("_task")) - F.col("n") - F.col("first")).alias("shift"))
    return (placed.join(runs, (F.col("task") == F.col("_task")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*rows.columns, (F.col("row") + F.col("shift")).alias("at"), "size"))


def _in_blocks(nodes: DataFrame, width: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / width))


def _raise(nodes: DataFrame, height: int) -> DataFrame:
    """One node per superblock of ``nodes(tree, at, size, node)``, in the same columns."""
    width = FANOUT**height

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        size = int(rows["size"].iloc[0])
        top = levels_above(rows["node"].tolist(), size <= width, height)[-1]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // width)], "node": top})

    return (_in_blocks(nodes.select("tree", "at", "size", "node"), width).groupBy("tree", "block")
            .applyInPandas(run, "tree long, at long, size long, node string"))


def _meet(nodes: DataFrame, outer: DataFrame, height: int, run: Callable, schema: str) -> DataFrame:
    """Bring each superblock together with the path from its top node to the root."""
    outer = outer.withColumnRenamed("at", "block")
    return (_in_blocks(nodes, FANOUT**height).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(run, schema))


def _paths(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """The path to the root, as ``before`` and ``after``, of every node."""
    def run(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        levels = levels_above(rows["node"].tolist(), rows["size"].iloc[0] <= FANOUT**height, height)
        above = outer.iloc[0]
        paths = [siblings(levels, i) for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "node": rows["node"],
                             "before": [[*b, *above["before"]] for b, _ in paths],
                             "after": [[*a, *above["after"]] for _, a in paths],
                             "subroot": above["subroot"], "root": above["root"]})

    return _meet(nodes, outer, height, run, f"tree long, at long, node string, {_PATH}, subroot string, root string")


def _risen(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The given nodes and those left after each round of hashing, down to one per tree."""
    stages = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        stages.append(_raise(stages[-1], height).checkpoint())
        size = -(-size // FANOUT**height)
    return stages


def manifest(rows: DataFrame, key: str, group: str, leaf: str = "leaf", received: str | None = None,
             height: int = HEIGHT) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` and ``folded_root`` of every row.

    ``leaf`` names a column of digests, as :func:`row_digest` makes them, and
    ``received`` one of digests that are to be checked: ``folded_root`` is the root
    that they lead to, which differs from ``root`` if the row was changed.
    ``subroot`` is the root of the row's group, and ``proof_sha256`` the digest of all
    siblings on the row's path.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    leaves = _numbered(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(leaf).alias("node"),
                                   F.col(received or leaf).alias("received")).checkpoint(), "group", ["key", "node"])
    groups = _numbered(leaves.where("at = 0").select("group", F.lit(0).alias("tree")), "tree", ["group"])
    groups = groups.select(F.col("group").alias("_group"), F.col("at").alias("tree"))
    leaves = (leaves.join(groups, F.col("group").eqNullSafe(F.col("_group")))
              # As text, a key passes through pandas unchanged, null or not.
              .select("tree", "at", "size", F.col("key").cast("string").alias("key"), "node", "received").checkpoint())

    inner = _risen(leaves, height)
    tops = inner[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), "node")
    outer = _risen(tops.withColumn("size", F.lit(tops.count()).cast("long")), height)

    none = F.array().cast("array<string>")
    paths = outer[-1].select("tree", "at", "node", none.alias("before"), none.alias("after"),
                             F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(outer[:-1]):
        paths = _paths(nodes, paths, height)
    paths = paths.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after",
                         F.col("node").alias("subroot"), "root")
    for nodes in reversed(inner[1:-1]):
        paths = _paths(nodes, paths, height)

    def finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        levels = levels_above(rows["node"].tolist(), rows["size"].iloc[0] <= FANOUT**height, height)
        above = outer.iloc[0]
        before, after = list(above["before"]), list(above["after"])
        rest = "".join(b + a for b, a in zip(before, after, strict=True))
        proofs, roots = [], []
        for i, digest in enumerate(rows["received"]):
            own_before, own_after = siblings(levels, i)
            proofs.append(_digest("".join(b + a for b, a in zip(own_before, own_after, strict=True)) + rest))
            roots.append(fold(digest, own_before + before, own_after + after))
        return pd.DataFrame({"key": rows["key"], "leaf": rows["node"], "subroot": above["subroot"],
                             "root": above["root"], "proof_sha256": proofs, "folded_root": roots})

    checked = _meet(leaves, paths, height, finish, "key string, leaf string, subroot string, root string, "
                                                   "proof_sha256 string, folded_root string")
    return checked.select(F.col("key").cast(rows.schema[key].dataType).alias(key), *checked.columns[1:])
