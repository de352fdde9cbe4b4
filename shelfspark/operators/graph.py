"""Connected components of a graph given as an edge list.

Every vertex points at a vertex with a smaller or equal id of its component; at
first at itself. In each round, an edge between two trees makes the larger root
point at the smallest root it is linked to, and then every vertex follows its
pointers to the end. Edges inside one tree are dropped, so the work shrinks from
round to round, and a chain takes a number of rounds that grows with the
logarithm of its length. Tables are checkpointed between the steps, which keeps
plans short.

Callers should build sparse edge lists: link members of a group to one
representative (a star) rather than emitting every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.config import ensure_checkpoint_dir


def _follow(pointers: DataFrame) -> DataFrame:
    """Let ``pointers(id, to)``, which hold no circles, lead to the end of their chains."""
    while True:
        ends = pointers.select(F.col("id").alias("to"), F.col("to").alias("end"))
        moved = (pointers.join(ends, "to", "left")
                 .select("id", F.coalesce("end", "to").alias("to"), F.col("end").isNotNull().alias("moved")).checkpoint())
        pointers = moved.select("id", "to")
        if moved.where("moved").isEmpty():
            return pointers


def component_roots(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(id, component)`` for every vertex that is not its component's least."""
    ensure_checkpoint_dir(edges.sparkSession)
    left = (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint())
    found = None
    while not left.isEmpty():
        # Pointers lead from larger to smaller ids, so they can't form a circle.
        hooks = _follow(left.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("to")))
        root = lambda side: hooks.select(F.col("id").alias(side), F.col("to").alias(f"{side}_root"))
        if found is None:
            found = hooks
        else:
            later = hooks.select(F.col("id").alias("to"), F.col("to").alias("root"))
            found = (found.join(later, "to", "left").select("id", F.coalesce("root", "to").alias("to"))
                     .unionByName(hooks)).checkpoint()
        ends = (left.join(root("src"), "src", "left").join(root("dst"), "dst", "left")
                .select(F.coalesce("src_root", "src").alias("a"), F.coalesce("dst_root", "dst").alias("b")))
        left = (ends.where("a != b").select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))
                .distinct().checkpoint())
    if found is None:
        return left.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return found.select("id", F.col("to").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` -> ``(id, component, component_size)``.

    A component is named by its least id.
    """
    labels = (vertices.select("id").distinct().join(component_roots(edges), "id", "left")
              .select("id", F.coalesce("component", "id").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("id", "component", "component_size")


def star_edges(members: DataFrame, group: str, member: str = "id") -> DataFrame:
    """Edges from every member of a group to the group's least member."""
    rep = members.groupBy(group).agg(F.min(member).alias("_rep"))
    return (members.join(rep, group).where(F.col(member) != F.col("_rep"))
            .select(F.col(member).alias("src"), F.col("_rep").alias("dst")))
