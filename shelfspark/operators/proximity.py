"""Clusters of points linked by chains of neighbours, also where points are dense.

Points of one quadtree cell whose diagonal is at most the linking distance are all
linked, so a cell stands for them. Two cells are linked if any two of their points
are near enough. Where cells are crowded, that is settled for both sets at once, by
halving them until their bounding boxes are near enough or too far apart, so the
pairs of their points are never listed.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.geo import EARTH_RADIUS_M, haversine_m
from shelfspark.operators.geo_join import within_radius
from shelfspark.operators.graph import connected_components
from shelfspark.operators.quadtree import MAX_LEVEL, at_levels, with_circle

# Python workers receive this module's code with the functions they run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CROWDED = 100                  # more pairs of points than this, between two cells, are not listed
COMPARED_AT_ONCE = 10_000


def _distances_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances of all points (latitude, longitude in radians) of ``a`` to all of ``b``."""
    lat_a, lng_a, lat_b, lng_b = a[:, None, 0], a[:, None, 1], b[None, :, 0], b[None, :, 1]
    h = np.sin((lat_b - lat_a) / 2)**2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lng_b - lng_a) / 2)**2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(np.sqrt(h), 1.0))


def _in_space(points: np.ndarray) -> np.ndarray:
    """Add the place on the unit sphere, where boxes need no care at poles or at longitude 180."""
    lat, lng = points.T
    return np.column_stack([points, np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def any_within(a: np.ndarray, b: np.ndarray, distance_m: float) -> bool:
    """Whether some point of ``a`` is at most ``distance_m`` from some point of ``b``."""
    chord = 2 * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)
    left = [(_in_space(a), _in_space(b))]
    while left:
        a, b = left.pop()
        low_a, high_a, low_b, high_b = (f(x[:, 2:], axis=0) for x in (a, b) for f in (np.min, np.max))
        if np.linalg.norm(np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)) > chord * (1 + 1e-6):
            continue
        if np.linalg.norm(np.maximum(high_a - low_b, high_b - low_a)) < chord * (1 - 1e-6):
            return True
        if len(a) * len(b) <= COMPARED_AT_ONCE:
            if (_distances_m(a, b) <= distance_m).any():
                return True
            continue
        if len(a) < len(b):
            a, b = b, a
        widest = 2 + int(np.argmax(a[:, 2:].max(axis=0) - a[:, 2:].min(axis=0)))
        order = np.argpartition(a[:, widest], len(a) // 2)
        left += [(a[order[:len(a) // 2]], b), (a[order[len(a) // 2:]], b)]
    return False


def _cell_level(distance_m: float) -> int:
    """The level whose cells have a diagonal of at most ``distance_m`` at the equator, and less elsewhere."""
    for level in range(MAX_LEVEL + 1):
        if math.hypot(math.pi, 2 * math.pi) * EARTH_RADIUS_M / 2**level <= distance_m:
            return level
    raise ValueError(f"points can't be linked over as little as {distance_m} m")


def proximity_clusters(points: DataFrame, distance_m: float, key: str = "place_id") -> DataFrame:
    """``key``, ``cluster_id`` (the cluster's least key) and ``cluster_size`` of every point.

    ``points`` have valid ``lat`` and ``lng``.
    """
    level = _cell_level(distance_m)
    placed = at_levels(points.select(key, "lat", "lng"), range(level, level + 1)).checkpoint()
    spots = placed.select("cell", "lat", "lng").distinct()
    centres = with_circle(spots.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))).drop("radius_m").checkpoint()
    reach = 2 * distance_m                    # between the middles of two cells with points near enough
    nearby = (within_radius(centres.select(F.col("cell").alias("a"), F.col("n").alias("m"), "lat", "lng",
                                           F.lit(reach).alias("radius_m")), centres,
                            search_cols=("a", "m"), place_cols=("cell", "n"), radius_m=reach)
              .where(F.col("a") < F.col("cell"))
              .select("a", F.col("cell").alias("b"), (F.col("m") * F.col("n") > CROWDED).alias("crowded")).checkpoint())

    own = spots.select(F.col("cell").alias("a"), F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"))
    compared = nearby.where("NOT crowded").join(own, "a").join(spots.withColumnRenamed("cell", "b"), "b")
    links = (compared.where(haversine_m("lat_a", "lng_a", "lat", "lng") <= distance_m)
             .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = (rows["cell"] == key[0]).to_numpy()
        spots = np.radians(rows[["lat", "lng"]].to_numpy())
        linked = any_within(spots[own], spots[~own], distance_m)
        return pd.DataFrame({"src": [key[0]], "dst": [key[1]]}).head(int(linked))

    met = nearby.where("crowded").select("a", "b", F.explode(F.array("a", "b")).alias("cell")).join(spots, "cell")
    links = links.unionByName(met.groupBy("a", "b").applyInPandas(link, "src long, dst long"))
    cells = connected_components(placed.select(F.col("cell").alias("id")), links).select("id", "component")
    members = placed.select(key, "cell").join(cells, F.col("cell") == F.col("id")).select(key, "component")
    clusters = members.groupBy("component").agg(F.min(key).alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "component").select(key, "cluster_id", "cluster_size")
