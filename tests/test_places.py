"""Radius search, paged result assembly and clustering on small made-up inputs."""

from __future__ import annotations

import collections
import datetime
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from shelfspark.operators.graph import connected_components
from shelfspark.operators.proximity import proximity_clusters


@pytest.mark.parametrize("length", [300, 3000])
def test_long_chains_are_one_component(spark, length):
    edges = spark.range(length).selectExpr("id as src", "id + 1 as dst")
    comps = connected_components(spark.range(length + 1), edges)
    assert comps.select("component", "component_size").distinct().collect() == [(0, length + 1)]


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in list(range(1, 41)) + [100, 101, 200]], "id long")
    comps = {r.id: (r.component, r.component_size) for r in connected_components(vertices, edges).collect()}
    assert comps[40] == (1, 40)
    assert comps[101] == (100, 2)
    assert comps[200] == (200, 1)


def test_crowded_places_cluster_without_their_pairs(spark):
    """100,000 places within 100 m, and as many just too far from them to be linked."""
    north = F.when(F.col("id") < 100_000, F.rand(1) * 70).otherwise(F.rand(1) * 70 + 170.5)
    places = spark.range(200_000).select(F.col("id").alias("place_id"), (41.9 + north / 111_195).alias("lat"),
                                         (12.5 + F.rand(2) * 70 / 111_195).alias("lng")).checkpoint()
    found = proximity_clusters(places, 100.0).groupBy("cluster_id", "cluster_size").count().collect()
    assert sorted(map(tuple, found)) == [(0, 100_000, 100_000), (100_000, 100_000, 100_000)]
