"""A quadtree over latitude and longitude, as columns.

Level 0 is one cell of 180 by 360 degrees; each cell has four children of half its
width and height. A cell owns its south and west edges. Its id holds level, row
and column, so cells are counted and joined like any other key, and a tree that is
deep only where points are dense takes no more than a ``groupBy`` per few levels.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.geo import EARTH_RADIUS_M, haversine_m, valid_coordinates
from shelfspark.operators.geo_join import WHOLE_SPHERE_M, within_radius

MAX_LEVEL = 25


def _number(value: Column, low: float, span: float) -> Column:
    """Number of the row or column of the last level that holds ``value``.

    The bounds of cells are exact, so they settle what rounding blurs.
    """
    size = span / (1 << MAX_LEVEL)
    guess = F.floor((value - low) / size)
    return (guess - (value < low + guess * size).cast("long") + (value >= low + (guess + 1) * size).cast("long"))


def at_levels(points: DataFrame, levels: range) -> DataFrame:
    """Each point once for every level, with the ``cell`` that holds it; longitude 180 counts as -180."""
    lng = F.when(F.col("lng") >= 180.0, F.lit(-180.0)).otherwise(F.col("lng"))
    last_row = F.lit((1 << MAX_LEVEL) - 1)                    # holds latitude 90 too
    return (points.withColumn("_row", F.least(_number(F.col("lat"), -90.0, 180.0), last_row))
            .withColumn("_column", _number(lng, -180.0, 360.0))
            .withColumn("_level", F.explode(F.lit([*levels])))
            .withColumn("cell", F.expr(f"shiftleft(bigint(_level), {2 * MAX_LEVEL}) "
                                       f"+ shiftleft(shiftright(_row, {MAX_LEVEL} - _level), {MAX_LEVEL}) "
                                       f"+ shiftright(_column, {MAX_LEVEL} - _level)"))
            .drop("_row", "_column", "_level"))


def level_of(cell: str) -> Column:
    return F.shiftright(cell, 2 * MAX_LEVEL)


def _bounds(cell: str) -> tuple[Column, Column, Column, Column]:
    """South, north, west and east edge."""
    count = F.pow(F.lit(2.0), level_of(cell))
    part = F.lit((1 << MAX_LEVEL) - 1)
    row, column = F.shiftright(cell, MAX_LEVEL).bitwiseAND(part), F.col(cell).bitwiseAND(part)
    south, west = row * (F.lit(180.0) / count) - 90.0, column * (F.lit(360.0) / count) - 180.0
    return south, south + F.lit(180.0) / count, west, west + F.lit(360.0) / count


def farthest_corner_m(cell: str, lat: str | Column, lng: str | Column) -> Column:
    """Distance from a point to the farthest corner of a cell."""
    south, north, west, east = _bounds(cell)
    return F.greatest(*[haversine_m(lat, lng, a, b) for a in (south, north) for b in (west, east)])


def with_circle(cells: DataFrame, cell: str = "cell") -> DataFrame:
    """Add ``lat``, ``lng`` and ``radius_m`` of the circle around each cell's middle that reaches its corners."""
    south, north, west, east = _bounds(cell)
    return (cells.withColumn("lat", (south + north) / 2).withColumn("lng", (west + east) / 2)
            .withColumn("radius_m", farthest_corner_m(cell, "lat", "lng")))


def covering_circles(points: DataFrame, max_points: int, max_radius_m: float, levels_at_once: int = 4) -> DataFrame:
    """Cells, split until few enough points lie in the circle around each.

    A cell with a point in it is split while its circle is larger than
    ``max_radius_m`` or holds more than ``max_points``, those of other cells
    included. Returns ``cell`` with its circle and ``n_points`` in it. Cells of the last
    level are not split, so they may hold more.

    ``points`` have valid ``lat`` and ``lng``. Points at one place are counted once and
    weighted. A cell that holds too many points by itself is split without looking around.
    """
    lng = F.when(F.col("lng") >= 180.0, F.lit(-180.0)).otherwise(F.col("lng"))
    points = points.groupBy("lat", lng.alias("lng")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = 1
    while math.pi / 2 / 2**first * EARTH_RADIUS_M > max_radius_m and first < MAX_LEVEL:      # half of a cell's height
        first += 1
    found, left = [], points
    for start in range(first, MAX_LEVEL + 1, levels_at_once):
        placed = at_levels(left, range(start, min(start + levels_at_once, MAX_LEVEL + 1)))
        last = level_of("cell") == MAX_LEVEL
        cells = with_circle(placed.groupBy("cell").agg(F.sum("n").alias("own"))).where(
            last | ((F.col("own") <= max_points) & (F.col("radius_m") <= max_radius_m))).checkpoint()
        inside = within_radius(cells, points, search_cols=("cell",), place_cols=("n",))
        whole = (inside.groupBy("cell").agg(F.sum("n").alias("n_points"))
                 .where((F.col("n_points") <= max_points) | last).checkpoint())
        # Of the cells around a point that need no split, the largest is the one that is reached.
        reached = placed.join(whole, "cell").groupBy("lat", "lng").agg(F.min(F.struct("cell", "n_points")).alias("c"))
        reached = reached.select("lat", "lng", "c.*").checkpoint()
        found.append(reached.select("cell", "n_points").distinct())
        left = left.join(reached.select("lat", "lng"), ["lat", "lng"], "left_anti").checkpoint()
        if left.isEmpty():
            break
    return with_circle(reduce(DataFrame.unionByName, found))


def radius_with(searches: DataFrame, places: DataFrame, key: str, k: int, deepest: int = 18) -> DataFrame:
    """Add ``radius_m`` within which each search finds at least ``k`` places of its ``key``, if there are as many.

    Places are counted by cell at every level. The smallest cell around a search
    that holds ``k`` of them lies within the distance to its farthest corner.
    """
    levels = range(2, deepest + 1)            # in larger cells, corners need not be the farthest points
    counts = (at_levels(places.where(valid_coordinates("lat", "lng")).select(key, "lat", "lng"), levels)
              .groupBy(key, "cell").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k))
    around = at_levels(searches.where(valid_coordinates("lat", "lng")), levels)
    reach = around.join(counts.select(key, "cell"), [key, "cell"]).groupBy("search_id").agg(
        F.min(farthest_corner_m("cell", "lat", "lng")).alias("_reach"))
    return (searches.join(reach, "search_id", "left")
            .withColumn("radius_m", F.coalesce(F.col("_reach") * (1 + 1e-9) + 1e-3, F.lit(WHOLE_SPHERE_M))).drop("_reach"))
