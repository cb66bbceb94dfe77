"""Exact nearest neighbours over all places, however far away they are.

Places are counted on grids of ever smaller square tiles.  Every point starts
with the one tile that holds everything and goes down grid by grid: the nearest
tiles that together hold ``k`` places bound how far the k-th neighbour can be,
and tiles that begin farther away are left out.  So a point ends with the few
smallest tiles that can hold its neighbours, and meets only the places there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Side of the tiles in degrees, from one tile for the whole world down to about 200 metres.
SIDES = [512 / 4**n for n in range(10)]


def _tile(side: float, lat: str = "lat", lon: str = "lon") -> list[Column]:
    """Row and column of a position on a grid whose corner lies far outside the world."""
    return [F.floor((F.col(c) + 256) / side).alias(name) for c, name in ((lat, "row"), (lon, "column"))]


def _gap(position: str, line: str, side: float) -> tuple[Column, Column]:
    """Smallest and largest distance from a coordinate to a tile's row or column."""
    low = F.col(line) * side - 256
    before, behind = low - F.col(position), F.col(position) - low - side
    return F.greatest(before, behind, F.lit(0.0)), F.greatest(-before, -behind)


def nearest_places(points: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """The ``k`` places nearest to each point: ``point_id, place_id, label, distance, nth``.

    ``points``: ``point_id, lat, lon``; ``places``: ``place_id, lat, lon, label``.  Distances are planar, in degrees,
    ties go to the smaller ``place_id``, and ``nth`` counts from 1.  With fewer than ``k`` places each point gets them
    all, and none gives no rows.  Of many places at one position only the ``k`` with the smallest ids can be among the
    neighbours, so the others are left out first.
    """
    same = Window.partitionBy("lat", "lon").orderBy("place_id")
    places = places.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k).drop("n")
    counts = places.groupBy(*_tile(SIDES[-1])).agg(F.count("*").alias("held"))
    found = points.select("point_id", "lat", "lon", F.lit(0).cast("long").alias("row"), F.lit(0).cast("long").alias("column"))
    for n, side in enumerate(SIDES[1:], 1):
        finer = 4 ** (len(SIDES) - 1 - n)
        row, column = F.floor(F.col("row") / finer), F.floor(F.col("column") / finer)
        tiles = counts.groupBy(row.alias("down"), column.alias("across")).agg(F.sum("held").alias("held"))
        tiles = tiles.select("*", F.floor(F.col("down") / 4).alias("row"), F.floor(F.col("across") / 4).alias("column"))
        inner = found.join(tiles, ["row", "column"]).select("point_id", "lat", "lon", F.col("down").alias("row"), F.col("across").alias("column"), "held")
        (south, north), (west, east) = _gap("lat", "row", side), _gap("lon", "column", side)
        inner = inner.withColumns({"near": F.hypot(south, west), "far": F.hypot(north, east)})
        so_far = Window.partitionBy("point_id").orderBy("far", "row", "column").rowsBetween(Window.unboundedPreceding, -1)
        inner = inner.withColumn("before", F.coalesce(F.sum("held").over(so_far), F.lit(0)))
        # The farthest tile still needed to reach k places bounds the distance of the k-th; rounding gets a hair more.
        reach = F.max(F.when(F.col("before") < k, F.col("far"))).over(Window.partitionBy("point_id"))
        found = inner.withColumn("reach", reach).where(F.col("near") <= F.col("reach") * (1 + 1e-9) + 1e-12)
        found = found.select("point_id", "lat", "lon", "row", "column")
    there = places.select("place_id", "label", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *_tile(SIDES[-1]))
    d_lat, d_lon = F.col("lat") - F.col("to_lat"), F.col("lon") - F.col("to_lon")
    met = found.join(there, ["row", "column"]).withColumn("distance", F.sqrt(d_lat * d_lat + d_lon * d_lon))
    nth = F.row_number().over(Window.partitionBy("point_id").orderBy("distance", "place_id"))
    return met.withColumn("nth", nth).where(F.col("nth") <= k).select("point_id", "place_id", "label", "distance", "nth")


def majority_label(neighbours: DataFrame) -> DataFrame:
    """The label most of each point's neighbours carry: ``point_id, label, votes, distance``.

    Among equally frequent labels the one with the closest neighbour wins; ``distance`` is that neighbour's.
    """
    votes = neighbours.groupBy("point_id", "label").agg(
        F.count("*").cast("int").alias("votes"), F.min("nth").alias("nth"), F.min("distance").alias("distance")
    )
    best = votes.groupBy("point_id").agg(F.max_by(F.struct("label", "votes", "distance"), F.struct("votes", -F.col("nth"))).alias("best"))
    return best.select("point_id", "best.*")
