"""Grid cells: index points, cover polygons with the cells whose centres they hold, join on cells.

Covering is a scanline fill written as DataFrame steps.  Cell centres lie on
rows of constant latitude; every ring edge is exploded into the rows its
latitude span meets (half-open, so horizontal edges meet none), where its
crossing longitude ``x`` follows the ray-casting rule with the axes swapped.
Sorting the crossings of a (region, row) and pairing them gives the intervals
``(x1, x2]`` whose centres have an odd number of crossings to their west,
i.e. are inside; each interval is exploded into its cells.  Work grows with
the edges and the covered cells, never with a bounding box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions import hexgrid


def index_points(points: DataFrame, res: int = 7, id_col: str = "id") -> DataFrame:
    """``id, cell, centre_lat, centre_lon`` of every point."""
    return points.select(F.col(id_col).alias(id_col), *hexgrid.cell_columns(res, F.col("lat"), F.col("lon")))


def cover_edges(edges: DataFrame, keys: list[str], res: int = 7) -> DataFrame:
    """Cells whose centre is inside the rings given by ``edges``, per group of ``keys``.

    ``edges`` holds ``*keys, a_lat, a_lon, b_lat, b_lon``.  Output: ``*keys, cell,
    centre_lat, centre_lon``.
    """
    s = hexgrid.edge(res)
    row_h = 1.5 * s
    lo = F.least("a_lat", "b_lat")
    hi = F.greatest("a_lat", "b_lat")
    e = edges.where(F.col("a_lat") != F.col("b_lat"))
    rows = e.select(
        *keys, "a_lat", "a_lon", "b_lat", "b_lon",
        F.explode(F.sequence(F.ceil(lo / row_h).cast("long") - 1, F.floor(hi / row_h).cast("long") + 1)).alias("R"),
    )
    c_lat = hexgrid.centre_lat(res, F.col("R"))
    rows = rows.withColumn("c_lat", c_lat).where(
        (F.least("a_lat", "b_lat") <= F.col("c_lat")) & (F.col("c_lat") < F.greatest("a_lat", "b_lat"))
    )
    x = (F.col("c_lat") - F.col("a_lat")) * (F.col("b_lon") - F.col("a_lon")) / (F.col("b_lat") - F.col("a_lat")) + F.col(
        "a_lon"
    )
    crossings = rows.select(*keys, "R", x.alias("x"))
    w = Window.partitionBy(*keys, "R").orderBy("x")
    paired = crossings.withColumn("k", F.floor((F.row_number().over(w) - 1) / 2))
    spans = paired.groupBy(*keys, "R", "k").agg(F.min("x").alias("x1"), F.max("x").alias("x2"), F.count("*").alias("n"))
    spans = spans.where(F.col("n") == 2)
    k = s * hexgrid.SQRT3
    half_r = F.col("R").cast("double") / 2
    q_lo = F.floor(F.col("x1") / k - half_r).cast("long") - 1
    q_hi = F.ceil(F.col("x2") / k - half_r).cast("long") + 1
    cells = spans.select(*keys, "R", "x1", "x2", F.explode(F.sequence(q_lo, q_hi)).alias("Q"))
    c_lon = hexgrid.centre_lon(res, F.col("Q"), F.col("R"))
    cells = cells.withColumn("centre_lon", c_lon).where((F.col("x1") < F.col("centre_lon")) & (F.col("centre_lon") <= F.col("x2")))
    return cells.select(
        *keys,
        hexgrid.pack(res, F.col("Q"), F.col("R")).alias("cell"),
        hexgrid.centre_lat(res, F.col("R")).alias("centre_lat"),
        "centre_lon",
    )


def join_on_cells(point_cells: DataFrame, region_cells: DataFrame) -> DataFrame:
    """``(point_id, region_id)`` where the point's cell is one of the region's cells."""
    return point_cells.select("point_id", "cell").join(region_cells.select("region_id", "cell"), "cell").select(
        "point_id", "region_id"
    ).distinct()
