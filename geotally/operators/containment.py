"""Exact point-in-region tests by even-odd ray casting, as equi-joins.

A point ``p`` crosses the edge ``(a, b)`` when
``min(a.lon, b.lon) <= p.lon < max(a.lon, b.lon)`` and
``(p.lon - a.lon) * (b.lat - a.lat) / (b.lon - a.lon) + a.lat < p.lat``
(the ray points south); an odd number of crossings over all of a region's
edges means inside.  Holes are therefore outside and islands inside.

There is no Cartesian product.  Each region's edges are cut into longitude
bands sized to their number, and each band, with its few edges in one row, is
filed under the tiles of a fixed grid that it covers.  A point meets only the
bands on its tile and is tested against the edges of the one band of each
region that holds its longitude: only those can cross its southward ray.
Vertical edges never satisfy the band condition and are left out, so the
division never sees a zero.  The regions are read once, and points join them in
one equi-join; adaptive execution picks broadcast or sort-merge from measured
sizes and splits skewed tiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.staging import with_computed

# Tiles are long from south to north and narrow, like the bands.
TILE_LAT, TILE_LON = 0.5, 0.03125
EDGES_PER_BAND = 8


def crosses(p_lat: Column, p_lon: Column, a_lat: Column, a_lon: Column, b_lat: Column, b_lon: Column) -> Column:
    """The crossing rule for a southward ray, in this operation order."""
    in_band = (F.least(a_lon, b_lon) <= p_lon) & (p_lon < F.greatest(a_lon, b_lon))
    height = (p_lon - a_lon) * (b_lat - a_lat) / F.when(in_band, b_lon - a_lon) + a_lat
    return in_band & (height < p_lat)


def band_of(lon: Column) -> Column:
    """Band index of a longitude within its region's layout (``min_lon, band_w, n_bands``)."""
    raw = F.floor((lon - F.col("min_lon")) / F.col("band_w")).cast("int")
    return F.least(F.col("n_bands") - 1, F.greatest(F.lit(0), raw))


def _edges(rings: Column) -> Column:
    """All edges of closed rings that aren't vertical, as ``struct(a_lat, a_lon, b_lat, b_lon)``."""

    def edges(ring: Column) -> Column:
        def edge(a: Column, i: Column) -> Column:
            b = F.get(ring, (i + 1) % F.size(ring))
            return F.struct(a["lat"].alias("a_lat"), a["lon"].alias("a_lon"), b["lat"].alias("b_lat"), b["lon"].alias("b_lon"))

        return F.transform(ring, edge)

    return F.filter(F.flatten(F.transform(rings, edges)), lambda e: e["a_lon"] != e["b_lon"])


def edge_bands(regions: DataFrame) -> DataFrame:
    """The bands of each region (``region_id, rings``), one row each with its ``edges`` and its region's layout.

    The layout is worked out inside the region's row, so that nothing has to be joined back to it.
    """
    rows = with_computed(regions.select("region_id", "rings"), "all", _edges(F.col("rings"))).where(F.size("all") > 0)
    rows = rows.select(
        "region_id",
        "all",
        F.array_min(F.transform("all", lambda e: F.least(e["a_lon"], e["b_lon"]))).alias("min_lon"),
        F.array_max(F.transform("all", lambda e: F.greatest(e["a_lon"], e["b_lon"]))).alias("max_lon"),
        F.greatest(F.lit(1), F.ceil(F.size("all") / EDGES_PER_BAND)).cast("int").alias("n_bands"),
    )
    rows = rows.withColumn("band_w", (F.col("max_lon") - F.col("min_lon")) / F.col("n_bands"))
    layout = ["region_id", "min_lon", "max_lon", "band_w", "n_bands"]
    each = rows.select(*layout, F.explode("all").alias("edge"))
    covered = F.sequence(band_of(F.least("edge.a_lon", "edge.b_lon")), band_of(F.greatest("edge.a_lon", "edge.b_lon")))
    return each.select(*layout, "edge", F.explode(covered).alias("band")).groupBy(*layout, "band").agg(F.collect_list("edge").alias("edges"))


def _tiles(low: Column, high: Column, size: float) -> Column:
    return F.sequence(F.floor(low / size), F.floor(high / size))


def points_in_rings(points: DataFrame, regions: DataFrame) -> DataFrame:
    """``(point_id, region_id)`` for every point inside a region by even-odd ray casting.

    ``points``: ``point_id, lat, lon``; ``regions``: ``region_id`` and ``rings``, all rings of the region in one row,
    each a list of ``struct(lat, lon)`` without or with a closing repeat.  A point may match no region or several.
    """
    bands = edge_bands(regions)
    south = F.array_min(F.transform("edges", lambda e: F.least(e["a_lat"], e["b_lat"])))
    north = F.array_max(F.transform("edges", lambda e: F.greatest(e["a_lat"], e["b_lat"])))
    west = F.col("min_lon") + F.col("band") * F.col("band_w")
    # A hundredth of a band more on both sides, since a point's band is worked out by division.
    columns = _tiles(west - F.col("band_w") / 100, west + F.col("band_w") * 1.01, TILE_LON)
    filed = bands.select("*", F.explode(_tiles(south, north, TILE_LAT)).alias("tile_lat"), columns.alias("columns"))
    filed = filed.select("*", F.explode("columns").alias("tile_lon")).drop("columns")
    placed = points.select("point_id", "lat", "lon", F.floor(F.col("lat") / TILE_LAT).alias("tile_lat"), F.floor(F.col("lon") / TILE_LON).alias("tile_lon"))
    here = (F.col("lon") >= F.col("min_lon")) & (F.col("lon") < F.col("max_lon")) & (F.col("band") == band_of(F.col("lon")))
    met = placed.join(filed, ["tile_lat", "tile_lon"]).where(here)
    crossed = F.filter("edges", lambda e: crosses(F.col("lat"), F.col("lon"), e["a_lat"], e["a_lon"], e["b_lat"], e["b_lon"]))
    return met.where(F.size(crossed) % 2 == 1).select("point_id", "region_id")
