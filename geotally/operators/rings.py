"""Operations on one ring per row, written as array expressions (no Python in the rows).

A ring is ``array<struct<lat, lon>>`` closed implicitly from its last vertex back
to its first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.staging import with_computed


def _at(ring: Column, i: Column) -> Column:
    return F.get(ring, i)


def cyclic_edges(ring: Column) -> Column:
    """Array of ``struct(idx, a, b)``: vertex i and its cyclic successor."""
    n = F.size(ring)
    return F.transform(ring, lambda v, i: F.struct(i.alias("idx"), v.alias("a"), _at(ring, (i + 1) % n).alias("b")))


def ring_edges(rings: DataFrame, ring: str = "ring") -> DataFrame:
    """One row per ring vertex: the edge to its cyclic successor (a one-vertex ring gives a loop)."""
    e = rings.select("region_id", F.explode(cyclic_edges(F.col(ring))).alias("e"))
    return e.select(
        "region_id",
        F.col("e.idx").alias("idx"),
        F.col("e.a.lat").alias("a_lat"),
        F.col("e.a.lon").alias("a_lon"),
        F.col("e.b.lat").alias("b_lat"),
        F.col("e.b.lon").alias("b_lon"),
    )


def collapse_repeats(ring: Column) -> Column:
    """Merge consecutive equal vertices, the last and the first included."""
    step = F.filter(ring, lambda v, i: (i == 0) | (v != _at(ring, i - 1)))
    n = F.size(step)
    return F.when((n > 1) & (_at(step, n - 1) == _at(step, F.lit(0))), F.slice(step, 1, n - 1)).otherwise(step)


def _slope_deg(x: Column, y: Column) -> Column:
    """Direction of the segment x→y as atan(Δlon / Δlat) in degrees; ±90 when Δlat is 0; null if x = y."""
    dlat = y["lat"] - x["lat"]
    dlon = y["lon"] - x["lon"]
    return (
        F.when(dlat != 0, F.degrees(F.atan(dlon / F.when(dlat != 0, dlat))))
        .when(dlon > 0, F.lit(90.0))
        .when(dlon < 0, F.lit(-90.0))
    )


def _turn_deg(u: Column, v: Column, w: Column) -> Column:
    d = F.abs(_slope_deg(u, v) - _slope_deg(v, w))
    return F.least(d, F.lit(180.0) - d)


def thin(ring: Column, degrees: float) -> Column:
    """Drop vertices whose turn between their two neighbours (of ``ring`` itself) is below ``degrees``.

    A vertex with no defined turn (equal to a neighbour) is dropped.  The kept
    vertices start at the first kept one at or after index 1 and wrap.
    """
    n = F.size(ring)
    flagged = F.transform(
        ring,
        lambda v, i: F.struct(
            i.alias("i"),
            v.alias("v"),
            F.coalesce(
                _turn_deg(_at(ring, (i + n - 1) % n), v, _at(ring, (i + 1) % n)) >= F.lit(float(degrees)), F.lit(False)
            ).alias("keep"),
        ),
    )
    tail = F.filter(flagged, lambda x: x["keep"] & (x["i"] >= 1))
    head = F.filter(flagged, lambda x: x["keep"] & (x["i"] == 0))
    return F.transform(F.concat(tail, head), lambda x: x["v"])


def simplify_rings(rings: DataFrame, degrees: float = 5.0, collapse: bool = True) -> DataFrame:
    """Thinned ring per region: ``region_id, ring, n_in, n_out``.

    With ``collapse`` (the default) repeats are merged first and, if fewer than
    three vertices would remain, the merged ring is kept unthinned.  Without it
    the ring is thinned as stored and may become empty.  Each stage is computed
    once per region, since the next one reads it for every vertex.
    """
    staged = with_computed(rings.select("region_id", "ring"), "_r", F.col("ring")).drop("ring")
    staged = with_computed(staged, "_c", collapse_repeats(F.col("_r")) if collapse else F.col("_r"))
    staged = with_computed(staged, "_t", thin(F.col("_c"), degrees))
    out = F.when(F.size("_t") >= 3, F.col("_t")).otherwise(F.col("_c")) if collapse else F.col("_t")
    return staged.select("region_id", out.alias("ring"), F.size("_r").alias("n_in"), F.size(out).alias("n_out"))


def vertex_centroid(rings: DataFrame) -> DataFrame:
    """Plain mean of a ring's vertices (repeats count each time): ``region_id, lat, lon, n_vertices``."""
    n = F.size("ring")
    s_lat = F.aggregate("ring", F.lit(0.0), lambda acc, v: acc + v["lat"])
    s_lon = F.aggregate("ring", F.lit(0.0), lambda acc, v: acc + v["lon"])
    return rings.where(n > 0).select(
        "region_id", (s_lat / n).alias("lat"), (s_lon / n).alias("lon"), n.cast("int").alias("n_vertices")
    )


def angular_order(rings: DataFrame) -> DataFrame:
    """Vertices sorted by angle around the vertex mean; equal keys keep input order.

    Key: ``atan2(c.lon, c.lat) - atan2(p.lon - c.lon, p.lat - c.lat)``.  The sort
    runs inside each region's row, so no shuffle is needed.
    """
    n = F.size("ring")
    joined = rings.where(n > 0).select(
        "region_id",
        "ring",
        (F.aggregate("ring", F.lit(0.0), lambda acc, v: acc + v["lat"]) / n).alias("c_lat"),
        (F.aggregate("ring", F.lit(0.0), lambda acc, v: acc + v["lon"]) / n).alias("c_lon"),
    )
    base = F.atan2(F.col("c_lon"), F.col("c_lat"))
    keyed = F.transform(
        "ring",
        lambda p, i: F.struct(
            (base - F.atan2(p["lon"] - F.col("c_lon"), p["lat"] - F.col("c_lat"))).alias("k"),
            i.alias("i"),
            p["lat"].alias("lat"),
            p["lon"].alias("lon"),
        ),
    )
    ordered = joined.select("region_id", F.posexplode(F.array_sort(keyed)).alias("idx", "p"))
    return ordered.select(
        "region_id", F.col("idx").cast("int").alias("idx"), F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon")
    )
