"""Labelling points from labelled neighbours, as equi-joins on grid tiles.

Nearest labelled point within a radius: both sides are cut to distinct
positions, and the search climbs a pyramid of grids from small tiles up to
tiles of side ``radius``.  At each level labelled positions are listed in the
3 x 3 tiles around their own, pending positions look up their own tile, and
``min_by`` keeps the nearest; a nearest no farther than the tile side is final.

Nearest centroid, exactly and without a Cartesian product: centroids are
searched on a pyramid of grids whose tile side doubles per level.  At each
level the points still unresolved look in the 3 x 3 tiles around them; a best
distance ``d`` no larger than the tile side is final, because every centroid
closer than ``d`` lies in that neighbourhood.  The rest move up a level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]


def _tile(c, size: float):
    return F.floor(c / F.lit(size)).cast("long")


def _spread(df: DataFrame, size: float) -> DataFrame:
    """Each row listed in the 3 x 3 tiles around its own."""
    offs = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in NEIGHBOURS])
    e = df.select("*", F.explode(offs).alias("_o"))
    return e.select(
        *df.columns,
        (_tile(F.col("lat"), size) + F.col("_o.di")).alias("ti"),
        (_tile(F.col("lon"), size) + F.col("_o.dj")).alias("tj"),
    )


def _distance(a_lat, a_lon, b_lat, b_lon):
    return F.sqrt((a_lat - b_lat) * (a_lat - b_lat) + (a_lon - b_lon) * (a_lon - b_lon))


def _positions_labelled(labelled: DataFrame) -> DataFrame:
    """One row per labelled position: the smallest id there and its label.

    Every labelled point at one position is equally far from any other point,
    so the tie rule (smaller id) always picks this representative; repeated
    positions therefore never multiply the pairs a search has to look at.
    """
    rep = labelled.groupBy("lat", "lon").agg(F.min(F.struct("point_id", "label")).alias("_r"))
    return rep.select(F.col("_r.point_id").alias("neighbour_id"), "lat", "lon", F.col("_r.label").alias("label"))


def nearest_label(unlabelled: DataFrame, labelled: DataFrame, radius: float = 0.05, levels: int = 6) -> DataFrame:
    """``point_id, label, neighbour_id, distance`` of the nearest labelled point within ``radius``.

    Ties are broken by the smaller neighbour id; points with no labelled point
    within ``radius`` get no row.  ``unlabelled``: ``point_id, lat, lon``;
    ``labelled``: ``point_id, lat, lon, label``.

    Both sides are reduced to distinct positions first.  The search then runs
    on grids whose tile side doubles per level, from ``radius / 2**(levels-1)``
    up to ``radius``: positions still pending look in the 3 x 3 tiles around
    them, and a best distance no larger than the tile side is final (every
    closer labelled point lies in that neighbourhood).  Dense places are thus
    resolved on small tiles, and only sparse ones reach the wide tiles.  Each
    level's results are checkpointed to the session's checkpoint folder.
    """
    lab = _positions_labelled(labelled).checkpoint()
    pending = unlabelled.select("lat", "lon").distinct().checkpoint()
    found: list[DataFrame] = []
    for level in range(levels):
        if pending.isEmpty():
            break
        size = radius / (2 ** (levels - 1 - level))
        last = level == levels - 1
        near = _spread(lab, size).select(
            "neighbour_id", "label", F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"), "ti", "tj"
        )
        pts = pending.select("lat", "lon", _tile(F.col("lat"), size).alias("ti"), _tile(F.col("lon"), size).alias("tj"))
        pairs = pts.join(near, ["ti", "tj"]).withColumn(
            "distance", _distance(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon"))
        )
        if last:
            pairs = pairs.where(F.col("distance") <= radius)
        best = F.min_by(F.struct("label", "neighbour_id", "distance"), F.struct("distance", "neighbour_id"))
        picked = pairs.groupBy("lat", "lon").agg(best.alias("_b")).select(
            "lat", "lon", "_b.label", "_b.neighbour_id", "_b.distance"
        )
        done = (picked if last else picked.where(F.col("distance") <= size)).checkpoint()
        found.append(done)
        if not last:
            pending = pending.join(done.select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
    if not found:
        return unlabelled.select(
            "point_id", F.lit(None).cast("string").alias("label"),
            F.lit(None).cast("long").alias("neighbour_id"), F.lit(None).cast("double").alias("distance"),
        ).limit(0)
    resolved = found[0]
    for f in found[1:]:
        resolved = resolved.unionByName(f)
    points = unlabelled.select("point_id", "lat", "lon")
    return points.join(resolved, ["lat", "lon"]).select("point_id", "label", "neighbour_id", "distance")


def _placed(df: DataFrame) -> DataFrame:
    """Rows with a finite position."""
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    return df.where((F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf")))


def nearest_centroid(unlabelled: DataFrame, centroids: DataFrame, base: float = 0.05) -> DataFrame:
    """``point_id, label, distance`` of the nearest centroid (ties by label) for every point.

    ``centroids``: ``label, lat, lon``.  Each level's resolved points and the
    points still pending are checkpointed (to the session's checkpoint folder),
    so a level never recomputes the ones before it.  Tiles double in size until
    no point is pending, however far the nearest centroid is.  Points without
    an id, and points and centroids without a finite position, take no part.
    """
    cen_all = _placed(centroids.select("label", "lat", "lon")).checkpoint()
    pending = _placed(unlabelled.select("point_id", "lat", "lon").where("point_id is not null")).checkpoint()
    none = pending.select("point_id", F.lit(None).cast("string").alias("label"), F.lit(None).cast("double").alias("distance")).limit(0)
    found: list[DataFrame] = []
    if cen_all.isEmpty():
        return none
    size = base
    while not pending.isEmpty():
        cen = _spread(cen_all, size).select("label", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"), "ti", "tj")
        pts = pending.select("point_id", "lat", "lon", _tile(F.col("lat"), size).alias("ti"), _tile(F.col("lon"), size).alias("tj"))
        pairs = pts.join(cen, ["ti", "tj"]).withColumn(
            "distance", _distance(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
        )
        best = pairs.groupBy("point_id").agg(
            F.min_by(F.struct("label", "distance"), F.struct("distance", "label")).alias("_b")
        ).select("point_id", "_b.label", "_b.distance")
        done = best.where(F.col("distance") <= size).checkpoint()
        found.append(done)
        pending = pending.join(done.select("point_id"), "point_id", "left_anti").checkpoint()
        size *= 2
    if not found:
        return none
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
