"""Batch jobs on the hexagonal grid: point cells, region cover, approximate counts.

Counting by cell replaces the polygon test by an equi-join on cell ids: a
point counts for a region when its cell's centre lies inside the region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import assembly, cells, osm
from geotally.operators.ranking import count_by
from geotally.plans.regions import _assembled, _entities, _points, matches
from geotally.session import run_dir
from geotally.sources.results import write_and_read
from geotally.sources.entities import scan_entities


def index_points(spark: SparkSession, tables: str, res: int = 7) -> DataFrame:
    """Every located node with its cell id and centre."""
    nodes = osm.located_nodes(_entities(spark, tables))
    return cells.index_points(nodes, res)


def _cover(ent: DataFrame, level: int, res: int, holes: str = "subtract") -> DataFrame:
    polys = assembly.polygons_of(_assembled(ent, level))
    if holes == "fill":
        shells = polys.select("region_id", "polygon", F.array(F.col("rings")[0]).alias("rings"))
        edges = assembly.polygon_edges_keyed(shells, ["region_id", "polygon"])
        return cells.cover_edges(edges, ["region_id", "polygon"], res).drop("polygon").dropDuplicates(["region_id", "cell"])
    return cells.cover_edges(assembly.polygon_edges(polys), ["region_id"], res)


def cover_polygons(spark: SparkSession, tables: str, level: int = 8, res: int = 7) -> DataFrame:
    """Each region's cells whose centres its assembled polygons contain (holes excluded)."""
    return _cover(_entities(spark, tables), level, res)


def _point_cells(ent: DataFrame, rules: str, res: int) -> DataFrame:
    pts = _points(ent, rules)
    return cells.index_points(pts, res, id_col="point_id")


def _cell_matches(ent: DataFrame, rules: str, level: int, res: int, holes: str) -> DataFrame:
    return cells.join_on_cells(_point_cells(ent, rules, res), _cover(ent, level, res, holes))


def join_on_cells(spark: SparkSession, tables: str, level: int = 8, res: int = 7) -> DataFrame:
    """Documented points assigned to regions through shared cells."""
    return _cell_matches(_entities(spark, tables), "documented", level, res, "subtract")


def _ranking(ent: DataFrame, m: DataFrame, level: int) -> DataFrame:
    counts = count_by(m, ["region_id"], distinct="point_id")
    names = osm.admin_boundaries(ent, level).select("region_id", "name")
    return counts.join(names, "region_id", "left").select("region_id", "name", "count")


def count_by_cell(
    spark: SparkSession,
    tables: str,
    rules: str = "documented",
    level: int = 8,
    res: int = 7,
    holes: str = "subtract",
    output: str | None = None,
) -> DataFrame:
    """All regions ranked by points per cell; the ranking is written as a table (replacing an earlier one).

    The extract is read with its declared schema, so a missing path raises.
    ``output`` defaults to a new folder under the session's shared folder.
    """
    ent = scan_entities(spark, f"{tables.rstrip('/')}/osm_entities.parquet")
    ranked = _ranking(ent, _cell_matches(ent, rules, level, res, holes), level)
    target = output or f"{run_dir(spark, 'count_by_cell')}/ranking"
    stored = write_and_read(spark, ranked, target)
    return stored.orderBy(F.col("count").desc(), F.col("region_id"))


def count_by_cell_holes_filled(spark: SparkSession, tables: str, level: int = 8, res: int = 7) -> DataFrame:
    """Regions ranked by points per cell with holes not subtracted (enclaves count twice)."""
    ent = _entities(spark, tables)
    ranked = _ranking(ent, _cell_matches(ent, "documented", level, res, "fill"), level)
    return ranked.orderBy(F.col("count").desc(), F.col("region_id"))


def points_per_cell(spark: SparkSession, tables: str, res: int = 7) -> DataFrame:
    """Documented points per cell, a density map independent of boundaries."""
    pc = _point_cells(_entities(spark, tables), "documented", res)
    return pc.groupBy("cell", "centre_lat", "centre_lon").agg(F.countDistinct("point_id").alias("points"))


def cell_vs_polygon_error(spark: SparkSession, tables: str, level: int = 8, res: int = 7) -> DataFrame:
    """Per region, points by cell minus points by exact containment."""
    ent = _entities(spark, tables)
    pts = _points(ent)
    exact = count_by(matches(ent, "documented", level, "assembled", points=pts), ["region_id"], "point_id")
    by_cell = count_by(
        cells.join_on_cells(cells.index_points(pts, res, id_col="point_id"), _cover(ent, level, res)),
        ["region_id"],
        "point_id",
    )
    j = exact.withColumnRenamed("count", "exact").join(by_cell.withColumnRenamed("count", "by_cell"), "region_id", "full")
    j = j.select("region_id", F.coalesce("exact", F.lit(0)).alias("exact"), F.coalesce("by_cell", F.lit(0)).alias("by_cell"))
    return j.withColumn("diff", F.col("by_cell") - F.col("exact"))


