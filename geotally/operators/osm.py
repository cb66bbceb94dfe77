"""Selections over a map extract: points, boundary relations, members, way lines.

Every selection starts from current entities (the newest version of each
type and id).  To keep shuffles small, each branch filters on ``type`` (which
reaches the Parquet scan), projects only the columns it needs, and restricts
the entity ids before deduplicating them, e.g. boundary ways and their nodes are
resolved for the members of the selected relations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.operators.tags import keep_tag_keys, matched_rule_count, matches_any, rule_keys
from geotally.sources.entities import current_of_type, latest

NAME = "name"


def _coords_present() -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def as_points(df: DataFrame) -> DataFrame:
    """Decimal coordinates to doubles (an exact conversion of the stored value)."""
    return df.withColumn("lat", F.col("lat").cast("double")).withColumn("lon", F.col("lon").cast("double"))


def located_nodes(entities: DataFrame) -> DataFrame:
    """Current nodes with both coordinates, as double points with their tags."""
    nodes = current_of_type(entities, "node", ["lat", "lon", "tags"])
    return as_points(nodes.where(_coords_present())).select("id", "lat", "lon", "tags")


def tagged_entities(entities: DataFrame) -> DataFrame:
    """Current entities of any type with at least one tag, and how many."""
    cur = latest(entities.select("id", "type", "version", "tags"))
    kept = cur.where(F.col("tags").isNotNull() & (F.size("tags") > 0))
    return kept.select("id", "type", F.size("tags").alias("n_tags"))


def matching_entities(entities: DataFrame, rules="documented", count_rules: bool = False) -> DataFrame:
    """Current entities of any type whose tags satisfy a rule preset.

    Only ids with some matching version are deduplicated, and only the rule
    keys of their tags are carried through the shuffle.
    """
    keys = rule_keys(rules)
    rows = entities.select("id", "type", "version", keep_tag_keys(F.col("tags"), keys).alias("tags"))
    pred = matches_any(F.col("tags"), rules)
    hit = rows.where(pred).select("type", "id").distinct()
    cur = latest(rows.join(hit, ["type", "id"], "left_semi")).where(pred)
    if count_rules:
        return cur.select("id", "type", matched_rule_count(F.col("tags"), rules).alias("matched_rules"))
    return cur.select("id", "type")


def rule_points(entities: DataFrame, rules="documented", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Current nodes matching the rules and having coordinates: ``point_id, lat, lon, tags``.

    ``tags`` holds only the rule keys and ``extra_keys`` (for example
    ``addr:city``), which is all later steps read.
    """
    keys = list(dict.fromkeys([*rule_keys(rules), *extra_keys]))
    cols = ["lat", "lon", keep_tag_keys(F.col("tags"), keys).alias("tags")]
    pred = matches_any(F.col("tags"), rules) & _coords_present()
    nodes = current_of_type(entities, "node", cols, candidates=pred)
    return as_points(nodes).select(F.col("id").alias("point_id"), "lat", "lon", "tags")


def admin_level() -> Column:
    """``admin_level`` trimmed of blanks, if that is a plain integer, else null; never raises."""
    trimmed = F.expr("trim(BOTH ' \t' FROM tags['admin_level'])")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def boundary_relations(entities: DataFrame, level: int | None = 8) -> DataFrame:
    """Current administrative relations of one level, or of any level: ``region_id, name, admin_level, members``."""
    keys = ["boundary", "admin_level", NAME]
    cols = [keep_tag_keys(F.col("tags"), keys).alias("tags"), "members"]
    wanted = admin_level().isNotNull() if level is None else F.coalesce(admin_level() == level, F.lit(False))
    pred = F.coalesce(F.col("tags").getItem("boundary") == "administrative", F.lit(False)) & wanted
    rel = current_of_type(entities, "relation", cols, candidates=pred)
    return rel.select(
        F.col("id").alias("region_id"),
        F.col("tags").getItem(NAME).alias("name"),
        F.col("tags").getItem("admin_level").alias("admin_level"),
        "members",
        *([admin_level().alias("level")] if level is None else []),
    )


def admin_boundaries(entities: DataFrame, level: int = 8) -> DataFrame:
    """Regions: ``region_id, name, admin_level`` of the current boundary relations of one level."""
    return boundary_relations(entities, level).select("region_id", "name", "admin_level")


def relation_members(regions: DataFrame, kind: str = "way") -> DataFrame:
    """Members of one type with their 0-based position among all members: ``region_id, pos, ref, role``."""
    exploded = regions.select("region_id", F.posexplode("members").alias("pos", "m"))
    return exploded.where(F.col("m.type") == kind).select(
        "region_id", F.col("pos").cast("int").alias("pos"), F.col("m.ref").alias("ref"), F.col("m.role").alias("role")
    )


def relation_way_members(regions: DataFrame) -> DataFrame:
    """Way members of each region: ``region_id, pos, way_id, role``; absent ways are kept."""
    return relation_members(regions, "way").withColumnRenamed("ref", "way_id").select("region_id", "pos", "way_id", "role")


def relation_centres(entities: DataFrame, regions: DataFrame) -> DataFrame:
    """Node members of each region with the node's coordinates (absent or unplaced nodes give no row)."""
    members = relation_members(regions, "node").withColumnRenamed("ref", "node_id")
    ids = members.select(F.col("node_id").alias("id"))
    nodes = current_of_type(entities, "node", ["lat", "lon"], ids=ids).where(_coords_present())
    nodes = as_points(nodes).select(F.col("id").alias("node_id"), "lat", "lon")
    return members.join(nodes, "node_id").select("region_id", "pos", "node_id", "role", "lat", "lon")


def way_node_refs(ways: DataFrame) -> DataFrame:
    """Ordered node references of ways: ``way_id, pos, node_id`` (absent nodes kept)."""
    return ways.select(F.col("id").alias("way_id"), F.posexplode("nds").alias("pos", "nd")).select(
        "way_id", F.col("pos").cast("int").alias("pos"), F.col("nd.ref").alias("node_id")
    )


def current_ways(entities: DataFrame, way_ids: DataFrame | None = None) -> DataFrame:
    """Current ways (``id, nds``), optionally only those in a one-column ``id`` frame."""
    return current_of_type(entities, "way", ["nds"], ids=way_ids).select("id", "nds")


def resolved_ways(entities: DataFrame, way_ids: DataFrame | None = None) -> DataFrame:
    """Ways with their vertices resolved: ``way_id, verts, n_missing``.

    ``verts`` is the ordered array of ``struct(pos, node_id, lat, lon)`` of the
    references that name a current node with coordinates; the others are
    counted in ``n_missing``.  When ``way_ids`` is given, both the ways and the
    nodes are cut down to what those ways reference before deduplication.  A
    way without references has no vertices and misses none.
    """
    ways = current_ways(entities, way_ids)
    refs = ways.select(F.col("id").alias("way_id"), F.posexplode_outer("nds").alias("pos", "nd"))
    refs = refs.select("way_id", "pos", F.col("nd.ref").alias("node_id"))
    node_ids = refs.select(F.col("node_id").alias("id")) if way_ids is not None else None
    nodes = current_of_type(entities, "node", ["lat", "lon"], ids=node_ids).where(_coords_present())
    nodes = as_points(nodes).select(F.col("id").alias("node_id"), "lat", "lon")
    joined = refs.join(nodes, "node_id", "left")
    vert = F.when(F.col("lat").isNotNull(), F.struct("pos", "node_id", "lat", "lon"))
    return joined.groupBy("way_id").agg(
        F.array_sort(F.collect_list(vert)).alias("verts"),
        F.count(F.when(F.col("lat").isNull(), F.col("pos"))).cast("int").alias("n_missing"),
    )


def to_line(verts: Column) -> Column:
    """Vertex structs to a line of (lat, lon) points."""
    return F.transform(verts, lambda v: F.struct(v["lat"].alias("lat"), v["lon"].alias("lon")))


def way_lines(entities: DataFrame) -> DataFrame:
    """Every current way as its ordered line; ways without any resolved vertex are left out."""
    res = resolved_ways(entities).where(F.size("verts") > 0)
    return res.select("way_id", to_line(F.col("verts")).alias("line"), "n_missing")


def boundary_line_rows(entities: DataFrame, level: int = 8, regions: DataFrame | None = None) -> DataFrame:
    """One row per (region, way member) whose way resolves: ``region_id, pos, way_id, role, verts``."""
    regions = boundary_relations(entities, level) if regions is None else regions
    members = relation_way_members(regions)
    ways = resolved_ways(entities, members.select(F.col("way_id").alias("id"))).where(F.size("verts") > 0)
    return members.join(ways.select("way_id", "verts"), "way_id").select("region_id", "pos", "way_id", "role", "verts")


def relation_lines(entities: DataFrame, level: int = 8) -> DataFrame:
    """Each region's boundary lines in member order: ``region_id, lines, n_lines``."""
    rows = boundary_line_rows(entities, level)
    grouped = rows.groupBy("region_id").agg(F.array_sort(F.collect_list(F.struct("pos", "verts"))).alias("_m"))
    lines = F.transform(F.col("_m"), lambda m: to_line(m["verts"]))
    return grouped.select("region_id", lines.alias("lines"), F.size("_m").alias("n_lines"))


def concat_ring(lines: DataFrame) -> DataFrame:
    """Each region's lines concatenated in stored order, nothing reversed or removed: ``region_id, ring, n_vertices``."""
    return lines.select("region_id", F.flatten("lines").alias("ring")).withColumn("n_vertices", F.size("ring"))


def missing_references(entities: DataFrame) -> DataFrame:
    """References of current ways and relations to entities the extract does not hold.

    Existence needs no deduplication: any stored row of a (type, id) makes it
    present, so the anti-joins run against distinct ids only.
    """
    present = (
        entities.where(F.col("type").isin("node", "way", "relation") & F.col("id").isNotNull())
        .select(F.col("type").alias("ref_type"), F.col("id").alias("ref_id"))
        .distinct()
    )
    ways = current_ways(entities)
    way_refs = ways.select(
        F.lit("way").alias("src_type"), F.col("id").alias("src_id"), F.posexplode("nds").alias("pos", "nd")
    ).select("src_type", "src_id", "pos", F.lit("node").alias("ref_type"), F.col("nd.ref").alias("ref_id"))
    rels = current_of_type(entities, "relation", ["members"])
    member_refs = rels.select(
        F.lit("relation").alias("src_type"), F.col("id").alias("src_id"), F.posexplode("members").alias("pos", "m")
    ).select("src_type", "src_id", "pos", F.col("m.type").alias("ref_type"), F.col("m.ref").alias("ref_id"))
    refs = way_refs.unionByName(member_refs)
    missing = refs.join(present, ["ref_type", "ref_id"], "left_anti")
    return missing.select("src_type", "src_id", F.col("pos").cast("int").alias("pos"), "ref_type", "ref_id")
