"""Batch jobs over a map extract: boundaries, rings, polygons and brewery counts per region.

Each job takes ``(spark, tables)`` where ``tables`` is the folder holding
``osm_entities.parquet``, plus keyword parameters with the defaults of the
standard run.  Nothing is collected to the driver; the caller runs the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import assembly, containment, osm, rings
from geotally.operators.cities import city_dimension, features_table
from geotally.operators.neighbours import majority_label, nearest_places
from geotally.operators.ranking import count_by, top_k
from geotally.plans.checkins import checkins_per_city
from geotally.session import table_path
from geotally.sources.entities import latest_entity_versions as _latest
from geotally.sources.entities import read_entities as _read
from geotally.sources.entities import scan_entities

CITY_TAG = "addr:city"


def _entities(spark: SparkSession, tables: str) -> DataFrame:
    return scan_entities(spark, table_path(tables, "osm_entities"))


def read_entities(spark: SparkSession, tables: str) -> DataFrame:
    """The extract's seven used columns, every stored row; a missing path raises."""
    return _read(spark, table_path(tables, "osm_entities"))


def latest_entity_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Current entities: the newest version of each (type, id), all nine columns."""
    return _latest(_entities(spark, tables))


def located_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Current nodes with coordinates as doubles, and their tags."""
    return osm.located_nodes(_entities(spark, tables))


def tagged_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Current entities carrying at least one tag, with the tag count."""
    return osm.tagged_entities(_entities(spark, tables))


def match_tags_documented(spark: SparkSession, tables: str) -> DataFrame:
    """Current entities matching the documented brewery rules."""
    return osm.matching_entities(_entities(spark, tables), "documented")


def match_tags_literal(spark: SparkSession, tables: str) -> DataFrame:
    """Current entities matching the literal preset: the rules with a misspelt key and a literal asterisk, kept for comparison with older counts."""
    return osm.matching_entities(_entities(spark, tables), "literal")


def match_tags_broad(spark: SparkSession, tables: str) -> DataFrame:
    """Current entities matching the broad preset, with the number of rules each satisfies."""
    return osm.matching_entities(_entities(spark, tables), "broad", count_rules=True)


def admin_boundaries(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Administrative boundary relations of one level with their names."""
    return osm.admin_boundaries(_entities(spark, tables), level)


def relation_way_members(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Way members of each region with position and role."""
    return osm.relation_way_members(osm.boundary_relations(_entities(spark, tables), level))


def relation_centres(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Node members of each region with their coordinates."""
    ent = _entities(spark, tables)
    return osm.relation_centres(ent, osm.boundary_relations(ent, level))


def way_node_refs(spark: SparkSession, tables: str) -> DataFrame:
    """Every current way unnested into its ordered node references."""
    return osm.way_node_refs(osm.current_ways(_entities(spark, tables)))


def way_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every current way resolved into its line of coordinates."""
    return osm.way_lines(_entities(spark, tables))


def relation_lines(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Each region's boundary lines in member order."""
    return osm.relation_lines(_entities(spark, tables), level)


def _concat_rings(ent: DataFrame, level: int) -> DataFrame:
    return osm.concat_ring(osm.relation_lines(ent, level))


def concat_ring(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Each region's ring as all its boundary vertices concatenated in stored order."""
    return _concat_rings(_entities(spark, tables), level)


def ring_edges(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Each concatenated ring's cyclic edges."""
    return rings.ring_edges(_concat_rings(_entities(spark, tables), level))


def simplify_rings(spark: SparkSession, tables: str, degrees: float = 5.0, level: int = 8) -> DataFrame:
    """Each concatenated ring thinned in one pass (repeats collapsed first)."""
    return rings.simplify_rings(_concat_rings(_entities(spark, tables), level), degrees, collapse=True)


def vertex_centroid(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Plain vertex mean of each concatenated ring."""
    return rings.vertex_centroid(_concat_rings(_entities(spark, tables), level))


def angular_order(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Each ring's vertices ordered by angle around their mean."""
    return rings.angular_order(_concat_rings(_entities(spark, tables), level))


def _assembled(ent: DataFrame, level: int) -> DataFrame:
    return assembly.assemble_regions(osm.boundary_line_rows(ent, level))


def assemble_polygons(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Each region's boundary ways stitched into polygons with holes, one row per polygon."""
    return assembly.polygons_of(_assembled(_entities(spark, tables), level))


def _points(ent: DataFrame, rules: str = "documented") -> DataFrame:
    return osm.rule_points(ent, rules, extra_keys=(CITY_TAG,))


def _one_ring(rings_df: DataFrame) -> DataFrame:
    return rings_df.select("region_id", F.array("ring").alias("rings"))


def _region_rings(ent: DataFrame, level: int, ring_mode: str, degrees: float | None, collapse: bool) -> DataFrame:
    if ring_mode == "assembled":
        return assembly.region_rings(_assembled(ent, level))
    ring = _concat_rings(ent, level)
    if degrees is not None:
        ring = rings.simplify_rings(ring, degrees, collapse)
    return _one_ring(ring)


def matches(
    ent: DataFrame,
    rules: str = "documented",
    level: int = 8,
    ring_mode: str = "assembled",
    degrees: float | None = None,
    collapse: bool = True,
    points: DataFrame | None = None,
) -> DataFrame:
    """``(point_id, region_id)`` for rule points inside regions of the given ring mode."""
    pts = points if points is not None else _points(ent, rules)
    return containment.points_in_rings(pts, _region_rings(ent, level, ring_mode, degrees, collapse))


def points_in_polygons(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Documented points matched to every region whose assembled polygons contain them."""
    return matches(_entities(spark, tables), "documented", level, "assembled")


def _ranked_regions(ent: DataFrame, m: DataFrame, level: int, k: int | None) -> DataFrame:
    counts = count_by(m, ["region_id"], distinct="point_id")
    names = osm.admin_boundaries(ent, level).select("region_id", "name")
    ranked = counts.join(names, "region_id", "left").select("region_id", "name", "count")
    if k is None:
        return ranked.orderBy(F.col("count").desc(), F.col("region_id"))
    return top_k(ranked, "region_id", k)


def count_by_polygon(
    spark: SparkSession,
    tables: str,
    rules: str = "documented",
    level: int = 8,
    rings_mode: str = "assembled",
    k: int = 25,
) -> DataFrame:
    """The ``k`` regions containing the most rule points, by exact containment."""
    ent = _entities(spark, tables)
    return _ranked_regions(ent, matches(ent, rules, level, rings_mode), level, k)


def count_by_polygon_concat(spark: SparkSession, tables: str, level: int = 8, k: int = 25) -> DataFrame:
    """Regions ranked the simple way: literal rules, concatenated rings, no thinning."""
    return count_by_polygon(spark, tables, rules="literal", level=level, rings_mode="concat", k=k)


def _ranked_names(m: DataFrame, names: DataFrame, k: int) -> DataFrame:
    named = m.join(names.where(F.col("name").isNotNull()), "region_id")
    return top_k(named.groupBy("name").agg(F.count("*").alias("count")), "name", k)


def count_by_polygon_by_name(spark: SparkSession, tables: str, level: int = 8, k: int = 25) -> DataFrame:
    """Region names ranked by (point, region) matches, namesakes merged."""
    ent = _entities(spark, tables)
    names = osm.admin_boundaries(ent, level).select("region_id", "name")
    return _ranked_names(matches(ent, "documented", level, "assembled"), names, k)


def count_by_polygon_simplified(
    spark: SparkSession, tables: str, degrees: float = 5.0, level: int = 8, k: int = 25
) -> DataFrame:
    """The simple default ranking: literal rules, concatenated rings thinned without collapsing, counts merged by name."""
    ent = _entities(spark, tables)
    names = osm.admin_boundaries(ent, level).select("region_id", "name")
    m = matches(ent, "literal", level, "concat", degrees=degrees, collapse=False)
    return _ranked_names(m, names, k)


def unassigned_points(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Documented points that no region contains."""
    ent = _entities(spark, tables)
    pts = _points(ent)
    m = matches(ent, "documented", level, "assembled", points=pts)
    return pts.join(m, "point_id", "left_anti").select("point_id", "lat", "lon")


def overlapping_assignments(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Documented points inside two or more regions, with all their regions."""
    m = matches(_entities(spark, tables), "documented", level, "assembled")
    g = m.groupBy("point_id").agg(F.array_sort(F.collect_set("region_id")).alias("region_ids"))
    return g.select("point_id", F.size("region_ids").cast("int").alias("n_regions"), "region_ids").where(
        F.col("n_regions") >= 2
    )


def count_by_city_tag(spark: SparkSession, tables: str, k: int = 25) -> DataFrame:
    """Cities ranked by documented points carrying their exact ``addr:city`` tag; no geometry."""
    pts = _points(_entities(spark, tables))
    tagged = pts.select(F.col("tags").getItem(CITY_TAG).alias("city")).where(F.col("city").isNotNull())
    return top_k(tagged.groupBy("city").agg(F.count("*").alias("count")), "city", k)


def count_tag_first(spark: SparkSession, tables: str, level: int = 8, k: int = 25) -> DataFrame:
    """Places ranked by points labelled by their address tag where present, else by containing regions."""
    ent = _entities(spark, tables)
    pts = _points(ent)
    tag = F.col("tags").getItem(CITY_TAG)
    tagged = pts.where(tag.isNotNull()).select("point_id", tag.alias("label"), F.lit(1).alias("t"))
    untagged = pts.where(tag.isNull()).select("point_id", "lat", "lon")
    names = osm.admin_boundaries(ent, level).select("region_id", "name").where(F.col("name").isNotNull())
    located = (
        matches(ent, "documented", level, "assembled", points=untagged)
        .join(names, "region_id")
        .select("point_id", F.col("name").alias("label"), F.lit(0).alias("t"))
    )
    both = tagged.unionByName(located)
    counts = both.groupBy("label").agg(
        F.count("*").alias("count"),
        F.sum("t").cast("long").alias("tagged"),
        F.sum(1 - F.col("t")).cast("long").alias("located"),
    )
    return top_k(counts, "label", k)


def _folded(c):
    """A name with blanks trimmed at both ends and lower-cased, for near matches."""
    return F.lower(F.trim(c))


def tag_vs_geometry_mismatch(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Tagged points whose ``addr:city`` differs from the name of the one region containing them."""
    ent = _entities(spark, tables)
    pts = _points(ent)
    tag = F.col("tags").getItem(CITY_TAG)
    tagged = pts.where(tag.isNotNull()).select("point_id", "lat", "lon", tag.alias("tag_city"))
    m = matches(ent, "documented", level, "assembled", points=tagged.select("point_id", "lat", "lon"))
    single = m.groupBy("point_id").agg(F.count("*").alias("n"), F.first("region_id").alias("region_id")).where(
        F.col("n") == 1
    )
    names = osm.admin_boundaries(ent, level).select("region_id", F.col("name").alias("region_name"))
    j = single.join(tagged, "point_id").join(names, "region_id", "left")
    differs = F.col("region_name").isNull() | (F.col("region_name") != F.col("tag_city"))
    near = F.coalesce(_folded(F.col("tag_city")) == _folded(F.col("region_name")), F.lit(False))
    return j.where(differs).select("point_id", "tag_city", "region_id", "region_name", near.alias("near_match"))


def missing_references(spark: SparkSession, tables: str) -> DataFrame:
    """Every reference of a current way or relation to an entity the extract does not hold."""
    return osm.missing_references(_entities(spark, tables))


def _label_split(ent: DataFrame) -> tuple[DataFrame, DataFrame]:
    pts = _points(ent)
    tag = F.col("tags").getItem(CITY_TAG)
    labelled = pts.where(tag.isNotNull()).select("point_id", "lat", "lon", tag.alias("label"))
    unlabelled = pts.where(tag.isNull()).select("point_id", "lat", "lon")
    return labelled, unlabelled


def nearest_label(spark: SparkSession, tables: str, radius: float = 0.05) -> DataFrame:
    """Untagged documented points labelled by their nearest tagged neighbour within ``radius`` degrees."""
    from geotally.operators import labelling
    from geotally.session import shared_dir

    shared_dir(spark)
    labelled, unlabelled = _label_split(_entities(spark, tables))
    return labelling.nearest_label(unlabelled, labelled, radius)


def nearest_centroid(spark: SparkSession, tables: str) -> DataFrame:
    """Untagged documented points labelled by the nearest per-label mean position of the tagged points."""
    from geotally.operators import labelling

    from geotally.session import shared_dir

    shared_dir(spark)
    labelled, unlabelled = _label_split(_entities(spark, tables))
    cen = labelled.groupBy("label").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    return labelling.nearest_centroid(unlabelled, cen)


def city_by_neighbours(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Untagged documented points labelled by the majority of the ``k`` nearest places of any kind that name their city."""
    ent = _entities(spark, tables)
    tag = F.col("tags").getItem(CITY_TAG)
    places = osm.located_nodes(ent).where(tag.isNotNull()).select(F.col("id").alias("place_id"), "lat", "lon", tag.alias("label"))
    return majority_label(nearest_places(_label_split(ent)[1], places, k))


def _levels(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The extract of nested regions: its entities, its regions of every level, and their rings."""
    ent = scan_entities(spark, table_path(tables, "osm_levels"))
    found = osm.boundary_relations(ent, None)
    lines = osm.boundary_line_rows(ent, regions=found).dropDuplicates(["region_id", "way_id"])
    return ent, found.select(F.col("level").alias("admin_level"), "region_id", "name"), assembly.region_rings(assembly.assemble_regions(lines))


def boundary_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Documented points in the regions of every administrative level but municipalities, from country to neighbourhood."""
    ent, found, shapes = _levels(spark, tables)
    found = found.where("admin_level <> 8")
    inside = containment.points_in_rings(osm.rule_points(ent), shapes)
    return found.join(count_by(inside, ["region_id"], distinct="point_id"), "region_id").select("admin_level", "region_id", "name", "count")


def checkins_by_region(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted check-ins of the cities that lie in each region, at every administrative level."""
    _, found, shapes = _levels(spark, tables)
    newest = F.max_by(F.struct("lat", "lon"), F.struct("file", "pos")).alias("at")
    cities = city_dimension(features_table(spark, tables)).groupBy("city_id").agg(newest)
    counted = checkins_per_city(spark, tables).select("city_id", F.col("checkins").alias("n"))
    located = cities.where("at.lat is not null and at.lon is not null").select(F.col("city_id").alias("point_id"), "at.*")
    inside = containment.points_in_rings(located, shapes)  # of all cities, so that the check-ins are read only once
    sums = inside.join(counted, F.col("point_id") == F.col("city_id")).groupBy("region_id")
    return found.join(sums.agg(F.count("*").alias("cities"), F.sum("n").alias("checkins")), "region_id").select(
        "admin_level", "region_id", "name", "cities", "checkins"
    )


def boundary_summary(spark: SparkSession, tables: str, level: int = 8) -> DataFrame:
    """Every region's boundary checked: missing ways and nodes, closure, polygons, holes and area."""
    ent = _entities(spark, tables)
    regions_df = osm.boundary_relations(ent, level)
    members = osm.relation_way_members(regions_df)
    ways = osm.resolved_ways(ent, members.select(F.col("way_id").alias("id")))
    per_member = members.join(ways.select("way_id", "n_missing", F.size("verts").alias("n_verts")), "way_id", "left")
    stats = per_member.groupBy("region_id").agg(
        F.count("*").cast("int").alias("n_way_members"),
        F.sum(F.col("n_missing").isNull().cast("int")).cast("int").alias("n_missing_ways"),
        F.coalesce(F.sum("n_missing"), F.lit(0)).cast("int").alias("n_missing_nodes"),
    )
    line_rows = members.join(ways.where(F.size("verts") > 0).select("way_id", "verts"), "way_id")
    asm = assembly.assemble_regions(line_rows)
    geo = asm.select(
        "region_id",
        ((F.col("n_lines") > 0) & (F.col("n_discarded") == 0)).alias("closed"),
        F.size("poly_area").cast("int").alias("n_polygons"),
        F.col("n_holes").cast("int").alias("n_holes"),
        F.aggregate("poly_area", F.lit(0.0), lambda acc, a: acc + a).alias("area"),
    )
    base = regions_df.select("region_id", "name")
    out = base.join(stats, "region_id", "left").join(geo, "region_id", "left")
    return out.select(
        "region_id",
        "name",
        F.coalesce("n_way_members", F.lit(0)).cast("int").alias("n_way_members"),
        F.coalesce("n_missing_ways", F.lit(0)).cast("int").alias("n_missing_ways"),
        F.coalesce("n_missing_nodes", F.lit(0)).cast("int").alias("n_missing_nodes"),
        F.coalesce("closed", F.lit(False)).alias("closed"),
        F.coalesce("n_polygons", F.lit(0)).cast("int").alias("n_polygons"),
        F.coalesce("n_holes", F.lit(0)).cast("int").alias("n_holes"),
        F.coalesce("area", F.lit(0.0)).alias("area"),
    )


def simplification_drift(spark: SparkSession, tables: str, degrees: float = 5.0, level: int = 8) -> DataFrame:
    """Per region, documented points inside the raw and the thinned concatenated ring, with both ranks."""
    from pyspark.sql import Window

    ent = _entities(spark, tables)
    pts = _points(ent)
    ring = _concat_rings(ent, level)
    raw = containment.points_in_rings(pts, _one_ring(ring))
    thin = containment.points_in_rings(pts, _one_ring(rings.simplify_rings(ring, degrees, True)))
    a = count_by(raw, ["region_id"], "point_id").withColumnRenamed("count", "raw")
    b = count_by(thin, ["region_id"], "point_id").withColumnRenamed("count", "thinned")
    j = a.join(b, "region_id", "full").select(
        "region_id", F.coalesce("raw", F.lit(0)).alias("raw"), F.coalesce("thinned", F.lit(0)).alias("thinned")
    )
    # Both rankings are over the per-region count table (one row per region), not over points.
    w_raw = Window.partitionBy((F.col("raw") > 0)).orderBy(F.col("raw").desc(), "region_id")
    w_thin = Window.partitionBy((F.col("thinned") > 0)).orderBy(F.col("thinned").desc(), "region_id")
    ranked = j.withColumn("rank_raw", F.when(F.col("raw") > 0, F.rank().over(w_raw)).cast("int"))
    ranked = ranked.withColumn("rank_thinned", F.when(F.col("thinned") > 0, F.rank().over(w_thin)).cast("int"))
    return ranked.select("region_id", "raw", "thinned", "rank_raw", "rank_thinned")


# Length of one degree of latitude in kilometres (mean Earth radius 6,371 km).
KM_PER_DEGREE = 111.195


def brewery_density(spark: SparkSession, tables: str, rules: str = "documented", level: int = 8) -> DataFrame:
    """Every region with assembled polygons: contained points, area in km² and points per km².

    A region's area is the sum over its polygons (holes subtracted) of the
    planar area in square degrees times ``KM_PER_DEGREE² × cos(latitude)``, the
    latitude being the mean of the polygon's outer ring: an approximation that
    holds for regions much smaller than a hemisphere.  Regions without polygons
    have no area and are left out; regions with no point have density 0.
    Ordered by density, then count, descending, ties by region id.
    """
    ent = _entities(spark, tables)
    assembled = _assembled(ent, level)
    polys = assembly.polygons_of(assembled)
    shell = F.col("rings")[0]
    mean_lat = F.aggregate(shell, F.lit(0.0), lambda acc, v: acc + v["lat"]) / F.size(shell)
    km2 = F.col("area") * F.lit(KM_PER_DEGREE * KM_PER_DEGREE) * F.cos(F.radians(mean_lat))
    areas = polys.groupBy("region_id").agg(F.sum(km2).alias("area_km2"))
    counts = count_by(containment.points_in_rings(_points(ent, rules), assembly.region_rings(assembled)), ["region_id"], "point_id")
    names = osm.admin_boundaries(ent, level).select("region_id", "name")
    out = areas.join(counts, "region_id", "left").join(names, "region_id", "left").select(
        "region_id", "name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "area_km2"
    )
    density = F.when(F.col("area_km2") > 0, F.col("count") / F.col("area_km2"))
    return out.withColumn("per_km2", density).orderBy(
        F.col("per_km2").desc_nulls_last(), F.col("count").desc(), F.col("region_id")
    )
