"""Reference SQL (DuckDB dialect) for the region jobs, over tables registered under their own names.

Each statement restates a job's result in plain relational terms, with
brute-force joins instead of the banded ones, so that tests can compare the
Spark plans with an independent formulation.
"""

from __future__ import annotations

# Common table expressions shared by the statements below.
CURRENT_ENTITIES_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC NULLS LAST) AS rn
    FROM osm_entities WHERE id IS NOT NULL AND type IS NOT NULL)
  WHERE rn = 1),
nodes AS (
  SELECT id, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, tags
  FROM cur WHERE type = 'node' AND lat IS NOT NULL AND lon IS NOT NULL)"""

DOCUMENTED_RULE = """(coalesce(tags['craft'] = 'brewery', false) OR coalesce(tags['building'] = 'brewery', false)
 OR coalesce(tags['industrial'] = 'brewery', false) OR coalesce(tags['microbrewery'] = 'yes', false)
 OR map_contains(tags, 'brewery'))"""

LITERAL_RULE = """(coalesce(tags['craft'] = 'brewery', false) OR coalesce(tags['industrial'] = 'brewery', false)
 OR coalesce(tags['microbrewery'] = 'yes', false) OR coalesce(tags['buliding'] = 'brewery', false)
 OR coalesce(tags['brewery'] = '*', false))"""

LEVEL8_REGIONS_CTE = """
regions AS (
  SELECT id AS region_id, tags['name'] AS name, tags['admin_level'] AS admin_level, members
  FROM cur
  WHERE type = 'relation' AND coalesce(tags['boundary'] = 'administrative', false)
    AND coalesce(regexp_full_match(trim(tags['admin_level'], ' ' || chr(9)), '[+-]?[0-9]+'), false)
    AND TRY_CAST(trim(tags['admin_level'], ' ' || chr(9)) AS DECIMAL(38,0)) = 8)"""

CONCAT_RING_CTE = """
way_members AS (
  SELECT region_id, pos, m.ref AS way_id, m.role AS role FROM (
    SELECT region_id, unnest(members) AS m, generate_subscripts(members, 1) - 1 AS pos FROM regions)
  WHERE m.type = 'way'),
way_refs AS (
  SELECT id AS way_id, unnest(nds).ref AS node_id, generate_subscripts(nds, 1) - 1 AS pos
  FROM cur WHERE type = 'way'),
way_verts AS (
  SELECT r.way_id, r.pos, n.lat, n.lon FROM way_refs r JOIN nodes n ON n.id = r.node_id),
ring_verts AS (
  SELECT m.region_id, row_number() OVER (PARTITION BY m.region_id ORDER BY m.pos, v.pos) - 1 AS idx, v.lat, v.lon
  FROM way_members m JOIN way_verts v ON v.way_id = m.way_id),
ring_sizes AS (SELECT region_id, count(*) AS n FROM ring_verts GROUP BY region_id),
ring_edges AS (
  SELECT a.region_id, a.idx, a.lat AS a_lat, a.lon AS a_lon, b.lat AS b_lat, b.lon AS b_lon
  FROM ring_verts a JOIN ring_sizes s USING (region_id)
  JOIN ring_verts b ON b.region_id = a.region_id AND b.idx = (a.idx + 1) % s.n)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


INSIDE_CTE = """
inside AS (
  SELECT p.point_id, e.region_id
  FROM pts p JOIN ring_edges e
    ON least(e.a_lon, e.b_lon) <= p.lon AND p.lon < greatest(e.a_lon, e.b_lon)
  WHERE (p.lon - e.a_lon) * (e.b_lat - e.a_lat) / (e.b_lon - e.a_lon) + e.a_lat < p.lat
  GROUP BY p.point_id, e.region_id
  HAVING count(*) % 2 = 1)"""

LITERAL_POINTS_CTE = f"""
pts AS (SELECT id AS point_id, lat, lon, tags FROM nodes WHERE {LITERAL_RULE})"""

DOCUMENTED_POINTS_CTE = f"""
pts AS (SELECT id AS point_id, lat, lon, tags FROM nodes WHERE {DOCUMENTED_RULE})"""

# Top 25 regions by literal points inside their concatenated rings.
CONCAT_RING_BREWERY_TOP25_SQL = _with(
    CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE, LITERAL_POINTS_CTE, INSIDE_CTE
) + """
SELECT i.region_id, r.name, count(DISTINCT i.point_id) AS count
FROM inside i JOIN regions r USING (region_id)
GROUP BY i.region_id, r.name
ORDER BY count DESC, region_id
LIMIT 25"""

# Level-8 administrative regions with name and stored level.
LEVEL8_REGIONS_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE) + """
SELECT region_id, name, admin_level FROM regions"""

# Newest version of every (type, id).
CURRENT_ENTITIES_SQL = _with(CURRENT_ENTITIES_CTE) + """
SELECT id, type, tags, lat, lon, nds, members, version, timestamp FROM cur"""

# Current nodes with coordinates as doubles.
LOCATED_NODES_SQL = _with(CURRENT_ENTITIES_CTE) + """
SELECT id, lat, lon, tags FROM nodes"""

# Current entities with at least one tag.
TAGGED_ENTITIES_SQL = _with(CURRENT_ENTITIES_CTE) + """
SELECT id, type, CAST(cardinality(tags) AS INTEGER) AS n_tags FROM cur WHERE tags IS NOT NULL AND cardinality(tags) > 0"""

# Current entities of any type matching the documented rules.
DOCUMENTED_MATCHES_SQL = _with(CURRENT_ENTITIES_CTE) + f"""
SELECT id, type FROM cur WHERE {DOCUMENTED_RULE}"""

# Current entities of any type matching the literal rules.
LITERAL_MATCHES_SQL = _with(CURRENT_ENTITIES_CTE) + f"""
SELECT id, type FROM cur WHERE {LITERAL_RULE}"""

# Current entities matching the broad preset, with the number of rules met.
BROAD_MATCHES_SQL = _with(CURRENT_ENTITIES_CTE) + """
SELECT id, type, CAST(n AS INTEGER) AS matched_rules FROM (
  SELECT id, type,
    coalesce(tags['craft'] = 'brewery', false)::INT + coalesce(tags['building'] = 'brewery', false)::INT
    + coalesce(tags['industrial'] = 'brewery', false)::INT + coalesce(tags['microbrewery'] = 'yes', false)::INT
    + map_contains(tags, 'brewery')::INT + coalesce(tags['man_made'] = 'works', false)::INT
    + coalesce(tags['shop'] = 'alcohol', false)::INT + coalesce(tags['shop'] = 'beverages', false)::INT AS n
  FROM cur) WHERE n > 0"""

# Way members of level-8 regions.
REGION_WAY_MEMBERS_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE) + """
SELECT region_id, CAST(pos AS INTEGER) AS pos, way_id, role FROM way_members"""

# Node references of every current way.
WAY_NODE_REFS_SQL = _with(CURRENT_ENTITIES_CTE) + """
SELECT id AS way_id, CAST(generate_subscripts(nds, 1) - 1 AS INTEGER) AS pos, unnest(nds).ref AS node_id
FROM cur WHERE type = 'way'"""

# Located node members of level-8 regions.
REGION_CENTRES_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE) + """
SELECT region_id, CAST(pos AS INTEGER) AS pos, m.ref AS node_id, m.role AS role, n.lat, n.lon FROM (
  SELECT region_id, unnest(members) AS m, generate_subscripts(members, 1) - 1 AS pos FROM regions) x
JOIN nodes n ON n.id = x.m.ref
WHERE x.m.type = 'node'"""

# Cyclic edges of each concatenated ring.
CONCAT_RING_EDGES_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE) + """
SELECT region_id, CAST(idx AS INTEGER) AS idx, a_lat, a_lon, b_lat, b_lon FROM ring_edges"""

# Vertex mean of each concatenated ring.
RING_VERTEX_MEAN_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE) + """
SELECT region_id, avg(lat) AS lat, avg(lon) AS lon, CAST(count(*) AS INTEGER) AS n_vertices
FROM ring_verts GROUP BY region_id"""

# Documented points ranked by exact addr:city value.
CITY_TAG_TOP25_SQL = _with(CURRENT_ENTITIES_CTE, DOCUMENTED_POINTS_CTE) + """
SELECT tags['addr:city'] AS city, count(*) AS count FROM pts
WHERE tags['addr:city'] IS NOT NULL
GROUP BY 1 ORDER BY count DESC, city LIMIT 25"""

# Way refs naming absent nodes, and relation members naming absent entities.
MISSING_REFERENCES_SQL = _with(CURRENT_ENTITIES_CTE) + """
, refs AS (
  SELECT 'way' AS src_type, id AS src_id, generate_subscripts(nds, 1) - 1 AS pos, 'node' AS ref_type, unnest(nds).ref AS ref_id
  FROM cur WHERE type = 'way'
  UNION ALL
  SELECT 'relation', id, pos, m.type, m.ref FROM (
    SELECT id, unnest(members) AS m, generate_subscripts(members, 1) - 1 AS pos FROM cur WHERE type = 'relation'))
SELECT src_type, src_id, CAST(pos AS INTEGER) AS pos, ref_type, ref_id FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.type = r.ref_type AND c.id = r.ref_id)"""

# Hexagonal cell (resolution 7) of every located node: axial rounding and id packing as integer arithmetic.
HEX_CELLS_CTE = """
h AS (
  SELECT id, lat, lon,
    (sqrt(3.0::DOUBLE) / 3.0::DOUBLE * lon - lat / 3.0::DOUBLE) / 0.0127::DOUBLE AS q,
    (2.0::DOUBLE / 3.0::DOUBLE * lat) / 0.0127::DOUBLE AS r
  FROM nodes),
h2 AS (
  SELECT *, -q - r AS x, floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(-q - r + 0.5) AS rx FROM h),
h3 AS (
  SELECT *, (abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rx - x)) AS fix_q FROM h2),
cells AS (
  SELECT id, lat, lon, tags,
    CASE WHEN fix_q THEN -rr - rx ELSE rq END AS cq,
    CASE WHEN NOT fix_q AND abs(rr - r) > abs(rx - x) THEN -rq - rx ELSE rr END AS cr
  FROM h3 JOIN nodes USING (id, lat, lon)),
indexed AS (
  SELECT id, tags,
    7::BIGINT * 288230376151711744 + (CAST(cq AS BIGINT) + 268435456) * 536870912 + (CAST(cr AS BIGINT) + 268435456) AS cell,
    1.5::DOUBLE * 0.0127::DOUBLE * cr AS centre_lat,
    0.0127::DOUBLE * sqrt(3.0::DOUBLE) * (cq + cr / 2.0::DOUBLE) AS centre_lon
  FROM cells)"""

# Every located node with its resolution-7 cell and centre.
NODE_CELLS_SQL = _with(CURRENT_ENTITIES_CTE, HEX_CELLS_CTE) + """
SELECT id, cell, centre_lat, centre_lon FROM indexed"""

# Documented points per resolution-7 cell.
DOCUMENTED_POINTS_PER_CELL_SQL = _with(CURRENT_ENTITIES_CTE, HEX_CELLS_CTE) + f"""
SELECT cell, centre_lat, centre_lon, count(DISTINCT id) AS points FROM indexed
WHERE {DOCUMENTED_RULE}
GROUP BY cell, centre_lat, centre_lon"""

# Each current way's line: resolvable vertices in node order, and the count of refs that do not resolve.
WAY_LINES_CTE = """
way_ref_rows AS (
  SELECT id AS way_id, unnest(nds).ref AS node_id, generate_subscripts(nds, 1) - 1 AS pos
  FROM cur WHERE type = 'way'),
way_line_rows AS (
  SELECT r.way_id, r.pos, n.lat, n.lon FROM way_ref_rows r LEFT JOIN nodes n ON n.id = r.node_id),
lines AS (
  SELECT way_id,
    list({'lat': lat, 'lon': lon} ORDER BY pos) FILTER (WHERE lat IS NOT NULL) AS line,
    CAST(count(*) FILTER (WHERE lat IS NULL) AS INTEGER) AS n_missing
  FROM way_line_rows GROUP BY way_id HAVING count(lat) > 0)"""

WAY_LINES_SQL = _with(CURRENT_ENTITIES_CTE, WAY_LINES_CTE) + """
SELECT way_id, line, n_missing FROM lines"""

# Each level-8 region's way lines in member order.
REGION_LINES_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE, WAY_LINES_CTE) + """
SELECT m.region_id, list(l.line ORDER BY m.pos) AS lines, CAST(count(*) AS INTEGER) AS n_lines
FROM way_members m JOIN lines l ON l.way_id = m.way_id
GROUP BY m.region_id"""

# Each region's lines concatenated in member order, nothing reversed or removed.
CONCAT_RING_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE, WAY_LINES_CTE) + """
SELECT m.region_id, flatten(list(l.line ORDER BY m.pos)) AS ring, CAST(sum(len(l.line)) AS INTEGER) AS n_vertices
FROM way_members m JOIN lines l ON l.way_id = m.way_id
GROUP BY m.region_id"""

# Ring vertices ranked by angle around the vertex mean; equal keys keep ring order.
ANGULAR_ORDER_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE) + """
, centre AS (SELECT region_id, avg(lat) AS c_lat, avg(lon) AS c_lon FROM ring_verts GROUP BY region_id)
SELECT v.region_id,
  CAST(row_number() OVER (PARTITION BY v.region_id
    ORDER BY atan2(c.c_lon, c.c_lat) - atan2(v.lon - c.c_lon, v.lat - c.c_lat), v.idx) - 1 AS INTEGER) AS idx,
  v.lat, v.lon
FROM ring_verts v JOIN centre c USING (region_id)"""

# Every stored row's seven used columns, unchanged.
ENTITY_ROWS_SQL = """
SELECT id, type, tags, lat, lon, nds, members FROM osm_entities"""


def _slope(x: str, y: str) -> str:
    """Direction of the segment from x to y in degrees: atan of Δlon / Δlat, or ±90 when Δlat is 0."""
    return f"""(CASE WHEN {y}_lat - {x}_lat <> 0 THEN degrees(atan(({y}_lon - {x}_lon) / ({y}_lat - {x}_lat)))
  WHEN {y}_lon - {x}_lon > 0 THEN 90.0 WHEN {y}_lon - {x}_lon < 0 THEN -90.0 END)"""


# Concatenated rings with repeats merged (last and first included), then thinned at 5 degrees in one pass.
THINNED_RING_CTE = f"""
rep AS (
  SELECT region_id, idx, lat, lon,
    lag(lat) OVER (PARTITION BY region_id ORDER BY idx) AS p_lat,
    lag(lon) OVER (PARTITION BY region_id ORDER BY idx) AS p_lon
  FROM ring_verts),
merged AS (
  SELECT region_id, idx, lat, lon,
    row_number() OVER (PARTITION BY region_id ORDER BY idx) - 1 AS k,
    count(*) OVER (PARTITION BY region_id) AS n,
    first_value(lat) OVER (PARTITION BY region_id ORDER BY idx) AS f_lat,
    first_value(lon) OVER (PARTITION BY region_id ORDER BY idx) AS f_lon
  FROM rep WHERE p_lat IS NULL OR NOT (lat = p_lat AND lon = p_lon)),
col AS (
  SELECT region_id, k, lat, lon FROM merged WHERE NOT (n > 1 AND k = n - 1 AND lat = f_lat AND lon = f_lon)),
col_n AS (SELECT region_id, count(*) AS m FROM col GROUP BY region_id),
nb AS (
  SELECT c.region_id, c.k, c.lat AS v_lat, c.lon AS v_lon, u.lat AS u_lat, u.lon AS u_lon, w.lat AS w_lat, w.lon AS w_lon
  FROM col c JOIN col_n s USING (region_id)
  JOIN col u ON u.region_id = c.region_id AND u.k = (c.k + s.m - 1) % s.m
  JOIN col w ON w.region_id = c.region_id AND w.k = (c.k + 1) % s.m),
turns AS (
  SELECT region_id, k, v_lat, v_lon, abs({_slope("u", "v")} - {_slope("v", "w")}) AS d FROM nb),
flags AS (
  SELECT region_id, k, v_lat AS lat, v_lon AS lon, coalesce(least(d, 180.0 - d) >= 5.0, false) AS keep FROM turns),
kept AS (
  SELECT region_id, count(*) FILTER (WHERE keep) AS n_kept,
    list({{'lat': lat, 'lon': lon}} ORDER BY k = 0, k) FILTER (WHERE keep) AS thinned,
    list({{'lat': lat, 'lon': lon}} ORDER BY k) AS collapsed
  FROM flags GROUP BY region_id)"""

THINNED_RINGS_SQL = _with(CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE, THINNED_RING_CTE) + """
SELECT k.region_id, CASE WHEN n_kept >= 3 THEN thinned ELSE collapsed END AS ring,
  CAST(s.n AS INTEGER) AS n_in, CAST(CASE WHEN n_kept >= 3 THEN n_kept ELSE len(collapsed) END AS INTEGER) AS n_out
FROM kept k JOIN ring_sizes s USING (region_id)"""

# Documented points inside each concatenated ring and inside its thinned ring, with both ranks.
THINNING_DRIFT_SQL = _with(
    CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE, THINNED_RING_CTE, DOCUMENTED_POINTS_CTE, INSIDE_CTE
) + """
, thin_ring AS (SELECT region_id, CASE WHEN n_kept >= 3 THEN thinned ELSE collapsed END AS ring FROM kept),
thin_verts AS (
  SELECT region_id, unnest(ring) AS v, generate_subscripts(ring, 1) - 1 AS i, len(ring) AS m FROM thin_ring),
thin_edges AS (
  SELECT a.region_id, a.v.lat AS a_lat, a.v.lon AS a_lon, b.v.lat AS b_lat, b.v.lon AS b_lon
  FROM thin_verts a JOIN thin_verts b ON b.region_id = a.region_id AND b.i = (a.i + 1) % a.m),
inside_thin AS (
  SELECT p.point_id, e.region_id
  FROM pts p JOIN thin_edges e
    ON least(e.a_lon, e.b_lon) <= p.lon AND p.lon < greatest(e.a_lon, e.b_lon)
  WHERE (p.lon - e.a_lon) * (e.b_lat - e.a_lat) / (e.b_lon - e.a_lon) + e.a_lat < p.lat
  GROUP BY p.point_id, e.region_id
  HAVING count(*) % 2 = 1),
raw_counts AS (SELECT region_id, count(DISTINCT point_id) AS raw FROM inside GROUP BY region_id),
thin_counts AS (SELECT region_id, count(DISTINCT point_id) AS thinned FROM inside_thin GROUP BY region_id),
both_counts AS (
  SELECT coalesce(r.region_id, t.region_id) AS region_id, coalesce(r.raw, 0) AS raw, coalesce(t.thinned, 0) AS thinned
  FROM raw_counts r FULL OUTER JOIN thin_counts t ON t.region_id = r.region_id)
SELECT region_id, CAST(raw AS BIGINT) AS raw, CAST(thinned AS BIGINT) AS thinned,
  CASE WHEN raw > 0 THEN CAST(rank() OVER (PARTITION BY raw > 0 ORDER BY raw DESC, region_id) AS INTEGER) END AS rank_raw,
  CASE WHEN thinned > 0 THEN CAST(rank() OVER (PARTITION BY thinned > 0 ORDER BY thinned DESC, region_id) AS INTEGER) END
    AS rank_thinned
FROM both_counts WHERE raw > 0 OR thinned > 0"""

# Top 25 names by literal points inside the concatenated rings thinned at 5 degrees with repeats kept.
RAW_THINNED_NAME_TOP25_SQL = _with(
    CURRENT_ENTITIES_CTE, LEVEL8_REGIONS_CTE, CONCAT_RING_CTE, LITERAL_POINTS_CTE
) + f"""
, nb AS (
  SELECT c.region_id, c.idx AS k, c.lat AS v_lat, c.lon AS v_lon, u.lat AS u_lat, u.lon AS u_lon, w.lat AS w_lat, w.lon AS w_lon
  FROM ring_verts c JOIN ring_sizes s USING (region_id)
  JOIN ring_verts u ON u.region_id = c.region_id AND u.idx = (c.idx + s.n - 1) % s.n
  JOIN ring_verts w ON w.region_id = c.region_id AND w.idx = (c.idx + 1) % s.n),
turns AS (
  SELECT region_id, k, v_lat, v_lon, abs({_slope("u", "v")} - {_slope("v", "w")}) AS d FROM nb),
kept AS (
  SELECT region_id, row_number() OVER (PARTITION BY region_id ORDER BY k = 0, k) - 1 AS i, v_lat AS lat, v_lon AS lon
  FROM turns WHERE coalesce(least(d, 180.0 - d) >= 5.0, false)),
kept_n AS (SELECT region_id, count(*) AS m FROM kept GROUP BY region_id),
thin_edges AS (
  SELECT a.region_id, a.lat AS a_lat, a.lon AS a_lon, b.lat AS b_lat, b.lon AS b_lon
  FROM kept a JOIN kept_n s USING (region_id)
  JOIN kept b ON b.region_id = a.region_id AND b.i = (a.i + 1) % s.m),
inside_thin AS (
  SELECT p.point_id, e.region_id
  FROM pts p JOIN thin_edges e
    ON least(e.a_lon, e.b_lon) <= p.lon AND p.lon < greatest(e.a_lon, e.b_lon)
  WHERE (p.lon - e.a_lon) * (e.b_lat - e.a_lat) / (e.b_lon - e.a_lon) + e.a_lat < p.lat
  GROUP BY p.point_id, e.region_id
  HAVING count(*) % 2 = 1)
SELECT r.name, count(*) AS count
FROM inside_thin i JOIN regions r USING (region_id)
WHERE r.name IS NOT NULL
GROUP BY r.name
ORDER BY count DESC, r.name
LIMIT 25"""
