"""Reference SQL (DuckDB dialect) for the check-in, update and gazetteer jobs.

Tables are registered under their own names.  JSON validity is restated with
DuckDB's JSON functions: a JSON integer within the long range is a value of
JSON type ``BIGINT`` or ``UBIGINT`` whose text casts to BIGINT.
"""

from __future__ import annotations


def _long_ok(doc: str, path: str) -> str:
    return (
        f"(json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST({doc} ->> '{path}' AS BIGINT) IS NOT NULL)"
    )


def _str_ok(doc: str, path: str) -> str:
    return f"(json_type({doc}, '{path}') = 'VARCHAR')"


def _present(doc: str, path: str) -> str:
    return f"(coalesce(json_type({doc}, '{path}'), 'NULL') <> 'NULL')"


_OBJ = "(doc IS NOT NULL AND json_type(doc) = 'OBJECT')"
_DOC = "CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS doc"

CHECKIN_CLASSIFIED_CTE = f"""
classified AS (
  SELECT *,
    CASE WHEN NOT {_OBJ} THEN 'malformed'
      WHEN NOT ({_present('doc', '$.timestamp')} AND {_present('doc', '$.city_id')}
                AND {_present('doc', '$.city_name')} AND {_present('doc', '$.style')}) THEN 'missing'
      WHEN NOT ({_long_ok('doc', '$.timestamp')} AND {_long_ok('doc', '$.city_id')}
                AND {_str_ok('doc', '$.city_name')} AND {_str_ok('doc', '$.style')}) THEN 'type'
    END AS reason
  FROM (SELECT *, {_DOC} FROM checkin_stream)),
events AS (
  SELECT partition, "offset", ts, key, value,
    CAST(doc ->> '$.timestamp' AS BIGINT) AS event_ms,
    CAST(doc ->> '$.city_id' AS BIGINT) AS city_id,
    doc ->> '$.city_name' AS city_name,
    doc ->> '$.style' AS style
  FROM classified WHERE reason IS NULL),
allowed AS (SELECT DISTINCT line AS value FROM style_allowlist WHERE line IS NOT NULL),
passing AS (SELECT * FROM events WHERE style IN (SELECT value FROM allowed)),
accepted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY ts, partition, "offset") AS rn FROM passing)
  WHERE rn = 1)"""

UPDATE_CLASSIFIED_CTE = f"""
uclass AS (
  SELECT *,
    CASE WHEN NOT {_OBJ} THEN 'malformed'
      WHEN NOT ({_present('doc', '$.city_id')} AND {_present('doc', '$.count')}) THEN 'missing'
      WHEN NOT ({_long_ok('doc', '$.city_id')} AND {_long_ok('doc', '$.count')}) THEN 'type'
      WHEN CAST(doc ->> '$.city_id' AS BIGINT) < 0 OR CAST(doc ->> '$.count' AS BIGINT) < 0 THEN 'negative'
    END AS reason
  FROM (SELECT *, {_DOC} FROM count_updates)),
updates AS (
  SELECT partition, "offset", ts, CAST(doc ->> '$.city_id' AS BIGINT) AS city_id,
    CAST(doc ->> '$.count' AS BIGINT) AS count
  FROM uclass WHERE reason IS NULL),
latest AS (
  SELECT city_id, count, partition, "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn FROM updates)
  WHERE rn = 1 AND count > 0)"""

_FEATURE_OBJ = "(feature IS NOT NULL AND json_valid(feature) AND json_type(feature) = 'OBJECT')"

FEATURE_CTE = f"""
fparsed AS (
  SELECT file, pos, feature,
    CASE WHEN {_FEATURE_OBJ} THEN feature END AS doc
  FROM city_features),
keyed AS (
  SELECT file, pos, feature, doc, TRY_CAST(doc ->> '$.properties.geoname_id' AS BIGINT) AS city_id
  FROM fparsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.properties.geoname_id') = 'VARCHAR'
    AND regexp_full_match(doc ->> '$.properties.geoname_id', '[0-9]+')
    AND TRY_CAST(doc ->> '$.properties.geoname_id' AS BIGINT) IS NOT NULL),
winners AS (
  SELECT city_id, feature, doc FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY file DESC, pos DESC) AS rn FROM keyed)
  WHERE rn = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


# Check-in records that decode, typed.
VALID_CHECKINS_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
SELECT partition, "offset", ts, key, event_ms, make_timestamp(event_ms * 1000) AS event_time, city_id, city_name, style
FROM events"""

# Check-in records that do not decode, with the reason.
QUARANTINED_CHECKINS_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
SELECT partition, "offset", ts, key, value, reason FROM classified WHERE reason IS NOT NULL"""

# Valid check-ins whose style is allowed exactly.
ALLOWED_CHECKINS_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
SELECT partition, "offset", city_id, style FROM passing"""

# Distinct allow-list lines.
ALLOWLIST_VALUES_SQL = """
SELECT DISTINCT line AS value FROM style_allowlist WHERE line IS NOT NULL"""

# Trailing 20-second changelog of accepted check-ins.
TRAILING_CHANGELOG_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
, d AS (
  SELECT city_id, event_ms AS time_ms, 1 AS delta FROM accepted
  UNION ALL SELECT city_id, event_ms + 20000, -1 FROM accepted)
SELECT city_id, time_ms, CAST(delta AS INTEGER) AS delta,
  CAST(sum(delta) OVER (PARTITION BY city_id ORDER BY time_ms, delta ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM d"""

# Accepted check-ins per city in the 20 seconds up to 2026-06-12 12:00 UTC.
WINDOW_COUNTS_AT_NOON_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
SELECT city_id, count(*) AS count FROM accepted
WHERE event_ms > 1781265600000 - 20000 AND event_ms <= 1781265600000
GROUP BY city_id"""

# Per-city totals of accepted check-ins.
CHECKINS_PER_CITY_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
SELECT city_id, count(*) AS checkins, min(event_ms) AS first_ms, max(event_ms) AS last_ms,
  count(DISTINCT style) AS styles
FROM accepted GROUP BY city_id"""

# Highest trailing count per city and when it was first reached.
PEAK_TRAILING_SQL = "WITH cl AS (" + TRAILING_CHANGELOG_SQL + """)
SELECT city_id, max(count) AS peak, arg_min(time_ms, struct_pack(nc := -count, t := time_ms)) AS first_time_ms,
  count(*) FILTER (WHERE delta = 1) AS checkins
FROM cl GROUP BY city_id"""

# Accepted check-ins more than ten minutes behind the greatest earlier event time.
LATE_CHECKINS_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
, scan AS (
  SELECT *, max(event_ms) OVER (ORDER BY ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM accepted)
SELECT partition, "offset", city_id, event_ms, prior - event_ms AS lag_ms FROM scan
WHERE event_ms < prior - 600000"""

# Count updates that decode.
VALID_UPDATES_SQL = _with(UPDATE_CLASSIFIED_CTE) + """
SELECT partition, "offset", ts, city_id, count FROM updates"""

# Count-update records that are skipped, with the reason.
REJECTED_UPDATES_SQL = _with(UPDATE_CLASSIFIED_CTE) + """
SELECT partition, "offset", ts, key, value, reason FROM uclass WHERE reason IS NOT NULL"""

# Latest positive count per city.
LATEST_COUNTS_SQL = _with(UPDATE_CLASSIFIED_CTE) + """
SELECT city_id, count, partition, "offset" FROM latest"""

# Logarithmic display scale of the latest counts.
LOG_SCALE_SQL = _with(UPDATE_CLASSIFIED_CTE) + """
, m AS (SELECT max(count) AS mx FROM latest)
SELECT city_id, count,
  CASE WHEN mx = 1 THEN 0.0 ELSE ln(count) / ln(mx) END AS scale,
  7.0 + 6.0 * CASE WHEN mx = 1 THEN 0.0 ELSE ln(count) / ln(mx) END AS radius
FROM latest, m"""

# Valid updates with the winning feature of their city.
ENRICHED_UPDATES_SQL = _with(UPDATE_CLASSIFIED_CTE, FEATURE_CTE) + """
SELECT u.partition, u."offset", u.city_id, u.count, w.feature FROM updates u JOIN winners w USING (city_id)"""

_POINT = """(json_type(doc, '$.geometry.type') = 'VARCHAR' AND doc ->> '$.geometry.type' = 'Point'
    AND json_type(doc, '$.geometry.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(doc, '$.geometry.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"""

COORDS_CTE = f"""
coords AS (
  SELECT file, pos, feature, doc,
    CASE WHEN {_POINT} THEN CAST(doc ->> '$.geometry.coordinates[0]' AS DOUBLE) END AS lon,
    CASE WHEN {_POINT} THEN CAST(doc ->> '$.geometry.coordinates[1]' AS DOUBLE) END AS lat
  FROM fparsed WHERE doc IS NOT NULL)"""

CITY_DIMENSION_CTE = """
cities AS (
  SELECT c.file, c.pos, k.city_id, k.doc ->> '$.properties.name' AS name,
    CAST(k.doc ->> '$.properties.population' AS BIGINT) AS population, c.lon, c.lat
  FROM keyed k JOIN coords c ON c.file = k.file AND c.pos = k.pos
  WHERE json_type(k.doc, '$.properties.name') = 'VARCHAR'
    AND json_type(k.doc, '$.properties.population') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(k.doc ->> '$.properties.population' AS BIGINT) >= 0)"""

# Gazetteer rows that are GeoJSON features, with point coordinates.
FEATURE_ROWS_SQL = _with(FEATURE_CTE, COORDS_CTE) + """
SELECT file, pos, feature, lon, lat FROM coords
WHERE json_type(doc, '$.type') = 'VARCHAR' AND doc ->> '$.type' = 'Feature'"""

# Typed city table.
CITY_DIMENSION_SQL = _with(FEATURE_CTE, COORDS_CTE, CITY_DIMENSION_CTE) + """
SELECT file, pos, city_id, name, population, lon, lat FROM cities"""

# Cities weighted by population times the floor of its square root, above 100,000.
CITY_WEIGHTS_SQL = _with(FEATURE_CTE, COORDS_CTE, CITY_DIMENSION_CTE) + """
, r AS (SELECT *, CAST(floor(sqrt(CAST(population AS DOUBLE))) AS HUGEINT) AS r0 FROM cities),
r1 AS (SELECT *, CASE WHEN r0 * r0 > population THEN r0 - 1 ELSE r0 END AS r1 FROM r),
r2 AS (SELECT *, CASE WHEN (r1 + 1) * (r1 + 1) <= population THEN r1 + 1 ELSE r1 END AS root FROM r1)
SELECT file, pos, city_id, name, population, CAST(population * root AS BIGINT) AS weight
FROM r2 WHERE population * root > 100000"""

# Gazetteer ids found on two or more rows.
DUPLICATE_FEATURES_SQL = _with(FEATURE_CTE) + """
, named AS (
  SELECT *, CASE WHEN coalesce(json_type(doc, '$.properties.name'), 'NULL') = 'NULL' THEN NULL
    ELSE CAST(json_extract(doc, '$.properties.name') AS VARCHAR) END AS nm FROM keyed)
SELECT city_id, CAST(count(*) AS INTEGER) AS n_features,
  arg_max(file, struct_pack(f := file, p := pos)) AS winner_file,
  arg_max(pos, struct_pack(f := file, p := pos)) AS winner_pos,
  count(DISTINCT coalesce(nm, chr(0) || 'absent')) = 1 AS same_name
FROM named GROUP BY city_id HAVING count(*) >= 2"""

# Active cities with feature, scale, radius and label.
LIVE_SNAPSHOT_SQL = _with(UPDATE_CLASSIFIED_CTE, FEATURE_CTE) + """
, act AS (SELECT l.city_id, l.count, w.feature, w.doc FROM latest l JOIN winners w USING (city_id)),
m AS (SELECT max(count) AS mx FROM act)
SELECT city_id, count,
  CASE WHEN json_type(doc, '$.properties.name') = 'VARCHAR' THEN doc ->> '$.properties.name' END AS name,
  CASE WHEN json_type(doc, '$.properties.name') = 'VARCHAR' THEN (doc ->> '$.properties.name') || ': ' || CAST(count AS VARCHAR) END AS label,
  CASE WHEN mx = 1 THEN 0.0 ELSE ln(count) / ln(mx) END AS scale,
  7.0 + 6.0 * CASE WHEN mx = 1 THEN 0.0 ELSE ln(count) / ln(mx) END AS radius,
  feature
FROM act, m"""

# The 25 cities with the most accepted check-ins, named from the gazetteer.
TOP_CHECKIN_CITIES_SQL = _with(CHECKIN_CLASSIFIED_CTE, FEATURE_CTE, COORDS_CTE, CITY_DIMENSION_CTE) + """
, names AS (SELECT city_id, arg_max(name, struct_pack(f := file, p := pos)) AS name FROM cities GROUP BY city_id),
counts AS (SELECT city_id, count(*) AS checkins FROM accepted GROUP BY city_id)
SELECT c.city_id, n.name, c.checkins FROM counts c LEFT JOIN names n USING (city_id)
ORDER BY checkins DESC, city_id LIMIT 25"""

# Valid check-ins re-encoded: decimal city id as key, compact JSON of the four fields in order as value.
ENCODED_CHECKINS_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
SELECT partition, "offset", CAST(city_id AS VARCHAR) AS key,
  CAST(to_json({'timestamp': event_ms, 'city_id': city_id, 'city_name': city_name, 'style': style}) AS VARCHAR) AS value
FROM events"""

# Count updates that differ from their city's update before by anything but 1.
UPDATE_GAPS_SQL = _with(UPDATE_CLASSIFIED_CTE) + """
SELECT partition, "offset", city_id, previous, count FROM (
  SELECT *, coalesce(lag(count) OVER (PARTITION BY city_id ORDER BY ts, partition, "offset"), 0) AS previous FROM updates)
WHERE abs(count - previous) <> 1"""

# Rejected styles that equal an allow-list line but for case, outer blanks, byte-order marks and Unicode form.
STYLE_NEAR_MISSES_SQL = _with(CHECKIN_CLASSIFIED_CTE) + """
, rejected AS (
  SELECT style, count(*) AS checkins FROM (SELECT DISTINCT key, value, style FROM events)
  WHERE style NOT IN (SELECT value FROM allowed) GROUP BY style),
plain_lines AS (
  SELECT nfc_normalize(lower(trim(replace(value, chr(65279), ''), chr(32) || chr(9) || chr(13) || chr(10)))) AS plain, min(value) AS line
  FROM allowed GROUP BY 1)
SELECT style, line, checkins FROM rejected JOIN plain_lines
  ON plain = nfc_normalize(lower(trim(replace(style, chr(65279), ''), chr(32) || chr(9) || chr(13) || chr(10))))
WHERE plain <> ''"""
