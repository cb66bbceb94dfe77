"""Merged extracts, gazetteer documents and gaps between count updates, on small rows made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from geotally.operators.changelog import count_changelog, update_gaps
from geotally.operators.events import style_near_misses
from geotally.plans.extracts import merge_extracts
from geotally.schemas import ENTITY
from geotally.sources.entities import scan_entities
from geotally.sources.results import latest_version


def extract(spark, path, rows):
    """Save (id, type, version, note) as an extract in ORC files."""
    full = [(i, kind, {"note": note}, None, None, [], [], version, None) for i, kind, version, note in rows]
    spark.createDataFrame(full, ENTITY).repartition(3).write.orc(path)
    return path


def notes(df):
    return {(r.type, r.id): (r.version, r.tags["note"]) for r in df.collect()}


def test_merged_extracts_keep_the_highest_version_of_the_first_extract(spark, tmp_path):
    a = extract(spark, f"{tmp_path}/a", [(1, "node", 1, "a"), (1, "node", 2, "a"), (1, "way", None, "a"), (2, "node", 3, "a"), (3, "node", None, "a"), (1, "node", 2, "a")])
    b = extract(spark, f"{tmp_path}/b", [(1, "node", 2, "b"), (2, "node", 4, "b"), (3, "node", -5, "b"), (4, "node", None, "b")])
    expected = {("node", 1): (2, "a"), ("way", 1): (None, "a"), ("node", 2): (4, "b"), ("node", 3): (-5, "b"), ("node", 4): (None, "b")}
    merged = merge_extracts(spark, [a, b], f"{tmp_path}/out")
    assert notes(merged) == expected and merged.count() == len(expected)
    assert notes(merge_extracts(spark, [a, b, a, b], f"{tmp_path}/out")) == expected


def test_a_failed_merge_leaves_the_earlier_table(spark, tmp_path):
    out, table = f"{tmp_path}/out", "osm_entities.parquet"
    merge_extracts(spark, [extract(spark, f"{tmp_path}/a", [(1, "node", 1, "a")])], out)
    first = latest_version(spark, out, table)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        merge_extracts(spark, [f"{tmp_path}/absent"], out)
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.orc").write_bytes(b"made up: no ORC file")
    with pytest.raises(Exception):
        merge_extracts(spark, [f"{tmp_path}/broken"], out)
    assert latest_version(spark, out, table) == first
    merge_extracts(spark, [extract(spark, f"{tmp_path}/b", [(7, "node", 1, "b")])], out)
    assert notes(scan_entities(spark, f"{latest_version(spark, out, table)}/{table}")) == {("node", 7): (1, "b")}


def city(city_id, name="Aa", population=5, point=(1.5, 2)):
    return {"type": "Feature", "geometry": {"type": "Point", "coordinates": point}, "properties": {"geoname_id": city_id, "name": name, "population": population}}


def test_gaps_between_updates_of_a_city_that_spans_many_tasks(spark):
    rng, rows, counts = random.Random(5), [], {}
    for k in range(4000):
        c = rng.choice([1, 1, 1, 2, 3, 4])
        counts[c] = max(0, counts.get(c, 0) + rng.choice([1, 1, 1, -1, -1, 1, 1, 0 if rng.random() < 0.1 else 1, 3 if rng.random() < 0.1 else 1]))
        rows.append((k % 3, k, datetime(2026, 1, 1, 0, 0, k // 100), c, counts[c]))
    expected, last = set(), {}
    for partition, offset, _, c, n in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if abs(n - last.get(c, 0)) != 1:
            expected.add((partition, offset, c, last.get(c, 0), n))
        last[c] = n
    rng.shuffle(rows)
    updates = spark.createDataFrame(rows, "partition int, offset long, ts timestamp, city_id long, count long").repartition(5)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # otherwise so few rows end up in one task
    try:
        found = [tuple(r) for r in update_gaps(updates).collect()]
    finally:
        spark.conf.unset(setting)
    assert set(found) == expected and len(found) == len(expected) > 100
    assert update_gaps(updates.where("false")).count() == 0


def test_styles_spelt_differently(spark):
    lines = ["Pale Ale", "﻿Stout", "Kölsch", "pale ale ", "", " "]
    styles = ["PALE ALE", "PALE ALE", "pale ale ", "stout\r\n", "Kölsch", "Pale  Ale", "\t", "Porter"]
    value = F.to_json(F.struct(F.col("n").alias("timestamp"), F.lit(1).alias("city_id"), F.lit("A").alias("city_name"), "style"))
    records = spark.createDataFrame(list(enumerate(styles)), "n long, style string").select(F.lit(None).cast("string").alias("key"), value.alias("value"))
    allowed = spark.createDataFrame([(line,) for line in lines], "value string")
    found = {tuple(r) for r in style_near_misses(records.union(records), allowed).collect()}
    assert found == {("PALE ALE", "Pale Ale", 2), ("stout\r\n", "﻿Stout", 1), ("Kölsch", "Kölsch", 1)}


def test_a_checkin_at_the_end_of_time_never_expires(spark):
    end = 2**63 - 1
    checkins = spark.createDataFrame([(1, 5), (1, end), (2, end - 20_000)], "city_id long, event_ms long")
    found = {tuple(r) for r in count_changelog(checkins).collect()}
    assert found == {(1, 5, 1, 1), (1, 20_005, -1, 0), (1, end, 1, 1), (2, end - 20_000, 1, 1), (2, end, -1, 0)}
