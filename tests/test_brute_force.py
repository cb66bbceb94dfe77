"""Jobs without reference SQL, checked against brute-force versions, round trips and distributions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators import events as E
from geotally.operators import labelling, sampling
from geotally.plans import regions as R
from geotally.session import shared_dir, table_path
from geotally.sources.topics import read_topic_table
from tests.conftest import data_root

POINT = T.StructType(
    [T.StructField("point_id", T.LongType()), T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)
LABELLED = T.StructType(POINT.fields + [T.StructField("label", T.StringType())])


def _dist(a_lat, a_lon, b_lat, b_lon):
    return math.sqrt((a_lat - b_lat) * (a_lat - b_lat) + (a_lon - b_lon) * (a_lon - b_lon))


def brute_nearest_label(unlabelled, labelled, radius):
    out = {}
    for pid, lat, lon in unlabelled:
        best = None
        for nid, nlat, nlon, label in labelled:
            d = _dist(lat, lon, nlat, nlon)
            if d <= radius and (best is None or (d, nid) < (best[0], best[1])):
                best = (d, nid, label)
        if best is not None:
            out[pid] = (best[2], best[1], round(best[0], 9))
    return out


def brute_nearest_centroid(unlabelled, labelled):
    groups: dict[str, list] = {}
    for _, lat, lon, label in labelled:
        groups.setdefault(label, []).append((lat, lon))
    cents = {k: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for k, v in groups.items()}
    out = {}
    for pid, lat, lon in unlabelled:
        best = min(((_dist(lat, lon, c[0], c[1]), k) for k, c in cents.items()), default=None)
        if best is not None:
            out[pid] = (best[1], round(best[0], 9))
    return out


def _as_label_dict(df):
    return {r["point_id"]: (r["label"], r["neighbour_id"], round(r["distance"], 9)) for r in df.collect()}


def test_nearest_label_made_up_rows(spark):
    shared_dir(spark)
    # Made-up points: a dense cluster with repeated positions, equal-distance ties,
    # a point just inside and one just outside the radius, and an isolated point.
    labelled = [
        (10, 52.0, 4.0, "A"),
        (11, 52.0, 4.0, "B"),
        (12, 52.0, 4.0, "C"),
        (20, 52.001, 4.0, "D"),
        (21, 51.999, 4.0, "E"),
        (30, 52.2, 4.2, "F"),
        (40, -0.03, -0.04, "G"),
    ]
    labelled += [(100 + i, 52.0 + i * 1e-5, 4.0 + (i % 7) * 1e-5, f"L{i % 3}") for i in range(60)]
    unlabelled = [
        (1, 52.0, 4.0),
        (2, 52.0, 4.0),
        (3, 52.0005, 4.0),
        (4, 52.25, 4.2),
        (5, 52.2, 4.2501),
        (6, 10.0, 10.0),
        (7, 0.0, 0.0),
        (8, 52.00003, 4.00002),
    ]
    got = labelling.nearest_label(
        spark.createDataFrame(unlabelled, POINT), spark.createDataFrame(labelled, LABELLED), radius=0.05
    )
    assert _as_label_dict(got) == brute_nearest_label(unlabelled, labelled, 0.05)
    assert got.count() == got.select("point_id").distinct().count()


def test_nearest_label_random_rows_all_levels(spark):
    shared_dir(spark)
    rng = np.random.default_rng(7)
    labelled = [(int(i), float(rng.normal(52, 0.05)), float(rng.normal(4, 0.05)), f"c{i % 5}") for i in range(300)]
    labelled += [(1000 + i, 52.0, 4.0, "dup") for i in range(40)]
    unlabelled = [(int(5000 + i), float(rng.normal(52, 0.1)), float(rng.normal(4, 0.1))) for i in range(200)]
    for radius in (0.01, 0.05, 0.2):
        got = labelling.nearest_label(
            spark.createDataFrame(unlabelled, POINT), spark.createDataFrame(labelled, LABELLED), radius=radius
        )
        assert _as_label_dict(got) == brute_nearest_label(unlabelled, labelled, radius), radius


def _split_rows(spark, tables):
    labelled, unlabelled = R._label_split(R._entities(spark, tables))
    lab = [(r["point_id"], r["lat"], r["lon"], r["label"]) for r in labelled.collect()]
    unl = [(r["point_id"], r["lat"], r["lon"]) for r in unlabelled.collect()]
    return lab, unl


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_nearest_label_on_tables(spark, which):
    tables = os.path.join(data_root(), which)
    lab, unl = _split_rows(spark, tables)
    got = R.nearest_label(spark, tables)
    assert _as_label_dict(got) == brute_nearest_label(unl, lab, 0.05)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_nearest_centroid_on_tables(spark, which):
    tables = os.path.join(data_root(), which)
    lab, unl = _split_rows(spark, tables)
    got = {r["point_id"]: (r["label"], round(r["distance"], 9)) for r in R.nearest_centroid(spark, tables).collect()}
    assert got == brute_nearest_centroid(unl, lab)


def test_weighted_sample_matches_interval_lookup(spark):
    rows = [("f1", p, f"city{p}", w) for p, w in enumerate([5, 0, 1, 300, 7, 7, 1, 50_000, 2, 9])]
    rows += [("f2", p, f"town{p}", (p * 37) % 101) for p in range(500)]
    schema = "file string, pos long, name string, weight long"
    df = spark.createDataFrame(rows, schema)
    n, seed = 20_000, 11
    got = sampling.weighted_sample(spark, df, n, seed, buckets=64)
    picked = {r["draw"]: (r["file"], r["pos"]) for r in got.collect()}
    # Brute force: cumulative weights in (file, pos) order and a binary search per draw.
    kept = sorted((f, p, w) for f, p, _, w in rows if w > 0)
    ends = np.cumsum([w for _, _, w in kept])
    total = int(ends[-1])
    draws = spark.range(n).select(F.col("id").alias("draw"), F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(total)).alias("u"))
    expected = {}
    for r in draws.collect():
        i = int(np.searchsorted(ends, r["u"], side="right"))
        expected[r["draw"]] = (kept[i][0], kept[i][1])
    assert picked == expected
    again = {r["draw"]: (r["file"], r["pos"]) for r in sampling.weighted_sample(spark, df, n, seed, buckets=7).collect()}
    assert again == picked
    heavy = sum(1 for v in picked.values() if v == ("f1", 7))
    share = 50_000 / total
    assert abs(heavy / n - share) < 4 * math.sqrt(share * (1 - share) / n)
    assert ("f1", 1) not in set(picked.values())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_encoded_events_decode_to_the_same_events(spark, which):
    tables = os.path.join(data_root(), which)
    records = read_topic_table(spark, table_path(tables, "checkin_stream"))
    decoded = E.decode_events(records)
    enc = E.encode_events(decoded).join(records.select("partition", "offset", "ts"), ["partition", "offset"])
    again = E.decode_events(enc)
    cols = ["partition", "offset", "event_ms", "city_id", "city_name", "style"]
    assert sorted(again.select(*cols).collect()) == sorted(decoded.select(*cols).collect())
    assert again.count() == decoded.count()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_brewery_density_agrees_with_polygons_and_containment(spark, which):
    tables = os.path.join(data_root(), which)
    polys = R.assemble_polygons(spark, tables).collect()
    areas: dict[int, float] = {}
    for p in polys:
        shell = p["rings"][0]
        lat = sum(v["lat"] for v in shell) / len(shell)
        km2 = p["area"] * R.KM_PER_DEGREE * R.KM_PER_DEGREE * math.cos(math.radians(lat))
        areas[p["region_id"]] = areas.get(p["region_id"], 0.0) + km2
    counts: dict[int, set] = {}
    for m in R.points_in_polygons(spark, tables).collect():
        counts.setdefault(m["region_id"], set()).add(m["point_id"])
    rows = R.brewery_density(spark, tables).collect()
    assert {r["region_id"] for r in rows} == set(areas)
    for r in rows:
        assert r["area_km2"] == pytest.approx(areas[r["region_id"]], rel=1e-9)
        assert r["count"] == len(counts.get(r["region_id"], ()))
        if r["area_km2"] > 0:
            assert r["per_km2"] == pytest.approx(r["count"] / r["area_km2"], rel=1e-12)
    dens = [r["per_km2"] for r in rows if r["per_km2"] is not None]
    assert dens == sorted(dens, reverse=True)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_style_mix_per_city_brute_force(spark, which):
    from collections import Counter

    from geotally.plans import checkins as K

    tables = os.path.join(data_root(), which)
    acc = K.accepted(spark, tables).select("city_id", "style").collect()
    per = Counter((r["city_id"], r["style"]) for r in acc)
    totals = Counter(r["city_id"] for r in acc)
    got = {(r["city_id"], r["style"]): (r["checkins"], r["share"]) for r in K.style_mix_per_city(spark, tables).collect()}
    assert set(got) == set(per)
    for k, n in per.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(n / totals[k[0]], rel=1e-12)


def brute_quiet_stretches(rows):
    by_city: dict[int, list] = {}
    for r in rows:
        by_city.setdefault(r["city_id"], []).append((r["time_ms"], r["delta"], r["count"]))
    out = {}
    for city, ups in by_city.items():
        ups.sort(key=lambda u: (u[0], u[1], u[1] * u[2]))  # equal removals in order of falling count
        gaps = [(ups[i + 1][0] - t, t) for i, (t, _, c) in enumerate(ups[:-1]) if c == 0 and ups[i + 1][0] > t]
        if gaps:
            g, start = min(gaps, key=lambda x: (-x[0], x[1]))
            out[city] = (g, start, len(gaps))
    return out


@pytest.mark.parametrize("bucket_ms", [1, 7_000, 60_000, 10**15])
def test_quiet_stretches_any_range_width(spark, bucket_ms):
    from geotally.operators import changelog

    times = [i * 7_919 % 5_000_000 for i in range(800)] + [100, 100, 100, 20_100]
    df = spark.createDataFrame([(i % 4, t) for i, t in enumerate(times)], "city_id long, event_ms long")
    cl = changelog.count_changelog(df, 20_000)
    got = {r["city_id"]: (r["longest_gap_ms"], r["start_ms"], r["stretches"]) for r in changelog.quiet_stretches(cl, bucket_ms).collect()}
    assert got == brute_quiet_stretches(cl.collect())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_checkin_session_gaps_on_tables(spark, which):
    from geotally.plans import checkins as K

    tables = os.path.join(data_root(), which)
    got = {r["city_id"]: (r["longest_gap_ms"], r["start_ms"], r["stretches"]) for r in K.checkin_session_gaps(spark, tables).collect()}
    assert got == brute_quiet_stretches(K.count_changelog(spark, tables).collect())


def test_nearest_centroid_far_away(spark):
    # Made-up points: one far from the only centroid, one without a position.
    shared_dir(spark)
    points = spark.createDataFrame([(1, 0.0, 179.0), (2, None, 4.0)], "point_id long, lat double, lon double")
    centroids = spark.createDataFrame([("A", 0.0, 0.0)], "label string, lat double, lon double")
    got = labelling.nearest_centroid(points, centroids, base=0.001).collect()
    assert [tuple(r) for r in got] == [(1, "A", 179.0)]
    assert labelling.nearest_centroid(points.limit(0), centroids).count() == 0
