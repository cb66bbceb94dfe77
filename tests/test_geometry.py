"""Geometry operators on small rows built here: ray casting, thinning, assembly, cell cover."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.functions import hexgrid
from geotally.operators import assembly, cells, containment, rings
from geotally.schemas import LINE

RING_ROW = T.StructType([T.StructField("region_id", T.LongType()), T.StructField("ring", LINE)])


def ring_df(spark, items):
    return spark.createDataFrame([(rid, [{"lat": a, "lon": b} for a, b in ring]) for rid, ring in items], RING_ROW)


def rings_of(spark, items):
    return ring_df(spark, items).select("region_id", F.array("ring").alias("rings"))


def points_df(spark, pts):
    return spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "point_id long, lat double, lon double")


def brute_inside(p, ring):
    n = len(ring)
    c = 0
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        if min(a[1], b[1]) <= p[1] < max(a[1], b[1]):
            if (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) + a[0] < p[0]:
                c += 1
    return c % 2 == 1


def test_box_boundary_rule(spark):
    box = [(1.0, 1.0), (1.0, 5.0), (5.0, 5.0), (5.0, 1.0)]
    pts = [(3, 3), (5, 3), (3, 1), (1, 3), (3, 5), (6, 3)]
    got = containment.points_in_rings(points_df(spark, pts), rings_of(spark, [(7, box)]))
    inside = sorted(r["point_id"] for r in got.collect())
    assert inside == [0, 1, 2]


def test_empty_ring_contains_nothing(spark):
    got = containment.points_in_rings(points_df(spark, [(3, 3)]), rings_of(spark, [(7, [])]))
    assert got.count() == 0


def test_banded_join_equals_brute_force(spark):
    rnd = random.Random(7)
    items = []
    for rid in range(6):
        cx, cy = rnd.uniform(0, 3), rnd.uniform(0, 3)
        k = rnd.randint(3, 40)
        ring = []
        for j in range(k):
            ang = 2 * math.pi * j / k
            rad = rnd.uniform(0.2, 1.5)
            ring.append((round(cx + rad * math.cos(ang), 4), round(cy + rad * math.sin(ang), 4)))
        items.append((rid, ring))
    # A self-crossing ring and one with a repeated vertex, made up for the test.
    items.append((90, [(0.0, 0.0), (2.0, 2.0), (2.0, 0.0), (0.0, 2.0)]))
    items.append((91, [(0.5, 0.5), (0.5, 0.5), (2.5, 0.5), (1.5, 2.5)]))
    pts = [(round(rnd.uniform(-1, 5), 3), round(rnd.uniform(-1, 5), 3)) for _ in range(400)]
    pts += [v for _, r in items for v in r[:3]]
    got = containment.points_in_rings(points_df(spark, pts), rings_of(spark, items))
    expect = sorted((i, rid) for i, p in enumerate(pts) for rid, ring in items if brute_inside(p, ring))
    assert sorted((r["point_id"], r["region_id"]) for r in got.collect()) == expect


def _ring_rows(df):
    return {r["region_id"]: [(v["lat"], v["lon"]) for v in r["ring"]] for r in df.collect()}


def test_thin_literal_drops_collinear_and_starts_after_first(spark):
    ring = [(0.0, 0.0), (0.0, 5.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0)]
    out = _ring_rows(rings.simplify_rings(ring_df(spark, [(1, ring)]), 5.0, collapse=False))
    assert out[1] == [(0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)]


def test_thin_square_of_two_node_ways(spark):
    a, b, c, d = (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0)
    ring = [a, b, b, c, c, d, d, a]
    literal = _ring_rows(rings.simplify_rings(ring_df(spark, [(1, ring)]), 5.0, collapse=False))
    default = rings.simplify_rings(ring_df(spark, [(1, ring)]), 5.0, collapse=True).collect()[0]
    assert literal[1] == []
    assert sorted((v["lat"], v["lon"]) for v in default["ring"]) == sorted([a, b, c, d])
    assert default["n_in"] == 8 and default["n_out"] == 4


def test_thin_regular_polygon_threshold(spark):
    n = 100
    ring = [(math.cos(2 * math.pi * i / n), math.sin(2 * math.pi * i / n)) for i in range(n)]
    at5 = rings.simplify_rings(ring_df(spark, [(1, ring)]), 5.0, collapse=False).collect()[0]
    at35 = rings.simplify_rings(ring_df(spark, [(1, ring)]), 3.5, collapse=False).collect()[0]
    assert at5["n_out"] == 0
    assert at35["n_out"] == n


def test_edges_are_cyclic(spark):
    e = rings.ring_edges(ring_df(spark, [(1, [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]), (2, [(5.0, 5.0)])])).collect()
    by = {(r["region_id"], r["idx"]): ((r["a_lat"], r["a_lon"]), (r["b_lat"], r["b_lon"])) for r in e}
    assert by[(1, 2)] == ((1.0, 1.0), (0.0, 0.0))
    assert by[(2, 0)] == ((5.0, 5.0), (5.0, 5.0))


LINE_ROW = "region_id long, pos int, verts array<struct<node_id:long, lat:double, lon:double>>"


def _line(ids, coords):
    return [{"node_id": i, "lat": a, "lon": b} for i, (a, b) in zip(ids, coords)]


def test_assembly_cases(spark):
    # Region 1: a square split into three lines, shuffled and one reversed.
    sq = {1: (0.0, 0.0), 2: (0.0, 2.0), 3: (2.0, 2.0), 4: (2.0, 0.0)}
    r1 = [(1, 0, _line([3, 4, 1], [sq[3], sq[4], sq[1]])), (1, 1, _line([2, 1], [sq[2], sq[1]])), (1, 2, _line([2, 3], [sq[2], sq[3]]))]
    # Region 2: two islands, each one closed way.
    isl_a = [(10, (5.0, 5.0)), (11, (5.0, 6.0)), (12, (6.0, 6.0)), (10, (5.0, 5.0))]
    isl_b = [(20, (8.0, 8.0)), (21, (9.0, 8.0)), (22, (9.0, 9.0)), (20, (8.0, 8.0))]
    r2 = [(2, 0, _line([i for i, _ in isl_a], [c for _, c in isl_a])), (2, 1, _line([i for i, _ in isl_b], [c for _, c in isl_b]))]
    # Region 3: a shell with a hole.
    shell = [(30, (0.0, 0.0)), (31, (0.0, 10.0)), (32, (10.0, 10.0)), (33, (10.0, 0.0)), (30, (0.0, 0.0))]
    hole = [(40, (4.0, 4.0)), (41, (6.0, 4.0)), (42, (6.0, 6.0)), (43, (4.0, 6.0)), (40, (4.0, 4.0))]
    r3 = [(3, 0, _line([i for i, _ in shell], [c for _, c in shell])), (3, 1, _line([i for i, _ in hole], [c for _, c in hole]))]
    # Region 4: an open chain, nothing closes.
    r4 = [(4, 0, _line([50, 51, 52], [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]))]
    df = spark.createDataFrame(r1 + r2 + r3 + r4, LINE_ROW)
    asm = assembly.assemble_regions(df)
    polys = assembly.polygons_of(asm).collect()
    by_region: dict[int, list] = {}
    for p in polys:
        by_region.setdefault(p["region_id"], []).append(p)
    assert len(by_region[1]) == 1
    # Counter-clockwise with x = lon and y = lat.
    ring1 = [(v["lat"], v["lon"]) for v in by_region[1][0]["rings"][0]]
    assert ring1 == [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0)]
    assert math.isclose(by_region[1][0]["area"], 4.0)
    assert len(by_region[2]) == 2
    assert [p["polygon"] for p in sorted(by_region[2], key=lambda p: p["polygon"])] == [1, 2]
    assert len(by_region[3]) == 1 and len(by_region[3][0]["rings"]) == 2
    assert math.isclose(by_region[3][0]["area"], 96.0)
    hole_ring = [(v["lat"], v["lon"]) for v in by_region[3][0]["rings"][1]]
    assert hole_ring == [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0)]
    assert by_region[3][0]["n_vertices"] == 8
    assert 4 not in by_region
    stats = {r["region_id"]: (r["n_lines"], r["n_discarded"]) for r in asm.collect()}
    assert stats[4] == (1, 1) and stats[1] == (3, 0)


def _nodes(*ids):
    """A line over a grid of nodes: node 23 lies at latitude 2 and longitude 3."""
    return [(k, float(k // 10), float(k % 10)) for k in ids]


@pytest.mark.parametrize(
    ("lines", "areas", "holes"),
    [
        ([_nodes(0, 5), _nodes(0, 5), _nodes(5, 55), _nodes(55, 50), _nodes(50, 0)], [25], 0),  # a way listed twice
        ([_nodes(0, 5), _nodes(5, 55), _nodes(55, 50), _nodes(50, 0), _nodes(0, 55)], [25], 0),  # a chord
        ([_nodes(0, 2, 22), _nodes(22, 20, 0), _nodes(22, 24, 44), _nodes(44, 42, 22)], [4, 4], 0),  # two squares meet
        ([_nodes(0, 9), _nodes(9, 99), _nodes(99, 90, 0), _nodes(0, 23, 32, 0)], [78.5], 1),  # a hole touches its shell
    ],
)
def test_assembly_ignores_order_and_direction(lines, areas, holes):
    rng = random.Random(1)
    found = []
    for _ in range(60):
        mixed = [line[:: rng.choice([1, -1])] for line in rng.sample(lines, len(lines))]
        columns = {name: [[v[k] for v in line] for line in mixed] for k, name in enumerate(["node_ids", "lats", "lons"])}
        row = assembly._assemble(pd.DataFrame({"region_id": 1, "pos": range(len(mixed)), **columns})).iloc[0]
        assert (row.n_discarded, row.n_holes) == (0, holes)
        assert np.allclose(row.poly_area, areas)
        found.append((row.poly_lat, row.poly_lon))
    assert all(f == found[0] for f in found)


def test_cover_equals_centre_test(spark):
    res = 7
    s = hexgrid.edge(res)
    ring = [(0.0, 0.0), (0.05, 0.11), (0.12, 0.02), (0.2, 0.16), (-0.03, 0.2)]
    hole = [(0.05, 0.12), (0.07, 0.12), (0.07, 0.15)]
    edges = spark.createDataFrame(
        [(1, a[0], a[1], b[0], b[1]) for r in (ring, hole) for a, b in zip(r, r[1:] + r[:1])],
        "region_id long, a_lat double, a_lon double, b_lat double, b_lon double",
    )
    got = {r["cell"] for r in cells.cover_edges(edges, ["region_id"], res).collect()}
    expect = set()
    for R in range(-20, 40):
        for Q in range(-40, 40):
            c_lat = 1.5 * s * R
            c_lon = s * math.sqrt(3.0) * (Q + R / 2)
            n = 0
            for r in (ring, hole):
                for a, b in zip(r, r[1:] + r[:1]):
                    if min(a[0], b[0]) <= c_lat < max(a[0], b[0]):
                        if (c_lat - a[0]) * (b[1] - a[1]) / (b[0] - a[0]) + a[1] < c_lon:
                            n += 1
            if n % 2 == 1:
                expect.add(res * 2**58 + (Q + 2**28) * 2**29 + (R + 2**28))
    assert got == expect and len(got) > 10


def test_index_point_lies_near_its_centre(spark):
    pts = points_df(spark, [(52.0, 4.3), (0.0, 0.0), (-33.9, 151.2), (60.1, -0.93)])
    rows = cells.index_points(pts, 7, id_col="point_id").collect()
    s = hexgrid.edge(7)
    for r, (lat, lon) in zip(sorted(rows, key=lambda r: r["point_id"]), [(52.0, 4.3), (0.0, 0.0), (-33.9, 151.2), (60.1, -0.93)]):
        assert math.hypot(r["centre_lat"] - lat, r["centre_lon"] - lon) <= s * 1.0001
        assert r["cell"] >> 58 == 7


def test_thinning_is_written_once_however_often_its_ring_is_read(spark):
    """Repeated inside functions over a ring's vertices, thinning would run again for each of them."""
    corners = [(0.0, 0.0), (0.0, 1.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0)]
    ring = spark.createDataFrame([(7, corners)], "region_id long, ring array<struct<lat: double, lon: double>>")
    points = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 1.0)], "point_id long, lat double, lon double")
    for collapse in (True, False):
        thinned = rings.simplify_rings(ring, 5.0, collapse)
        inside = containment.points_in_rings(points, thinned.select("region_id", F.array("ring").alias("rings")))
        written = [df._jdf.queryExecution().optimizedPlan().toString().count("ATAN(") for df in (thinned, inside)]
        assert written[0] == written[1] > 0
        assert [tuple(r) for r in inside.collect()] == [(1, 7)]
        assert thinned.first()["n_out"] == 4
