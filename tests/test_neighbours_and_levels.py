"""Neighbour votes and regions of every level against brute force, on small rows built here."""

from __future__ import annotations

import math
import random
from collections import Counter

from geotally.operators.neighbours import majority_label, nearest_places
from geotally.plans import regions
from geotally.schemas import ENTITY


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(1)
    spots = [(round(rng.gauss(52, 0.02), 3), round(rng.gauss(4, 0.02), 3)) for _ in range(150)] + [(52.0, 4.0)] * 20 + [(-33.9, 151.2), (0.0, 0.0)]
    places = [(k, lat, lon, rng.choice(["A", "B", "a "])) for k, (lat, lon) in enumerate(spots)]
    points = [(k, *p) for k, p in enumerate([(52.0, 4.0), (52.001, 4.003), (-89.0, -179.0), (89.9, 179.9), (10.0, 70.0), (51.9, 4.2), *spots[:20]])]
    p = spark.createDataFrame(points, "point_id long, lat double, lon double")
    for some, k in ((places, 5), (places[:3], 5), (places, 1)):
        q = spark.createDataFrame(some, "place_id long, lat double, lon double, label string")
        found = {r.point_id: (r.label, r.votes, r.distance) for r in majority_label(nearest_places(p, q, k)).collect()}
        for point, lat, lon in points:
            near = sorted((math.sqrt((lat - a) ** 2 + (lon - b) ** 2), i, label) for i, a, b, label in some)[:k]
            votes = Counter(label for *_, label in near)
            distance, _, best = next(n for n in near if votes[n[2]] == max(votes.values()))
            assert found[point] == (best, votes[best], distance)
    assert nearest_places(p, q.where("false"), 5).count() == 0


def test_boundary_levels(spark, tmp_path):
    """A square country with a province in its lower half, whose border way is listed twice."""
    corners = {1: (0, 0), 2: (0, 4), 3: (2, 4), 4: (2, 0), 5: (4, 4), 6: (4, 0)}
    node = [(k, "node", {}, float(lat), float(lon), [], []) for k, (lat, lon) in corners.items()]
    points = [(k, "node", {"craft": "brewery"}, float(lat), 1.0, [], []) for k, lat in ((11, 1), (12, 3), (13, 1.5), (14, 5))]
    lines = {21: [4, 1, 2, 3], 22: [3, 4], 23: [4, 6, 5, 3]}
    ways = [(k, "way", {}, None, None, [(n,) for n in line], []) for k, line in lines.items()]

    def region(number, level, *members):
        tags = {"boundary": "administrative", "admin_level": level, "name": f"R{number}"}
        return (number, "relation", tags, None, None, [], [("way", m, "outer") for m in members])

    relations = [region(31, " 02", 23, 21), region(32, "4", 22, 21, 22), region(33, "8", 21, 22), region(34, "4;5", 21, 22), region(35, "10", 21)]
    rows = spark.createDataFrame(
        [(*r, 1, None) for r in [*node, *points, *ways, *relations]],
        "id long, type string, tags map<string,string>, lat double, lon double, nds array<struct<ref:long>>, "
        "members array<struct<type:string,ref:long,role:string>>, version int, timestamp timestamp",
    )
    rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in ENTITY.fields]).write.parquet(f"{tmp_path}/osm_levels.parquet")
    found = sorted(tuple(r) for r in regions.boundary_levels(spark, str(tmp_path)).collect())
    assert found == [(2, 31, "R31", 3), (4, 32, "R32", 2)]


def test_checkins_by_region_reads_the_checkins_once(spark, sf_small):
    plan = regions.checkins_by_region(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [partition#") == 1
