"""Polygon assembly: stitch a region's boundary lines into polygons with holes.

Lines join end to end at shared end-node ids, in any order and direction.
Lines with an end that no other remaining line end shares are discarded
repeatedly; the faces that the rest enclose are bordered by closed rings, split
wherever one passes a node twice, and nested by containment (a ring inside an odd
number of the region's other rings is a hole).  Repeated lines, chords and the order
of lines change nothing.  Rings are made canonical: listed once without
a closing repeat, starting at the smallest vertex (lat, then lon), shells
counter-clockwise and holes clockwise, with x = lon and y = lat.

Spark groups the resolved lines by region and runs the graph walk once per
region through ``applyInPandas``; regions are spread over all tasks, and one
task holds the lines of one region at a time.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.schemas import POINT

# Ship this module's functions to Python workers by value, so executors need
# only numpy and pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ASSEMBLED = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("n_lines", T.IntegerType()),
        T.StructField("n_discarded", T.IntegerType()),
        T.StructField("poly_lat", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        T.StructField("poly_lon", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        T.StructField("poly_area", T.ArrayType(T.DoubleType())),
        T.StructField("n_holes", T.IntegerType()),
    ]
)


def _signed_area(lat: np.ndarray, lon: np.ndarray) -> float:
    x, y = lon, lat
    return 0.5 * float(np.sum(x * np.roll(y, -1) - np.roll(x, -1) * y))


def _inside(p_lat: float, p_lon: float, lat: np.ndarray, lon: np.ndarray) -> bool:
    """Even-odd test with a southward ray (the rule used for points)."""
    a_lat, a_lon = lat, lon
    b_lat, b_lon = np.roll(lat, -1), np.roll(lon, -1)
    band = (np.minimum(a_lon, b_lon) <= p_lon) & (p_lon < np.maximum(a_lon, b_lon))
    if not band.any():
        return False
    a_lat, a_lon, b_lat, b_lon = a_lat[band], a_lon[band], b_lat[band], b_lon[band]
    cross = (p_lon - a_lon) * (b_lat - a_lat) / (b_lon - a_lon) + a_lat < p_lat
    return bool(np.count_nonzero(cross) % 2 == 1)


def _canonical(lat: np.ndarray, lon: np.ndarray, ccw: bool) -> tuple[np.ndarray, np.ndarray]:
    if (_signed_area(lat, lon) > 0) != ccw:
        lat, lon = lat[::-1], lon[::-1]
    start = int(np.lexsort((lon, lat))[0])
    return np.roll(lat, -start), np.roll(lon, -start)


def _without_dangling(lines: list[np.ndarray]) -> list[int]:
    """Numbers of the lines left after removing, again and again, those with an end that no other line end shares."""
    at: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for k, ids in enumerate(lines):
        at[ids[0]].add((k, 0))
        at[ids[-1]].add((k, 1))
    kept = set(range(len(lines)))
    waiting = [node for node, ends in at.items() if len(ends) == 1]
    while waiting:
        for k, _ in list(at[waiting.pop()])[:1]:
            kept.discard(k)
            for side, node in enumerate((lines[k][0], lines[k][-1])):
                at[node].discard((k, side))
                if len(at[node]) == 1:
                    waiting.append(node)
    return sorted(kept)


def _faces(src: np.ndarray, after: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The face to the left of each half-edge, and which half-edges border an outer face.

    ``after`` leads each half-edge to the next one around its face.  A bounded face runs counter-clockwise; a face of
    no or negative area is what lies around a connected set of lines.
    """
    face, jump = np.arange(len(after)), after
    for _ in range(len(after).bit_length()):
        face, jump = np.minimum(face, face[jump]), jump[jump]
    x, y = lon[src] - lon[src[face]], lat[src] - lat[src[face]]
    to_x, to_y = lon[src[after]] - lon[src[face]], lat[src[after]] - lat[src[face]]
    area = np.bincount(face, x * to_y - to_x * y, len(after))
    size = np.bincount(face, np.abs(x * to_y) + np.abs(to_x * y), len(after))
    return face, (area <= 1e-12 * size)[face]


def _boundary_rings(lines: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The rings around what lines enclose, the same for every order and direction of the lines.

    The lines' segments, each taken once, divide the plane into faces.  A face is inside if an odd number of segments at
    least must be crossed to reach it from outside.  Rings run along the segments between inside and outside, so that
    repeated lines and chords leave no trace; a ring that passes a node twice is split there.
    """
    ids = np.concatenate([ids for ids, _, _ in lines])
    _, first, number = np.unique(ids, return_index=True, return_inverse=True)
    lat, lon = (np.concatenate([line[k] for line in lines])[first] for k in (1, 2))
    ends = np.cumsum([len(ids) for ids, _, _ in lines])[:-1]
    pairs = np.delete(np.stack([number[:-1], number[1:]], 1), ends - 1, axis=0)
    while len(same := np.flatnonzero((lat[pairs[:, 0]] == lat[pairs[:, 1]]) & (lon[pairs[:, 0]] == lon[pairs[:, 1]]) & (pairs[:, 0] != pairs[:, 1]))):
        low, high = np.sort(pairs[same[0]])  # neighbours at one position are one node
        pairs[pairs == high] = low
    pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
    n = len(pairs)
    if not n:
        return []
    src, dst = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    twin = np.concatenate([np.arange(n, 2 * n), np.arange(n)])
    order = np.lexsort((np.arctan2(lat[dst] - lat[src], lon[dst] - lon[src]), src))
    begins = np.flatnonzero(np.r_[True, src[order][1:] != src[order][:-1]])
    clockwise = np.empty(2 * n, np.int64)
    clockwise[order[1:]] = order[:-1]
    clockwise[order[begins]] = order[np.r_[begins[1:], 2 * n] - 1]
    after = clockwise[twin]
    face, outer = _faces(src, after, lat, lon)
    depth = np.full(2 * n, 2 * n)
    depth[face[outer]] = 0
    level = 0
    while (reached := (depth[face] == level) & (depth[face[twin]] > level + 1)).any():
        level += 1
        depth[face[twin[reached]]] = level
    inside = depth[face] % 2 == 1
    border = inside & ~inside[twin]
    while len(across := np.flatnonzero(border & ~border[after])):
        after[across] = clockwise[after[across]]  # past a segment with inside on both of its sides
    rings, open_edges, steps, nodes = [], set(np.flatnonzero(border).tolist()), after.tolist(), src.tolist()
    for edge in sorted(open_edges):
        stack, place = [], {}
        while edge in open_edges:
            open_edges.discard(edge)
            place[nodes[edge]] = len(stack)
            stack.append(nodes[edge])
            edge = steps[edge]
            if nodes[edge] in place:
                loop = np.array(stack[place[nodes[edge]] :])
                del stack[place[nodes[edge]] :]
                for node in loop.tolist():
                    del place[node]
                rings.append((lat[loop], lon[loop]))
    return rings


def _assemble(pdf: pd.DataFrame) -> pd.DataFrame:
    region = int(pdf["region_id"].iloc[0])
    pdf = pdf.sort_values("pos")
    lines = [
        (np.asarray(ids, dtype=np.int64), np.asarray(la, dtype=float), np.asarray(lo, dtype=float))
        for ids, la, lo in zip(pdf["node_ids"], pdf["lats"], pdf["lons"])
        if len(ids) > 0
    ]
    kept = _without_dangling([ids for ids, _, _ in lines])
    discarded = len(lines) - len(kept)
    rings = _boundary_rings([lines[k] for k in kept]) if kept else []
    areas = [abs(_signed_area(la, lo)) for la, lo in rings]
    # Bounding boxes: a ring can only lie inside a ring whose box meets its own.
    boxes = [(la.min(), la.max(), lo.min(), lo.max()) for la, lo in rings]
    depth = [0] * len(rings)
    parent: list[int | None] = [None] * len(rings)
    for r, (la, lo) in enumerate(rings):
        containers = []
        for s, (sla, slo) in enumerate(rings):
            if s == r or not _boxes_meet(boxes[r], boxes[s]):
                continue
            shared = set(zip(sla.tolist(), slo.tolist()))
            probe = next(((a, b) for a, b in zip(la.tolist(), lo.tolist()) if (a, b) not in shared), None)
            if probe is not None and _inside(probe[0], probe[1], sla, slo):
                containers.append(s)
        depth[r] = len(containers)
        parent[r] = min(containers, key=lambda s: areas[s]) if containers else None
    is_hole = [d % 2 == 1 for d in depth]
    shells = [r for r in range(len(rings)) if not is_hole[r]]
    canon = [_canonical(la, lo, ccw=not is_hole[r]) for r, (la, lo) in enumerate(rings)]
    holes_of: dict[int, list[int]] = defaultdict(list)
    for r in range(len(rings)):
        if is_hole[r]:
            cands = [s for s in shells if s != r and _boxes_meet(boxes[s], boxes[r]) and _contains_ring(canon[s], canon[r])]
            if cands:
                holes_of[min(cands, key=lambda s: areas[s])].append(r)
            elif parent[r] is not None:
                holes_of[parent[r]].append(r)

    def first_vertex(r: int) -> tuple[float, float]:
        return (float(canon[r][0][0]), float(canon[r][1][0]))

    shells.sort(key=first_vertex)
    p_lat, p_lon, p_area = [], [], []
    n_holes = 0
    for s in shells:
        hs = sorted(holes_of.get(s, []), key=first_vertex)
        n_holes += len(hs)
        p_lat.append([canon[s][0].tolist()] + [canon[h][0].tolist() for h in hs])
        p_lon.append([canon[s][1].tolist()] + [canon[h][1].tolist() for h in hs])
        p_area.append(areas[s] - sum(areas[h] for h in hs))
    return pd.DataFrame(
        {
            "region_id": [region],
            "n_lines": [len(pdf)],
            "n_discarded": [discarded],
            "poly_lat": [p_lat],
            "poly_lon": [p_lon],
            "poly_area": [p_area],
            "n_holes": [n_holes],
        }
    )


def _boxes_meet(a: tuple, b: tuple) -> bool:
    """Whether two (min_lat, max_lat, min_lon, max_lon) boxes overlap or touch."""
    return a[0] <= b[1] and b[0] <= a[1] and a[2] <= b[3] and b[2] <= a[3]


def _contains_ring(outer: tuple[np.ndarray, np.ndarray], inner: tuple[np.ndarray, np.ndarray]) -> bool:
    shared = set(zip(outer[0].tolist(), outer[1].tolist()))
    probe = next(((a, b) for a, b in zip(inner[0].tolist(), inner[1].tolist()) if (a, b) not in shared), None)
    return probe is not None and _inside(probe[0], probe[1], outer[0], outer[1])


def assemble_regions(line_rows: DataFrame) -> DataFrame:
    """One row per region with lines: counts of lines and discarded lines, and its polygons.

    ``line_rows`` holds ``region_id, pos, verts`` (one row per resolved member
    line, ``verts`` an array of ``struct(node_id, lat, lon)``).
    """
    flat = line_rows.select(
        "region_id",
        "pos",
        F.transform("verts", lambda v: v["node_id"]).alias("node_ids"),
        F.transform("verts", lambda v: v["lat"]).alias("lats"),
        F.transform("verts", lambda v: v["lon"]).alias("lons"),
    )
    return flat.groupBy("region_id").applyInPandas(_assemble, ASSEMBLED)


def region_rings(assembled: DataFrame) -> DataFrame:
    """All rings of each region in one row: ``region_id, rings``."""
    pairs = F.zip_with(
        F.flatten("poly_lat"), F.flatten("poly_lon"), lambda la, lo: F.zip_with(la, lo, lambda a, b: F.struct(a.alias("lat"), b.alias("lon")))
    )
    return assembled.select("region_id", pairs.alias("rings"))


def polygons_of(assembled: DataFrame) -> DataFrame:
    """One row per polygon: ``region_id, polygon, rings, n_vertices, area``."""
    zipped = F.arrays_zip(F.col("poly_lat").alias("la"), F.col("poly_lon").alias("lo"), F.col("poly_area").alias("ar"))
    rows = assembled.select("region_id", F.posexplode(zipped).alias("k", "p"))
    rings = F.zip_with(
        F.col("p.la"),
        F.col("p.lo"),
        lambda la, lo: F.zip_with(la, lo, lambda a, b: F.struct(a.alias("lat"), b.alias("lon"))),
    )
    out = rows.select(
        "region_id",
        (F.col("k") + 1).cast("int").alias("polygon"),
        rings.cast(T.ArrayType(T.ArrayType(POINT))).alias("rings"),
        F.col("p.ar").alias("area"),
    )
    n_vertices = F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r))
    return out.select("region_id", "polygon", "rings", n_vertices.cast("int").alias("n_vertices"), "area")


def polygon_edges_keyed(polygons: DataFrame, keys: list[str]) -> DataFrame:
    """All ring edges of the polygons, rings closed: ``*keys, a_lat, a_lon, b_lat, b_lon``."""
    rings = polygons.select(*keys, F.explode("rings").alias("ring"))
    n = F.size("ring")
    pairs = F.transform("ring", lambda v, i: F.struct(v.alias("a"), F.get(F.col("ring"), (i + 1) % n).alias("b")))
    edges = rings.select(*keys, F.explode(pairs).alias("e"))
    return edges.select(
        *keys,
        F.col("e.a.lat").alias("a_lat"),
        F.col("e.a.lon").alias("a_lon"),
        F.col("e.b.lat").alias("b_lat"),
        F.col("e.b.lon").alias("b_lon"),
    )


def polygon_edges(polygons: DataFrame) -> DataFrame:
    """All ring edges of every polygon of a region: ``region_id, a_lat, a_lon, b_lat, b_lon``."""
    return polygon_edges_keyed(polygons, ["region_id"])
