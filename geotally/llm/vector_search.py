"""Exact top-k search by inner product with M-trees.

Vectors are dealt into shares of bounded size, and each task builds the M-tree of one share and searches it for a block
of queries.  A node of the tree is a page with a routing vector, a covering radius, and each entry's distance to the
routing vector.  A search opens pages best first, by the least distance that the radius allows; the triangle inequality
over the stored distances rules out entries before any distance to them is computed.

The largest inner products are the nearest neighbours once every vector gets one more component that makes all of equal
length (0 for the query).  Scores themselves are computed in whole numbers.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE = 128
FANOUT = 16


class Node:
    """A page: entries are vectors (a leaf) or further pages, each with its distance to the page's routing vector."""

    __slots__ = ("children", "distances", "radii", "radius", "rows", "vectors")


def build(vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray, rng: np.random.Generator) -> Node:
    """The M-tree over ``vectors[rows]`` below the routing vector ``centre``."""
    node, own = Node(), vectors[rows]
    distances = np.sqrt(((own - centre) ** 2).sum(1))
    node.radius, node.children, node.radii = float(distances.max(initial=0)), None, None
    if len(rows) <= PAGE:
        node.rows, node.vectors, node.distances = rows, own, distances
        return node
    pivots = own[rng.choice(len(rows), FANOUT, replace=False)]
    nearest = ((pivots**2).sum(1) - 2 * own @ pivots.T).argmin(1)
    if np.bincount(nearest).max() == len(rows):  # equal vectors can't be told apart: cut them by position
        nearest = np.arange(len(rows)) * FANOUT // len(rows)
    used = np.unique(nearest)
    node.rows, node.vectors = None, pivots[used]
    node.distances = np.sqrt(((node.vectors - centre) ** 2).sum(1))
    node.children = [build(vectors, rows[nearest == k], pivots[k], rng) for k in used]
    node.radii = np.array([child.radius for child in node.children])
    return node


def search(root: Node, centre: np.ndarray, query: np.ndarray, own_id: int, ids: np.ndarray, score, k: int, reach: float) -> list[tuple[int, int]]:
    """The best ``k`` of a tree as (-score, id).  ``reach`` is the squared distance at which a score is 0."""
    best: list[tuple[int, int]] = []
    limit, order = np.inf, 0
    away = float(np.sqrt(((centre - query) ** 2).sum()))
    pages = [(0.0, 0, away, root)]
    while pages:
        least, _, away, node = heappop(pages)
        if least > limit:
            break
        slack = 0.0 if node.radii is None else node.radii
        near = np.flatnonzero(np.abs(away - node.distances) - slack <= limit)
        if node.children is None:
            rows = node.rows[near]
            found = [(-int(s), int(i)) for s, i in zip(score(rows), ids[rows], strict=True) if i != own_id and (len(best) < k or -s <= best[-1][0])]
            if found:
                best = sorted(best + found)[:k]
                if len(best) == k:
                    limit = float(np.sqrt(max(0.0, reach + 2 * best[-1][0]))) + 1e-3  # rounding never hides a tie
            continue
        to = np.sqrt(((node.vectors[near] - query) ** 2).sum(1))
        for n, distance in zip(near, to, strict=True):
            least = max(0.0, float(distance) - float(node.radii[n]))
            if least <= limit:
                order += 1
                heappush(pages, (least, order, float(distance), node.children[n]))
    return best


def top_k_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", share: int = 8_192, block: int = 4_096
) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner product, ties to the smaller id.

    Both tables have ``id_col`` and ``vector_col``, an array of whole numbers.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.  A query's own id is no candidate; fewer candidates give fewer rows.  Rows without an id,
    null vectors and vectors with a null component take no part, and vectors only meet queries of the same length.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
        return rows.where("id is not null and v is not null and size(v) > 0 and not exists(v, x -> x is null)").withColumn("dims", F.size("v"))

    rows, asked = usable(vectors), usable(queries)
    shares, blocks = (max(1, -(-n // size)) for n, size in ((rows.count(), share), (asked.count(), block)))

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = rows.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int")).withColumn("block", each(blocks))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("share", each(shares))

    def find(one: pa.Table, other: pa.Table) -> pa.Table:
        found = []
        if one.num_rows and other.num_rows:
            ids, wanted = one["id"].to_numpy(), other["id"].to_numpy()
            whole, asked_for = (np.array(t["v"].to_pylist(), np.int64) for t in (one, other))
            points, lengths = whole.astype(np.float64), (whole.astype(np.float64) ** 2).sum(1)
            longest = float(lengths.max())
            exact = max(longest, float((asked_for.astype(np.float64) ** 2).sum(1).max())) < 2**52
            values = points if exact else whole.astype(object)
            space = np.column_stack([points, np.sqrt(longest - lengths)])
            centre = space.mean(0)
            root = build(space, np.arange(len(ids)), centre, np.random.default_rng(5))
            for query_id, q in zip(wanted, asked_for, strict=True):
                query = q.astype(np.float64)
                own = query if exact else q.astype(object)
                best = search(root, centre, np.append(query, 0.0), query_id, ids, lambda r, own=own: values[r] @ own, k, float(query @ query) + longest)
                found += [(query_id, i, -s) for s, i in best]
        a, b, c = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.int64())})

    keys = ["dims", "share", "block"]
    near = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(find, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
