"""Near-duplicate groups from bottom-k sketches.

One hash function orders all shingles, and a document retains its k smallest hashes.  Inverted lists of retained values
(runs of neighbouring ones, which unrelated documents with a common passage rarely share) tell which documents may
overlap.  What the lists connect is compared in blocks of bounded size: an estimate from the union of two sketches
filters, and the exact Jaccard similarity of the full shingle sets decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.llm.common import WORD, BoundedCache, slices, stored
from geotally.llm.components import components

ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
RUN = 4  # retained values in a row that two documents share before they are compared
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of a common random generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sorted distinct 64-bit hashes of a text's shingles."""

    def __init__(self, size: int):
        self.size = size
        self.hashes = BoundedCache(lambda words: [xxhash.xxh3_64_intdigest(w.encode()) for w in words], 300_000)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        words = [WORD.findall(t.translate(ASCII_LOWER) if not t.isascii() else t.lower()) for t in texts]
        known = self.hashes.of(set().union(*words)).__getitem__
        return [self._of(np.fromiter(map(known, own), np.uint64, len(own))) for own in words]

    def _of(self, words: np.ndarray) -> np.ndarray:
        n = min(self.size, len(words))
        if not n:
            return words
        runs = words[: len(words) - n + 1]
        for k in range(1, n):
            runs = _mixed(runs * MIX + words[k : len(words) - n + 1 + k])
        return np.unique(runs if n > 1 else _mixed(runs))


def short_set(threshold: float, k: int) -> int:
    """The size up to which two similar sets may lack a common run of ``RUN`` values, though both are retained whole."""
    spare = [int(u * (1 - threshold) + 1e-9) for u in range(k + 1)]
    return max((u for u in range(1, k + 1) if u - spare[u] <= (RUN - 1) * (spare[u] + 1)), default=0)


def sketches(docs: DataFrame, shingle: int, k: int) -> DataFrame:
    """Of each document (``id``, ``text``): ``n_shingles``, ``print`` (a digest of the whole set) and its ``sketch``."""
    kind = docs.schema["id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(shingle)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes, prints, kept = [], [], []
            for part in slices(texts):
                for own in shingler.sets(texts[part]):
                    sizes.append(len(own))
                    prints.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    kept.append(own[:k].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(kept, pa.list_(pa.int64()))],
                ["id", "n_shingles", "print", "sketch"],
            )

    return docs.select("id", "text").mapInArrow(work, f"id {kind}, n_shingles long, print binary, sketch array<long>")


def list_links(firsts: DataFrame, threshold: float, k: int) -> DataFrame:
    """Link each document to the first one in every inverted list that holds it (``a``, ``b``)."""
    short = short_set(threshold, k)

    def runs(length: int):
        count = F.greatest(F.size("sketch") - (length - 1), F.lit(0))
        places = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(F.slice("sketch", i, length)))

    lists = F.when(F.col("n_shingles") <= short, F.concat(runs(RUN), runs(2))).otherwise(runs(RUN))
    keys = firsts.select("id", F.explode(lists).alias("key"))
    first = F.min("id").over(Window.partitionBy("key"))
    return keys.select(F.col("id").alias("a"), first.alias("b")).where("a <> b").distinct()


def _links(ids: list, sets: list[np.ndarray], older: int, threshold: float, k: int) -> list[tuple]:
    """Links of similar sets that connect what belongs together; sets before ``older`` are compared with later ones only.

    ``sets`` is in order of size within each part.  Documents already connected here are not compared again.
    """
    roots = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    kept = np.minimum(sizes, k)
    sketch = np.concatenate([flat[a : a + n] for a, n in zip(starts, kept, strict=True)])
    sketch_starts = np.concatenate([[0], np.cumsum(kept)[:-1]])
    mark = np.zeros(flat.max() + 1, np.int64)
    least = threshold - 5 * np.sqrt(threshold * (1 - threshold) / k)  # an estimate this low is five deviations off
    found = []
    for x in range(older or len(sets)):
        later = np.arange(len(sets)) > (x if not older else older - 1)
        fits = np.minimum(sizes, sizes[x]) >= threshold * np.maximum(sizes, sizes[x]) - 1e-9
        open_ = later & fits & (roots != roots[x])
        if not open_.any():
            continue
        own = flat[starts[x] : starts[x] + sizes[x]]
        mark[own[: kept[x]]] = 1
        common = np.add.reduceat(mark[sketch], sketch_starts)
        mark[own] = 0
        union = np.minimum(k, np.maximum(kept, kept[x]))  # the union's k smallest values; common ones are among both
        open_ &= common >= least * union
        if not open_.any():
            continue
        mark[own] = 1
        both = np.add.reduceat(mark[flat], starts)
        mark[own] = 0
        share = both / (sizes + sizes[x] - both)
        for y in np.flatnonzero(open_ & (share >= threshold - 1e-12)):
            if roots[y] != roots[x]:
                roots[roots == roots[y]] = roots[x]
                found.append((ids[x], ids[y]))
    return found


def verified_links(members: DataFrame, texts: DataFrame, shingle: int, threshold: float, k: int, block: int) -> DataFrame:
    """Links (``a``, ``b``) between similar documents of one ``cluster``.

    ``members`` has ``id``, ``n_shingles`` and ``cluster``, ``texts`` their ``id`` and ``text``.  A cluster is cut, in
    order of size, into blocks of about ``block`` shingles, and each task compares two blocks.
    """
    kind = members.schema["id"].dataType
    in_order = Window.partitionBy("cluster").orderBy("n_shingles", "id")
    placed = members.withColumn("part", F.floor((F.sum("n_shingles").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - 1) / block))
    spans = placed.groupBy("cluster", "part").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = spans.select("cluster", F.col("part").alias("q"), F.col("low").alias("q_low"))
    near = spans.join(other, "cluster").where((F.col("q") >= F.col("part")) & (F.col("high") >= threshold * F.col("q_low") - 1e-6))
    near = near.select("cluster", F.col("part").alias("p"), "q")
    units = near.withColumn("part", F.explode(F.array_distinct(F.array("p", "q"))))
    rows = placed.join(units, ["cluster", "part"]).join(texts, "id").select("cluster", "p", "q", "part", "n_shingles", "id", "text")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("n_shingles", "ascending"), ("id", "ascending")])
        ids, parts = table["id"].to_pylist(), table["part"].to_pylist()
        sets = Shingler(shingle).sets(table["text"].to_pylist())
        older = parts.count(parts[0]) if parts[0] != parts[-1] else 0
        found = _links(ids, sets, older, threshold, k)
        a, b = zip(*found, strict=True) if found else ((), ())
        own = table.schema.field("id").type
        return pa.table({"a": pa.array(a, own), "b": pa.array(b, own)})

    return rows.groupBy("cluster", "p", "q").applyInArrow(compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_duplicates(
    docs: DataFrame,
    spark: SparkSession,
    shingle: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int = 48,
    block: int = 400_000,
) -> DataFrame:
    """Group the documents whose sets of ``shingle``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id reachable over links,
    its own included) and ``kept`` (whether it is that smallest id).  Words are runs of anything but ASCII white space,
    with A-Z in lower case; a text with fewer words has them all as one shingle.  A null text, or one without words, is
    linked with nothing.  Rows with the same id count as one document; a row without an id stays alone, and is kept.

    With 48 retained values a link right at the threshold is missed about once in a million at 0.85 and once in 50,000 at
    0.8; closer texts are missed far less often.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(sketches(texts, shingle, k), spark, "sketches")
    equal = prints.where("id is not null and print is not null").groupBy("print")
    firsts = stored(equal.agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), spark, "first-copies")
    clusters = components(list_links(firsts, threshold, k), spark).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    members = stored(firsts.select("id", "n_shingles").dropDuplicates(["id"]).join(clusters, "id"), spark, "candidates")
    compared = stored(texts.join(members.select("id"), "id").dropDuplicates(["id"]), spark, "candidate-texts")
    links = verified_links(members, compared, shingle, threshold, k, block)
    groups = components(links, spark)
    found = firsts.select("print", F.col("id").alias("node")).join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return prints.join(found, "print", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )
