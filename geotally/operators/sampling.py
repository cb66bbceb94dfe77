"""Weighted sampling with replacement, reproducible from a seed and independent of partitioning.

Rows get consecutive intervals ``[start, start + weight)`` in (file, pos) order,
by a two-level prefix sum: chunks of positions within a file are prefix-summed
(one row per chunk), then each chunk runs its own ordered window.  Draw ``d``
picks the row whose interval holds ``pmod(xxhash64(seed, d), total)``.  The
lookup is an equi-join on fixed-width buckets of the weight line: each
interval is listed in the buckets it overlaps (so a heavy row spans many
buckets instead of becoming a hot key), each draw falls in one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 4096
BUCKETS = 1 << 16


def weight_intervals(rows: DataFrame, weight: str = "weight") -> DataFrame:
    """Append ``start`` and ``end`` of each row's interval on the cumulative weight line, in (file, pos) order."""
    c = rows.withColumn("_pc", F.floor(F.col("pos") / CHUNK_ROWS))
    totals = c.groupBy("file", "_pc").agg(F.sum(weight).alias("_t"))
    before = Window.orderBy("file", "_pc").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("file", "_pc", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("file", "_pc").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = c.withColumn("_run", F.sum(weight).over(within)).join(base, ["file", "_pc"])
    end = (F.col("_base") + F.col("_run")).cast("long")
    return run.withColumn("end", end).withColumn("start", F.col("end") - F.col(weight)).drop("_pc", "_base", "_run")


def weighted_sample(
    spark: SparkSession, rows: DataFrame, n: int, seed: int = 42, weight: str = "weight", buckets: int = BUCKETS
) -> DataFrame:
    """``n`` draws with replacement, row ``i`` chosen with probability ``weight_i / total``.

    Output: ``draw`` plus every column of ``rows`` (weight, start and end dropped).
    """
    iv = weight_intervals(rows.where(F.col(weight) > 0), weight)
    total = iv.select(F.max("end")).scalar()
    width = F.greatest(F.lit(1).cast("long"), F.ceil(total / F.lit(buckets)).cast("long"))
    spans = iv.withColumn("_bucket", F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((F.col("end") - 1) / width))))
    draws = spark.range(n).select(F.col("id").alias("draw"))
    draws = draws.withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), F.col("draw")), total))
    draws = draws.withColumn("_bucket", F.floor(F.col("_u") / width))
    hit = draws.join(spans, "_bucket").where((F.col("start") <= F.col("_u")) & (F.col("_u") < F.col("end")))
    keep = [c for c in rows.columns if c != weight]
    return hit.select("draw", *keep)


def uniform_pick(draws: DataFrame, choices: DataFrame, column: str, seed: int, salt: int = 1) -> DataFrame:
    """Attach to each draw one value of ``choices[column]`` chosen uniformly and independently."""
    numbered = choices.select(column).distinct().withColumn("_i", F.row_number().over(Window.orderBy(column)) - 1)
    n = numbered.select(F.count("*")).scalar()
    idx = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("draw")), n)
    return draws.withColumn("_i", idx).join(numbered, "_i").drop("_i")
