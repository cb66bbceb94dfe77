"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.common import stored


def components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``component``, for every node of ``edges`` (``a``, ``b``).

    Each round points a node's neighbours at the smallest among them, first the larger neighbours, then the others, until
    every node points at the smallest of its component.  Rows shrink from round to round, and no round gathers a
    node's neighbours in memory.
    """

    def linked(pairs: DataFrame) -> DataFrame:
        """Distinct pairs with the larger node first."""
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    def seen(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    least = F.min("b").over(Window.partitionBy("a"))
    now = stored(linked(edges), spark, "links")
    before = None
    while (state := seen(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        star = both.withColumn("least", F.least("a", least)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        star = linked(star).withColumn("least", least)
        star = star.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")
        now = stored(linked(star), spark, "links")
    found = now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
