"""Merkle manifest of a table: a digest of every row, one root over all of them, and the path that ties each row to it.

Rows are leaves of one tree per group, and the groups' roots are leaves of a last tree.  The leaves are cut into blocks
of consecutive ones, and each block hashes its own subtree.  Blocks then exchange roots like a butterfly: in every round
each block swaps its node with one block of each neighbouring subtree, and all of them hash the same parent.  So every
block climbs to the root by itself and gathers its upper path on the way; nothing is passed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.common import stored

STEPS = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def numbered(rows: DataFrame, spark: SparkSession, name: str, *order: str) -> DataFrame:
    """Add ``number``, each row's place from 0 in the order of the columns ``order``.

    The sorted rows are written with their partition and place in it, so that the numbers stay what they are when tasks
    are repeated.  The sizes of the partitions, one row each, then turn these places into numbers.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    table = stored(ranged, spark, name).withColumn("part", F.shiftright("place", 33))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = table.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return table.join(F.broadcast(parts), "part").withColumn("number", number).drop("part", "place", "before")


def _climbed(rows: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Hash the subtree of each block; ``node`` becomes its root and ``path`` each row's way there."""
    rows = rows.withColumn("path", F.array().cast(STEPS)).repartition("tree", "block")
    for level in range(levels):
        width = fanout**level
        run = Window.partitionBy("tree", "block", F.floor(F.col("position") / (width * fanout))).orderBy("position")
        run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        rows = rows.withColumn("nodes", F.collect_list(F.when(F.col("position") % width == 0, F.col("node"))).over(run))
        own = (F.floor(F.col("position") / width) % fanout).cast("int")
        step = F.struct(F.array_join(F.slice("nodes", 1, own), "").alias("left"), F.array_join(F.slice("nodes", own + 2, fanout), "").alias("right"))
        more = F.col("size") > width
        rows = rows.withColumn("path", F.when(more, F.array_append("path", step)).otherwise(F.col("path")))
        rows = rows.withColumn("node", F.when(more, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("node"))).drop("nodes")
    return rows


def _exchanged(blocks: DataFrame, units: Column, spark: SparkSession) -> DataFrame:
    """One round: every block gets the node of each subtree in ``units`` and hashes their parent.

    ``units`` lists first block and number of blocks of the subtrees below that parent, the block's own (``first``,
    ``width``) included; it is null for blocks that wait in this round.  A block asks the one at its own place in each
    subtree, counted round in smaller ones, so that questions spread evenly.
    """
    asked = blocks.select("number", "first", F.explode(units).alias("unit"))
    asked = asked.withColumn("partner", F.col("unit.first") + (F.col("number") - F.col("first")) % F.col("unit.width"))
    nodes = blocks.select(F.col("number").alias("partner"), "node")
    heard = asked.join(nodes, "partner").groupBy("number").agg(
        F.sort_array(F.collect_list(F.struct(F.col("unit.first").alias("at"), F.col("unit.width").alias("width"), "node"))).alias("heard")
    )

    def digests(keep) -> Column:
        return F.array_join(F.transform(F.filter("heard", keep), lambda x: x["node"]), "")

    step = F.struct(digests(lambda x: x["at"] < F.col("first")).alias("left"), digests(lambda x: x["at"] > F.col("first")).alias("right"))
    new = {
        "node": F.sha2(digests(lambda x: F.lit(True)), 256),
        "path": F.array_append("path", step),
        "first": F.get("heard", F.lit(0))["at"],
        "width": F.aggregate("heard", F.lit(0).cast("long"), lambda total, x: total + x["width"]),
    }
    both = blocks.join(heard, "number", "left")
    after = both.select(*[F.when(F.col("heard").isNull(), F.col(c)).otherwise(new[c]).alias(c) if c in new else F.col(c) for c in blocks.columns])
    return stored(after, spark, "exchanged")


def _rooted(blocks: DataFrame, spark: SparkSession, fanout: int) -> DataFrame:
    """Lead every block (``tree``, ``block``, ``node``) to the root: adds ``path``, ``subroot`` and ``root``."""
    blocks = stored(numbered(blocks, spark, "blocks", "tree", "block"), spark, "blocks")
    trees = blocks.groupBy("tree").agg(F.min("number").alias("begin"), F.count("*").alias("blocks"))
    trees = stored(numbered(trees, spark, "trees", "tree").withColumnRenamed("number", "rank"), spark, "trees")
    n_trees, most = trees.agg(F.count("*"), F.coalesce(F.max("blocks"), F.lit(0))).first()
    blocks = blocks.join(trees, "tree").withColumns({"path": F.array().cast(STEPS), "first": F.col("number"), "width": F.lit(1).cast("long")})
    width = 1
    while width < most:
        group = F.floor(F.col("block") / (width * fanout)) * fanout
        last = F.least(group + fanout, F.ceil(F.col("blocks") / width)) - 1
        units = F.transform(
            F.sequence(group, last),
            lambda u: F.struct((F.col("begin") + u * width).alias("first"), F.least(F.lit(width), F.col("blocks") - u * width).alias("width")),
        )
        blocks = _exchanged(blocks, F.when(F.col("blocks") > width, units), spark)
        width *= fanout
    blocks = blocks.withColumn("subroot", F.col("node"))
    level = trees.select(F.col("rank").alias("unit"), F.col("begin").alias("first"), F.col("blocks").alias("width"))
    width = 1
    while width < n_trees:
        member = F.struct("first", "width")
        level = level.groupBy(F.floor(F.col("unit") / fanout).alias("unit")).agg(F.sort_array(F.collect_list(member)).alias("units"))
        level = stored(level, spark, "groups")
        width *= fanout
        blocks = blocks.withColumn("unit", F.floor(F.col("rank") / width)).join(level, "unit").drop("unit")
        blocks = _exchanged(blocks, F.col("units"), spark).drop("units")
        total = F.aggregate("units", F.lit(0).cast("long"), lambda total, x: total + x["width"])
        level = level.select("unit", F.get("units", F.lit(0))["first"].alias("first"), total.alias("width"))
    return blocks.select("tree", "block", F.col("path").alias("upper"), "subroot", F.col("node").alias("root"))


def merkle_paths(
    leaves: DataFrame, spark: SparkSession, group_col: str = "lang", order_col: str = "doc_id", leaf_col: str = "leaf", fanout: int = 8, levels: int = 4
) -> DataFrame:
    """Build the trees over the digests in ``leaf_col`` and return every row with its way to the root.

    Rows of one ``group_col`` form a tree, in the order of ``order_col`` and then of their digests; nulls come first, as
    a group and in the order.  While a level has several nodes, each ``fanout`` consecutive ones become the SHA-256 of
    their digests.  The groups' roots are joined to one root in the same way, in the order of the groups.  A block
    holds ``fanout ** levels`` leaves, whatever the size of the table.

    Adds ``path`` (per level the digests to the left and right of the row's own node), ``subroot`` and ``root``, in
    place of columns of the same name.  Repeated rows are leaves of their own; an empty table has no rows and no root.
    """
    kept = [c for c in leaves.columns if c not in ("path", "subroot", "root")]
    rows = leaves.select(F.col(group_col).alias("name"), F.col(order_col).alias("rank"), F.col(leaf_col).alias("node"), F.struct(*kept).alias("row"))
    rows = numbered(stored(rows, spark, "leaves"), spark, "numbered", "name", "rank", "node")
    trees = rows.groupBy(F.col("name").alias("tree_name")).agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    rows = rows.join(trees, F.col("name").eqNullSafe(F.col("tree_name"))).withColumn("position", F.col("number") - F.col("tree"))
    rows = rows.withColumn("block", F.floor(F.col("position") / fanout**levels)).select("tree", "block", "position", "size", "node", "row")
    rows = _climbed(rows, fanout, levels)
    blocks = stored(rows.where(F.col("position") % fanout**levels == 0).select("tree", "block", "node"), spark, "blocks")
    out = rows.join(_rooted(blocks, spark, fanout), ["tree", "block"])
    return out.select("row.*", F.concat("path", "upper").alias("path"), "subroot", "root")
