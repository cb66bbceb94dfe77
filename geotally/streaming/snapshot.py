"""A table of each city's current count, kept up to date from the update stream.

Every micro-batch is merged into the table in ``foreachBatch``: the batch's
valid updates are reduced to the last one per city by (ts, partition,
offset), combined with the stored rows by the same order, and the table is
rewritten as a new version named after the batch id.  A city whose latest
count is 0 is kept as a tombstone in the stored version, so that an older
update arriving later cannot bring it back, and is hidden from the
snapshot.  Re-running a batch after a failure rewrites the same version, so
the merge is idempotent; invalid records of each batch are written next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators import events as E
from geotally.sources.results import complete_versions
from geotally.sources.topics import read_keyed_stream

STORED = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def _stored(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    vs = [v for v in complete_versions(spark, table) if before is None or v < before]
    if not vs:
        return None
    return spark.read.schema(STORED).parquet(f"{table.rstrip('/')}/v={vs[-1]}")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch of raw update records into the versioned table."""
    batch = batch.persist()
    try:
        valid = E.decode_updates(batch).select("city_id", "count", "partition", "offset", "ts")
        previous = _stored(spark, table, before=batch_id)
        rows = valid if previous is None else previous.unionByName(valid)
        last = F.max_by(F.struct("count", "partition", "offset", "ts"), F.struct("ts", "partition", "offset"))
        merged = rows.groupBy("city_id").agg(last.alias("_l")).select("city_id", "_l.*")
        merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/v={batch_id}")
        E.rejected_updates(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}_rejected/batch={batch_id}")
    finally:
        batch.unpersist()


def snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The current snapshot: ``city_id, count, partition, offset`` of cities whose count is above 0."""
    cur = _stored(spark, table)
    if cur is None:
        return spark.createDataFrame([], STORED).select("city_id", "count", "partition", "offset")
    return cur.where(F.col("count") > 0).select("city_id", "count", "partition", "offset")


def start_latest_counts(
    spark: SparkSession,
    source: str,
    work: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
    **source_options: str,
):
    """Start the snapshot job; the table lives at ``<work>/snapshot``, progress at ``<work>/checkpoint``."""
    w = work.rstrip("/")
    table = f"{w}/snapshot"
    records = read_keyed_stream(spark, source, source_format, max_files_per_trigger, **source_options)
    return (
        records.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, table))
        .option("checkpointLocation", f"{w}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_latest_counts(spark: SparkSession, source: str, work: str, **kwargs) -> DataFrame:
    """Process everything available and return the snapshot."""
    start_latest_counts(spark, source, work, **kwargs).awaitTermination()
    return snapshot(spark, f"{work.rstrip('/')}/snapshot")


def rejected(spark: SparkSession, work: str) -> DataFrame:
    """Invalid update records reported by the snapshot job."""
    return spark.read.parquet(f"{work.rstrip('/')}/snapshot_rejected")
