"""Topic records: keyed string records with partition, offset and broker time.

A topic is read either from a stored table of captured records (batch) or as a
stream.  The stream reader takes a broker (``format="kafka"``) or a folder of
record files in the same five-column layout (``format="parquet"`` and friends);
the Kafka connector must be on the classpath for the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.schemas import TOPIC_RECORD

RECORD_COLUMNS = TOPIC_RECORD.fieldNames()


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Captured topic records as a batch table, with the declared five-column schema."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def read_keyed_stream(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to a topic as a stream of (partition, offset, ts, key, value).

    With ``format="kafka"`` the options are passed to the connector (``subscribe``,
    ``kafka.bootstrap.servers``...) and key and value are cast to strings.
    Otherwise ``path`` is a folder of record files with the declared schema; the
    source logs which files it has read in the query checkpoint, so a restart
    neither skips nor repeats records.
    """
    reader = spark.readStream.format(format)
    for k, v in options.items():
        reader = reader.option(k, v)
    if format == "kafka":
        raw = reader.load()
        return raw.select(
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("long").alias("offset"),
            F.col("timestamp").alias("ts"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
        )
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(TOPIC_RECORD).load(path)


def keyed_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """Shape rows into the (key, value) string pair a topic sink takes."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def write_keyed_stream(
    df: DataFrame,
    checkpoint: str,
    format: str = "parquet",
    path: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    **options: str,
):
    """Publish a streaming frame of (key, value) records and return the running query.

    ``format="kafka"`` writes to a topic (``topic`` option); any file format writes
    the records to ``path``.  The checkpoint makes the sink exactly-once for file
    formats and at-least-once for a broker, as Spark guarantees.
    """
    writer = df.writeStream.format(format).option("checkpointLocation", checkpoint).outputMode("append")
    if path is not None and format != "kafka":
        writer = writer.option("path", path)
    for k, v in options.items():
        writer = writer.option(k, v)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
