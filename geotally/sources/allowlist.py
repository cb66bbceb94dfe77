"""Allow-lists: one accepted value per line, exactly as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.schemas import ALLOWLIST_ROW


def read_allowlist(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Distinct lines of an allow-list as ``value``, with no trimming or case change.

    ``text=True`` reads a plain text file (``spark.read.text`` keeps a byte-order
    mark and carriage returns inside the line); otherwise ``path`` is a table
    with one ``line`` column.  Repeated lines give one row.
    """
    if text:
        lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value"))
    else:
        lines = spark.read.schema(ALLOWLIST_ROW).parquet(path).select(F.col("line").alias("value"))
    return lines.where(F.col("value").isNotNull()).distinct()
