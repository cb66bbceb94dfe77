"""Writing results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_result(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Write a result, replacing any earlier one at ``path``."""
    df.write.mode("overwrite").format(format).save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Write a result (replacing an earlier one) and return the stored table."""
    write_result(df, path, format)
    return spark.read.format(format).load(path)


def complete_versions(spark: SparkSession, root: str, table: str = "") -> list[int]:
    """Numbers of the folders ``v=<number>`` under ``root`` in which ``table`` was written to its end, in order."""
    return [n for n, done in _versions(spark, root, table) if done]


def publish_version(spark: SparkSession, df: DataFrame, root: str, table: str) -> str:
    """Write a table as the next version under ``root`` and return that version's folder.

    Readers take the latest complete version, so a new table replaces the earlier one in the moment in which it is
    finished, and a write that fails leaves the earlier one in place.  Of two writers at once, one fails.
    """
    folder = f"{root.rstrip('/')}/v={max((n for n, _ in _versions(spark, root, table)), default=0) + 1}"
    df.write.mode("error").parquet(f"{folder}/{table}")
    return folder


def latest_version(spark: SparkSession, root: str, table: str) -> str:
    """The folder of the latest complete version of a table under ``root``."""
    found = complete_versions(spark, root, table)
    if not found:
        raise FileNotFoundError(f"no complete version of {table} in {root}")
    return f"{root.rstrip('/')}/v={found[-1]}"


def _versions(spark: SparkSession, root: str, table: str) -> list[tuple[int, bool]]:
    """The number of each version folder and whether its table is complete."""
    place = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return []
    folders = [s.getPath() for s in files.listStatus(place) if s.getPath().getName().startswith("v=")]
    mark = f"/{table}/_SUCCESS" if table else "/_SUCCESS"
    return sorted((int(f.getName()[2:]), files.exists(f.suffix(mark))) for f in folders)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows of a batch result."""
    df.show(n, truncate=False)
