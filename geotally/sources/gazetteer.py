"""City gazetteers delivered as GeoJSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_name() -> Column:
    """The name of the file that a row comes from; Spark gives it as part of a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """The features of every document at ``path``: ``file``, ``pos`` (index in the document) and the parsed feature ``_v``.

    Each file is one FeatureCollection, laid out in any way; anything else, an empty file included, is an error that
    names the file.  One task reads a document, so large gazetteers should come in several.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    for file in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder):
        if file.isFile() and file.getLen() == 0 and file.getPath().getName()[0] not in "_.":  # Spark passes over such files
            raise ValueError(f"{file.getPath().getName()} is not a GeoJSON FeatureCollection")
    documents = spark.read.schema("type string, features array<variant>").option("multiLine", True).json(path)
    wrong = F.raise_error(F.concat(file_name(), F.lit(" is not a GeoJSON FeatureCollection"))).cast("array<variant>")
    features = F.when((F.col("type") == "FeatureCollection") & F.col("features").isNotNull(), F.col("features")).otherwise(wrong)
    return documents.select(file_name().alias("file"), F.posexplode(features).alias("pos", "_v"))
