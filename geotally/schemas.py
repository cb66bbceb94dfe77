"""Declared schemas of the inputs and the shared shapes of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
LINE = T.ArrayType(POINT)

ENTITY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("lat", T.DecimalType(9, 7)),
        T.StructField("lon", T.DecimalType(10, 7)),
        T.StructField("nds", T.ArrayType(T.StructType([T.StructField("ref", T.LongType())]))),
        T.StructField(
            "members",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("ref", T.LongType()),
                        T.StructField("role", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("version", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The seven columns the jobs read from an extract.
ENTITY_COLUMNS = ["id", "type", "tags", "lat", "lon", "nds", "members"]

TOPIC_RECORD = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

FEATURE_ROW = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("feature", T.StringType()),
    ]
)

ALLOWLIST_ROW = T.StructType([T.StructField("line", T.StringType())])

CHANGELOG = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("time_ms", T.LongType()),
        T.StructField("delta", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)
