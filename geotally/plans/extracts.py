"""Jobs that prepare map extracts for the region counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geotally.session import table_path
from geotally.sources import entities
from geotally.sources.results import publish_version


def merge_extracts(spark: SparkSession, extracts: Sequence[str], output: str, format: str = "orc") -> DataFrame:
    """Merge overlapping extracts into one table of current entities, replacing an earlier one.

    ``extracts`` are folders of ORC (or other) files; where two hold the same version of an entity, the first one counts.
    The table becomes the next version under ``output``.  Each version is a tables folder that all region jobs can
    read: ``regions.count_by_polygon(spark, latest_version(spark, output, "osm_entities.parquet"))``.
    """
    merged = entities.merge_extracts([entities.scan_entities(spark, path, format) for path in extracts])
    folder = publish_version(spark, merged, output, "osm_entities.parquet")
    return entities.scan_entities(spark, table_path(folder, "osm_entities"))
