"""Scanning a map extract and reducing it to current entities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.schemas import ENTITY, ENTITY_COLUMNS


def scan_entities(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """All nine stored columns of an extract in Parquet or ORC files, read with the declared schema.

    The schema is declared, not inferred, so a file with other column types
    fails at scan time.  A missing path raises immediately.
    """
    return spark.read.schema(ENTITY).format(format).load(path)


def read_entities(spark: SparkSession, path: str) -> DataFrame:
    """The seven columns the jobs use, every stored row unchanged (copies and old versions included)."""
    return scan_entities(spark, path).select(*ENTITY_COLUMNS)


def latest(rows: DataFrame) -> DataFrame:
    """Keep the newest version of each (type, id); the other columns come from that row.

    Rows equal in type, id and version are copies, so any of them may be kept.
    ``max_by`` aggregates partially before the shuffle, so a heavily repeated
    entity is combined map-side instead of landing whole in one task.
    """
    payload = [c for c in rows.columns if c not in ("type", "id")]
    order = F.coalesce(F.col("version"), F.lit(-(2**31)))
    agg = rows.where(F.col("id").isNotNull() & F.col("type").isNotNull()).groupBy("type", "id")
    if not payload:
        return agg.agg().select("id", "type")
    picked = agg.agg(F.max_by(F.struct(*payload), order).alias("_e"))
    return picked.select("id", "type", *[F.col(f"_e.{c}").alias(c) for c in payload])


def latest_entity_versions(entities: DataFrame) -> DataFrame:
    """Current entities: one row per (type, id) with all columns of its newest version."""
    return latest(entities).select(*ENTITY.fieldNames())


def merge_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Current entities over several overlapping extracts, all nine columns.

    Of each (type, id) the highest version is kept, a null version being the lowest.  Where several extracts hold it,
    the row comes from the first of them.  Versions are compared before the shuffle, so an entity that many extracts
    repeat sends one row per task.
    """
    payload = [c for c in ENTITY.fieldNames() if c not in ("type", "id")]
    ranked = [e.select(*ENTITY.fieldNames(), F.lit(-k).alias("_rank")) for k, e in enumerate(extracts)]
    rows = reduce(DataFrame.unionByName, ranked).where(F.col("id").isNotNull() & F.col("type").isNotNull())
    newest = F.max_by(F.struct(*payload), F.struct(F.col("version").isNotNull(), "version", "_rank"))
    picked = rows.groupBy("type", "id").agg(newest.alias("_e")).select("type", "id", "_e.*")
    return picked.select(*ENTITY.fieldNames())


def of_type(entities: DataFrame, kind: str, columns: Iterable[str | Column]) -> DataFrame:
    """Rows of one entity type with the named columns (the type filter reaches the scan).

    ``columns`` may hold expressions, for instance a tag map cut down to the
    keys a job reads, so that wide values never enter the shuffle.
    """
    cols: list[str | Column] = ["id", "type", "version"]
    cols += [c for c in columns if not (isinstance(c, str) and c in ("id", "type", "version"))]
    return entities.where(F.col("type") == kind).select(*cols)


def current_of_type(
    entities: DataFrame,
    kind: str,
    columns: Iterable[str | Column],
    candidates: Column | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Current entities of one type, optionally restricted before the shuffle.

    ``ids`` (a one-column ``id`` frame) keeps only those entities; ``candidates``
    is a predicate the newest version must satisfy.  Both restrictions are
    applied to whole (type, id) groups *before* deduplication, so only the
    few relevant entities are shuffled: a predicate first selects the ids that
    have any matching version, then the newest version of those ids is checked
    again.  The id sets are joined without hints; adaptive execution
    broadcasts them when their measured size is small and sort-merges otherwise.
    """
    rows = of_type(entities, kind, columns)
    if ids is not None:
        rows = rows.join(ids.select("id").distinct(), "id", "left_semi")
    if candidates is not None:
        hit = rows.where(candidates).select("id").distinct()
        rows = rows.join(hit, "id", "left_semi")
    current = latest(rows)
    if candidates is not None:
        current = current.where(candidates)
    return current
