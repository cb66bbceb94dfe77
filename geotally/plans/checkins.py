"""Batch jobs over captured check-in records and count updates.

Each job takes ``(spark, tables)``: the folder holding ``checkin_stream``,
``count_updates``, ``style_allowlist`` and ``city_features`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.operators import changelog as C
from geotally.operators import events as E
from geotally.operators.ranking import top_k
from geotally.session import table_path
from geotally.sources.allowlist import read_allowlist as _allowlist
from geotally.sources.topics import read_topic_table

# 2026-06-12 12:00:00 UTC, the instant the default live question asks about.
DEFAULT_AT_MS = 1_781_265_600_000


def _checkin_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic_table(spark, table_path(tables, "checkin_stream"))


def _update_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic_table(spark, table_path(tables, "count_updates"))


def _allowed(spark: SparkSession, tables: str) -> DataFrame:
    return _allowlist(spark, table_path(tables, "style_allowlist"))


def accepted(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded, allowed check-ins with retries counted once."""
    return E.accepted_checkins(_checkin_records(spark, tables), _allowed(spark, tables))


def read_allowlist(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct allow-list lines exactly as stored."""
    return _allowed(spark, tables)


def decode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Valid check-ins, typed."""
    return E.decode_events(_checkin_records(spark, tables))


def decode_events_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Valid check-ins; the job fails on any invalid record."""
    return E.decode_events_strict(_checkin_records(spark, tables))


def quarantined_events(spark: SparkSession, tables: str) -> DataFrame:
    """Check-in records that do not decode, with the reason."""
    return E.quarantined_events(_checkin_records(spark, tables))


def encode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Valid check-ins re-encoded as keyed canonical JSON."""
    return E.encode_events(E.decode_events(_checkin_records(spark, tables)))


def filter_allowlist(spark: SparkSession, tables: str) -> DataFrame:
    """Valid check-ins whose style is on the allow-list exactly."""
    ev = E.decode_events(_checkin_records(spark, tables))
    return E.filter_allowlist(ev, _allowed(spark, tables)).select("partition", "offset", "city_id", "style")


def count_changelog(spark: SparkSession, tables: str, window_ms: int = C.WINDOW_MS) -> DataFrame:
    """Full trailing-window changelog of the stored check-ins."""
    return C.count_changelog(accepted(spark, tables), window_ms)


def window_counts_at(
    spark: SparkSession, tables: str, at_ms: int = DEFAULT_AT_MS, window_ms: int = C.WINDOW_MS
) -> DataFrame:
    """Check-ins per city in the window ending at one instant."""
    inside = E.accepted_checkins(_checkin_records(spark, tables), _allowed(spark, tables), C.in_window(at_ms, window_ms))
    return C.window_counts_at(inside, at_ms, window_ms)


def peak_trailing_counts(spark: SparkSession, tables: str, window_ms: int = C.WINDOW_MS) -> DataFrame:
    """Each city's highest trailing count and when it was first reached."""
    return C.peak_trailing_counts(C.count_changelog(accepted(spark, tables), window_ms))


def checkins_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted check-ins per city over the whole stream."""
    return C.checkins_per_city(accepted(spark, tables))


def late_checkins(spark: SparkSession, tables: str, lateness_ms: int = 600_000) -> DataFrame:
    """Accepted check-ins arriving more than ten minutes behind the event time already seen."""
    return C.late_checkins(accepted(spark, tables), lateness_ms)


def decode_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Valid count updates."""
    return E.decode_updates(_update_records(spark, tables))


def rejected_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Skipped count-update records with the reason."""
    return E.rejected_updates(_update_records(spark, tables))


def top_checkin_cities(spark: SparkSession, tables: str, k: int = 25) -> DataFrame:
    """The cities with the most accepted check-ins, named from the gazetteer."""
    from geotally.operators import cities

    counts = C.checkins_per_city(accepted(spark, tables)).select("city_id", "checkins")
    names = cities.latest_names(cities.city_dimension(cities.features_table(spark, tables)))
    ranked = counts.join(names, "city_id", "left").select("city_id", "name", "checkins")
    return top_k(ranked, "city_id", k, count="checkins")




def style_mix_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per city and allowed style: accepted check-ins and their share of the city's total.

    Counts are combined map-side per (city, style); the per-city total then
    runs over one row per style of the city, so a city holding most check-ins
    never gathers its raw rows in one task.
    """
    per = accepted(spark, tables).groupBy("city_id", "style").agg(F.count("*").alias("checkins"))
    total = F.sum("checkins").over(Window.partitionBy("city_id"))
    out = per.select("city_id", "style", "checkins", (F.col("checkins") / total).alias("share"))
    return out.orderBy("city_id", F.col("checkins").desc(), "style")


def checkin_session_gaps(spark: SparkSession, tables: str, window_ms: int = C.WINDOW_MS) -> DataFrame:
    """Per city, the longest quiet stretch of the trailing-window count: at 0 from one check-in's expiry to the next."""
    return C.quiet_stretches(C.count_changelog(accepted(spark, tables), window_ms))


def update_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Count updates that don't follow from the one before: signs of lost or repeated messages."""
    return C.update_gaps(E.decode_updates(_update_records(spark, tables)))


def style_near_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Check-ins lost only because their style and the allow-list line are spelt differently."""
    return E.style_near_misses(_checkin_records(spark, tables), _allowed(spark, tables))
