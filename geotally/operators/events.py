"""Check-in and count-update records: decode, quarantine, filter, deduplicate, encode.

Records carry JSON text in ``value``.  Validity is decided on the parsed
variant's JSON types (see ``geotally.functions.json_fields``): an integer field
must be a JSON integer within the long range, a text field a JSON string.
Invalid records are never silently lost: they are returned with a reason.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.functions import json_fields as J
from geotally.functions.staging import with_computed

EVENT_LONGS = ["timestamp", "city_id"]
EVENT_STRINGS = ["city_name", "style"]
UPDATE_LONGS = ["city_id", "count"]

# The instants a timestamp can hold, in milliseconds: it counts microseconds in 64 bits.
MAX_EVENT_MS = (2**63 - 1) // 1000
MIN_EVENT_MS = -MAX_EVENT_MS


def _typed(records: DataFrame, longs: list[str], strings: list[str]) -> DataFrame:
    """Parse ``value`` once and read its JSON type once; that of each field only if the object isn't a plain one.

    The parsed variant and the type names are produced by one-row generators,
    which the optimizer does not inline into later filters; otherwise each
    reference to a validity column would parse the record again.
    """
    parsed = J.with_parsed(records, "value", "_v")
    v = F.col("_v")
    whole = with_computed(parsed, "_t", F.schema_of_variant(v))
    other = ~F.coalesce(F.col("_t") == _plain(longs, strings), F.lit(False))
    types = [F.when(other, J.json_type(v, f"$.{f}")).alias(f"_t_{f}") for f in longs + strings]
    return whole.select("*", F.inline(F.array(F.struct(*types))))


def _plain(longs: list[str], strings: list[str]) -> str:
    """The JSON type of an object that has exactly these fields, all valid."""
    types = dict.fromkeys(longs, "BIGINT") | dict.fromkeys(strings, "STRING")
    return f"OBJECT<{', '.join(f'{name}: {types[name]}' for name in sorted(types))}>"


def _reason(longs: list[str], strings: list[str]) -> Column:
    missing = None
    for f in longs + strings:
        t = F.col(f"_t_{f}")
        m = t.isNull() | (t == "VOID")
        missing = m if missing is None else (missing | m)
    wrong = None
    for f in longs:
        w = F.coalesce(F.col(f"_t_{f}") != "BIGINT", F.lit(True))
        wrong = w if wrong is None else (wrong | w)
    for f in strings:
        w = F.coalesce(F.col(f"_t_{f}") != "STRING", F.lit(True))
        wrong = w if wrong is None else (wrong | w)
    is_obj = F.coalesce(F.col("_t").startswith("OBJECT"), F.lit(False))
    return (
        F.when(F.col("_t") == _plain(longs, strings), F.lit(None))
        .when(F.col("value").isNull() | ~is_obj, F.lit("malformed"))
        .when(missing, F.lit("missing"))
        .when(wrong, F.lit("type"))
    )


def classify_events(records: DataFrame) -> DataFrame:
    """Records with ``reason`` (NULL when valid) and the decoded fields."""
    typed = _typed(records, EVENT_LONGS, EVENT_STRINGS)
    v = F.col("_v")
    out = typed.select(
        *records.columns,
        _reason(EVENT_LONGS, EVENT_STRINGS).alias("reason"),
        J.get_long(v, "$.timestamp").alias("event_ms"),
        J.get_long(v, "$.city_id").alias("city_id"),
        J.get_string(v, "$.city_name").alias("city_name"),
        J.get_string(v, "$.style").alias("style"),
    )
    in_range = F.col("event_ms").between(MIN_EVENT_MS, MAX_EVENT_MS)
    return out.withColumn("event_time", F.when(in_range, F.timestamp_millis(F.col("event_ms"))))


EVENT_COLUMNS = ["partition", "offset", "ts", "key", "event_ms", "event_time", "city_id", "city_name", "style"]


def decode_events(records: DataFrame) -> DataFrame:
    """Valid check-ins, retried copies included, fields exactly as decoded."""
    return classify_events(records).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def quarantined_events(records: DataFrame) -> DataFrame:
    """Records that do not decode, as stored, with ``malformed``, ``missing`` or ``type``."""
    c = classify_events(records)
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "ts", "key", "value", "reason")


def decode_events_strict(records: DataFrame) -> DataFrame:
    """Valid check-ins, failing the job on the first invalid record (naming its partition and offset)."""
    c = classify_events(records)
    message = F.concat(
        F.lit("invalid check-in record at partition "),
        F.col("partition").cast("string"),
        F.lit(" offset "),
        F.col("offset").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    guard = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return c.where(guard).select(*EVENT_COLUMNS)


def encode_events(events: DataFrame) -> DataFrame:
    """Keyed compact JSON in the canonical field order: ``key`` = city id, ``value`` = JSON text."""
    body = F.to_json(
        F.struct(
            F.col("event_ms").alias("timestamp"),
            F.col("city_id").alias("city_id"),
            F.col("city_name").alias("city_name"),
            F.col("style").alias("style"),
        )
    )
    return events.select("partition", "offset", F.col("city_id").cast("string").alias("key"), body.alias("value"))


def filter_allowlist(df: DataFrame, allowed: DataFrame, column: str = "style") -> DataFrame:
    """Rows whose ``column`` equals some allowed ``value`` exactly (no trimming or case folding)."""
    side = allowed.select(F.col("value").alias("_allowed")).distinct()
    return df.join(side, F.col(column) == F.col("_allowed"), "left_semi")


@F.pandas_udf(T.StringType())
def plain_form(texts: pd.Series) -> pd.Series:
    """Texts without byte-order marks and outer blanks, in small letters and composed Unicode form; null stays null."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.replace("\ufeff", "").strip(" \t\r\n").lower()), na_action="ignore")


def style_near_misses(records: DataFrame, allowed: DataFrame) -> DataFrame:
    """Rejected styles that differ from an allow-list line only in spelling: ``style, line, checkins``.

    Retried records count once.  Of several such lines the first in code-point order is named.  Only distinct
    spellings are put into their plain form, so Python sees few rows however many check-ins there are.
    """
    valid = classify_events(records.select("key", "value").distinct()).where(F.col("reason").isNull())
    counts = valid.groupBy("style").agg(F.count("*").alias("checkins"))
    rejected = counts.join(allowed.select(F.col("value").alias("style")), "style", "left_anti").withColumn("plain", plain_form("style"))
    lines = allowed.withColumn("plain", plain_form("value")).where("plain != ''").groupBy("plain").agg(F.min("value").alias("line"))
    return rejected.join(lines, "plain").select("style", "line", "checkins")


def dedupe_retries(df: DataFrame) -> DataFrame:
    """One row per (key, value): the first by (ts, partition, offset); null keys are equal."""
    cols = [c for c in df.columns if c not in ("key", "value")]
    first = F.min_by(F.struct(*cols), F.struct("ts", "partition", "offset"))
    return df.groupBy("key", "value").agg(first.alias("_r")).select("key", "value", "_r.*")


def accepted_checkins(records: DataFrame, allowed: DataFrame, inside: Column | None = None) -> DataFrame:
    """Decoded check-ins on the allow-list, each retried record counted once.

    Retries are matched before their JSON is parsed, which shuffles the short raw
    records and parses each of them once.  ``inside`` is a condition on decoded
    fields; since retries share these, it is applied before they are matched, and
    only what it keeps is shuffled.
    Output columns: ``key, value, partition, offset, ts, event_ms, event_time, city_id, city_name, style``.
    """
    columns = ["key", "value", "partition", "offset", "ts"]
    once = dedupe_retries(records.select(columns)) if inside is None else records
    c = classify_events(once).where(F.col("reason").isNull())
    kept = filter_allowlist(c if inside is None else c.where(inside), allowed)
    kept = kept.select(*columns, "event_ms", "event_time", "city_id", "city_name", "style")
    return kept if inside is None else dedupe_retries(kept)


def classify_updates(records: DataFrame) -> DataFrame:
    """Count-update records with ``reason`` (NULL when valid) and the decoded fields."""
    typed = _typed(records, UPDATE_LONGS, [])
    v = F.col("_v")
    base = _reason(UPDATE_LONGS, [])
    decoded = typed.select(*records.columns, base.alias("_base"), J.get_long(v, "$.city_id").alias("city_id"), J.get_long(v, "$.count").alias("count"))
    reason = F.when(F.col("_base").isNotNull(), F.col("_base")).when((F.col("city_id") < 0) | (F.col("count") < 0), F.lit("negative"))
    return decoded.select(*records.columns, reason.alias("reason"), "city_id", "count")


def decode_updates(records: DataFrame) -> DataFrame:
    """Valid updates (two unsigned integers), retried copies included."""
    return classify_updates(records).where(F.col("reason").isNull()).select("partition", "offset", "ts", "city_id", "count")


def rejected_updates(records: DataFrame) -> DataFrame:
    """Skipped update records as stored, with ``malformed``, ``missing``, ``type`` or ``negative``."""
    c = classify_updates(records)
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "ts", "key", "value", "reason")


def encode_updates(updates: DataFrame) -> DataFrame:
    """Keyed compact JSON ``{"city_id", "count"}`` records, keyed by the city id."""
    body = F.to_json(F.struct(F.col("city_id").alias("city_id"), F.col("count").alias("count")))
    return updates.select(F.col("city_id").cast("string").alias("key"), body.alias("value"))
