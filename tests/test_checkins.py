"""Check-in decoding, changelog laws, scaling and the stream jobs, on rows built here."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geotally.operators import changelog, events
from geotally.schemas import TOPIC_RECORD
from geotally.streaming import state

T0 = datetime(2026, 6, 12, tzinfo=timezone.utc)


def record(p, o, sec, key, value):
    return (p, o, T0 + timedelta(seconds=sec), key, value)


def ev(ts_ms, city, style, name="A"):
    return json.dumps({"timestamp": ts_ms, "city_id": city, "city_name": name, "style": style}, separators=(",", ":"))


def test_decode_reasons(spark):
    # Made-up records covering each way a check-in can be invalid.
    rows = [
        record(0, 0, 0, "7", ev(1000, 7, "Gose")),
        record(0, 1, 1, "7", '{"timestamp":1000,"city_id":7,"city_name":"A","sty'),
        record(0, 2, 2, "7", '{"timestamp":1000,"city_id":7,"city_name":"A"}'),
        record(0, 3, 3, "7", '{"timestamp":"1000","city_id":7,"city_name":"A","style":"Gose"}'),
        record(0, 4, 4, "7", '{"timestamp":1000,"city_id":7,"city_name":"A","style":null}'),
        record(0, 5, 5, None, None),
        record(0, 6, 6, "7", '{"style":"Gose","x":1,"city_name":"A","city_id":7,"timestamp":1000.5}'),
        record(0, 7, 7, "8", '{"style":" Gose","extra":[1],"city_name":"\\u00c9","city_id":7,"timestamp":5}'),
        record(0, 8, 8, "7", "[1,2]"),
    ]
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    bad = {r["offset"]: r["reason"] for r in events.quarantined_events(df).collect()}
    assert bad == {1: "malformed", 2: "missing", 3: "type", 4: "missing", 5: "malformed", 6: "type", 8: "malformed"}
    good = {r["offset"]: r for r in events.decode_events(df).collect()}
    assert set(good) == {0, 7}
    assert good[7]["city_name"] == "É" and good[7]["style"] == " Gose" and good[7]["key"] == "8"
    enc = {r["offset"]: r["value"] for r in events.encode_events(events.decode_events(df)).collect()}
    assert enc[7] == '{"timestamp":5,"city_id":7,"city_name":"É","style":" Gose"}'


def test_strict_decode_fails_on_bad_record(spark):
    df = spark.createDataFrame([record(3, 9, 0, "7", "{")], TOPIC_RECORD)
    with pytest.raises(Exception, match="partition 3 offset 9"):
        events.decode_events_strict(df).collect()


def test_allowlist_is_exact(spark):
    df = spark.createDataFrame(
        [record(0, 0, 0, "7", ev(1, 7, "Gose")), record(0, 1, 1, "7", ev(2, 7, "gose")), record(0, 2, 2, "7", ev(3, 7, "Gose "))],
        TOPIC_RECORD,
    )
    allowed = spark.createDataFrame([("Gose",)], "value string")
    kept = [r["offset"] for r in events.filter_allowlist(events.decode_events(df), allowed).collect()]
    assert kept == [0]


def _changelog_of(spark, times, window_ms):
    df = spark.createDataFrame([(7, t) for t in times], "city_id long, event_ms long")
    return sorted((r["time_ms"], r["delta"], r["count"]) for r in changelog.count_changelog(df, window_ms).collect())


def test_changelog_example(spark):
    got = _changelog_of(spark, [0, 5000, 20000], 20000)
    assert [(t, c) for t, _, c in got] == [(0, 1), (5000, 2), (20000, 1), (20000, 2), (25000, 1), (40000, 0)]
    assert [(t, c) for t, _, c in _changelog_of(spark, [0], 10)] == [(0, 1), (10, 0)]


def test_changelog_and_quiet_stretches_join_nothing(spark):
    """A join would bring one row per city and time range together, which can exhaust the memory that holds them."""
    df = spark.createDataFrame([(1, 0), (1, 50_000), (1, 59_000), (1, 200_000), (2, -7)], "city_id long, event_ms long")
    log = changelog.count_changelog(df, 20_000)
    gaps = changelog.quiet_stretches(log)
    assert {tuple(r) for r in gaps.collect()} == {(1, 121_000, 79_000, 2)}
    peaks = changelog.peak_trailing_counts(log)
    assert {tuple(r) for r in peaks.collect()} == {(1, 2, 59_000, 4), (2, 1, -7, 1)}
    for frame in (log, gaps, peaks):
        assert "Join" not in frame._jdf.queryExecution().optimizedPlan().toString()


def test_changelog_buckets_do_not_change_counts(spark):
    times = [i * 7_919 % 50_000_000 for i in range(3000)]
    df = spark.createDataFrame([(i % 3, t) for i, t in enumerate(times)], "city_id long, event_ms long")
    a = sorted(changelog.count_changelog(df, 20_000, bucket_ms=3_600_000).collect())
    b = sorted(changelog.count_changelog(df, 20_000, bucket_ms=10**15).collect())
    c = sorted(changelog.count_changelog(df, 20_000, bucket_ms=60_000).collect())
    d = sorted(changelog.count_changelog(df, 20_000, bucket_ms=1).collect())
    assert a == b == c == d
    assert all(r["count"] >= 0 for r in a)
    last = {}
    for r in sorted(a, key=lambda r: (r["city_id"], r["time_ms"], r["delta"])):
        last[r["city_id"]] = r["count"]
    assert set(last.values()) == {0}


def test_a_range_is_counted_like_the_whole_changelog(spark):
    """Made-up check-ins of three cities, two at one time, whose windows reach into the range or out of it."""
    rows = [(1, 40_000, 1), (1, 59_999, 2), (1, 60_000, 3), (1, 60_000, 4), (1, 119_000, 5), (2, 41_000, 6), (3, 100_000, 7)]
    df = spark.createDataFrame(rows, "city_id long, event_ms long, record long")
    whole = changelog.count_changelog(df).where("time_ms >= 60000 and time_ms < 120000").collect()
    gathered = df.agg(F.collect_set(F.struct("*")).alias("checkins")).select("checkins", F.lit(60_000).alias("start_ms"), F.lit(120_000).alias("end_ms"))
    assert sorted(changelog.changelog_of_range(gathered).collect()) == sorted(whole)


def test_a_record_is_parsed_once(spark):
    df = spark.createDataFrame([record(0, 0, 0, "7", ev(1, 7, "Gose"))], TOPIC_RECORD)
    plan = events.decode_events(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1


def _records(n_cities=4, n=400):
    rows = []
    for i in range(n):
        city = 1 + (i * 7) % n_cities
        t = 1_781_222_400_000 + i * 3_000 + (i % 5) * 700
        rows.append(record(i % 3, i, i * 3, str(city), ev(t, city, "Gose" if i % 4 else "Stout")))
    # A retried record (same key and value, later offset), made up for the test.
    rows.append(record(0, 10_000, n * 3 + 1, rows[10][3], rows[10][4]))
    rows.append(record(1, 10_001, n * 3 + 2, "9", "{broken"))
    return rows


def _land(spark, rows, folder, parts):
    """Append the rows to a landing folder as ``parts`` files, in order."""
    step = len(rows) // parts + 1
    for k in range(parts):
        chunk = rows[k * step : (k + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(folder)


def test_a_busy_city_keeps_sixteen_bytes_a_checkin():
    """Made-up check-ins of two cities; none is final yet, then all are, and they are handed on in parts."""
    n = state.OUTPUT_ROWS

    class City:
        exists = hasTimedOut = False
        now = 0

        def getCurrentWatermarkMs(self):
            return self.now

        def update(self, value):
            self.get, self.exists = value, True

        def setTimeoutTimestamp(self, ms):
            self.timeout = ms

        def remove(self):
            self.exists = False

    city, step = City(), state.make_counter(20_000)
    assert list(step((7,), iter([pd.DataFrame({"city_id": [5] * n + [4], "event_ms": [*range(n, 0, -1), 9]})]), city)) == []
    assert sum(len(part) for part in city.get[1:]) == 16 * (n + 1) and city.timeout == 1
    city.now, city.hasTimedOut = 10**9, True
    parts = list(step((7,), iter([]), city))
    assert [len(part) for part in parts] == [n, n, 2] and not city.exists
    log = pd.concat(parts)
    assert log[log["city_id"] == 4].values.tolist() == [[4, 9, 1, 1], [4, 20_009, -1, 0]]
    log = log[log["city_id"] == 5]
    assert log["time_ms"].is_monotonic_increasing and log["count"].max() == 20_000 and log["count"].iloc[-1] == 0
    assert (log["count"].diff().iloc[1:] == log["delta"].iloc[1:]).all()


def test_text_after_a_json_value_is_malformed(spark):
    """Made-up records: one object alone is valid, anything beside it is not."""
    from geotally.functions import json_fields

    texts = ['{"a": 1}', ' {"a": 1} ', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1}]', "", None, '{"a": ']
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    found = rows.select("k", json_fields.is_object(json_fields.parse(rows.t)).alias("ok")).collect()
    assert {r.k for r in found if r.ok} == {0, 1}


def test_event_time_after_the_year_9999(spark):
    # Made-up check-ins: one in the year 10000, one beyond what a timestamp can hold.
    rows = [
        (0, n, None, "1", f'{{"timestamp": {ms}, "city_id": 1, "city_name": "A", "style": "IPA"}}')
        for n, ms in enumerate([253_402_300_800_000, 2**63 - 1])
    ]
    got = events.decode_events(spark.createDataFrame(rows, TOPIC_RECORD)).orderBy("offset")
    assert [r[0] for r in got.selectExpr("unix_millis(event_time)").collect()] == [253_402_300_800_000, None]
