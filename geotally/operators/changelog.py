"""Trailing-window count changelogs and the batch views derived from them.

An accepted check-in of city ``c`` at event time ``t`` adds 1 at ``t`` and
removes it at ``t + W``; the window at time ``T`` is ``(T - W, T]``.  Per city,
updates are ordered by time with the removal first at equal times, and the
count is the running total after each.

A city's updates are cut into time ranges at least one window wide.  The count
within a range depends only on the check-ins of that range and on those of the
range before whose window reaches into it, so each range is counted alone: a
city holding a large share of all check-ins spreads over many tasks, and no
totals have to be brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.functions.staging import with_computed

WINDOW_MS = 20_000
# Width of the time ranges a city's updates are split into for the running total;
# a range's rows are ordered in one task, so this bounds the work of a burst.
BUCKET_MS = 60_000


def count_changelog(checkins: DataFrame, window_ms: int = WINDOW_MS, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The full changelog ``city_id, time_ms, delta, count`` of a stored set of check-ins.

    A check-in has no removal if no long can hold that time.
    """
    start, end = F.col("event_ms"), F.try_add("event_ms", F.lit(window_ms))
    here, there = time_range(start, window_ms, bucket_ms), time_range(F.coalesce(end, F.lit(2**63 - 1)), window_ms, bucket_ms)

    def update(at: Column, time_ms: Column, delta: int, standing: bool) -> Column:
        return F.struct(at.alias("_b"), time_ms.alias("time_ms"), F.lit(delta).alias("delta"), F.lit(standing).alias("_standing"))

    updates = F.array(
        update(here, start, 1, False),
        F.when(end.isNotNull(), update(there, end, -1, False)),
        F.when(there > here, update(there, start, 1, True)),  # counts in the next range from its start, but isn't an update there
    )
    dealt = checkins.select("city_id", F.explode(updates).alias("u")).where("u.time_ms is not null").select("city_id", "u.*")
    order = Window.partitionBy("city_id", "_b").orderBy(F.desc("_standing"), "time_ms", "delta")
    counted = dealt.withColumn("count", F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return counted.where(~F.col("_standing")).select("city_id", "time_ms", "delta", "count")


def changelog_of_range(ranges: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """The changelog rows at ``start_ms <= time_ms < end_ms``, from all check-ins that count somewhere in that range.

    ``ranges`` holds ``checkins, start_ms, end_ms``: an array of distinct structs that begin with ``city_id, event_ms``.
    Of the updates in order, the ``i``-th (from 0) is the arrival or removal of the ``n``-th check-in, so ``n`` others
    of its kind and ``i - n`` of the other kind came before it.  A city's updates sum up to 0 before the next city's.
    """
    ordered = with_computed(ranges, "_c", F.sort_array("checkins"))

    def updates(delta: int, after_ms: int) -> Column:
        def update(c: Column, n: Column) -> Column:
            time_ms = (c["event_ms"] + after_ms).alias("time_ms")
            return F.struct(c["city_id"].alias("city_id"), time_ms, F.lit(delta).alias("delta"), n.alias("n"))

        return F.transform("_c", update)

    both = with_computed(ordered, "_u", F.sort_array(F.concat(updates(1, 0), updates(-1, window_ms))))
    rows = both.select("start_ms", "end_ms", F.posexplode("_u").alias("i", "u")).where("u.time_ms >= start_ms and u.time_ms < end_ms")
    count = F.col("u.delta") * (2 * F.col("u.n") + 1 - F.col("i"))
    return rows.select("u.city_id", "u.time_ms", "u.delta", count.cast("long").alias("count"))


def time_range(time_ms: Column, window_ms: int = WINDOW_MS, bucket_ms: int = BUCKET_MS) -> Column:
    """Number of the time range that holds ``time_ms``; a range is at least as wide as the window, the one around 0 twice."""
    return F.call_function("div", time_ms, F.lit(max(window_ms, bucket_ms)).cast("long"))


def window_counts_at(checkins: DataFrame, at_ms: int, window_ms: int = WINDOW_MS) -> DataFrame:
    """Check-ins per city in ``(at_ms - window_ms, at_ms]``; cities with none are absent."""
    return checkins.where(in_window(at_ms, window_ms)).groupBy("city_id").agg(F.count("*").alias("count"))


def in_window(at_ms: int, window_ms: int = WINDOW_MS) -> Column:
    """Whether a check-in counts at ``at_ms``."""
    return (F.col("event_ms") > at_ms - window_ms) & (F.col("event_ms") <= at_ms)


def peak_trailing_counts(changelog: DataFrame) -> DataFrame:
    """Per city: the highest count, the first time it was reached, and the number of check-ins."""
    best = F.min_by(F.struct((-F.col("count")).alias("nc"), F.col("time_ms").alias("t")), F.struct(-F.col("count"), F.col("time_ms")))
    g = changelog.groupBy("city_id").agg(best.alias("_b"), F.sum((F.col("delta") == 1).cast("long")).alias("checkins"))
    return g.select("city_id", (-F.col("_b.nc")).alias("peak"), F.col("_b.t").alias("first_time_ms"), "checkins")


def checkins_per_city(checkins: DataFrame) -> DataFrame:
    """Check-ins per city with first and last event time and distinct styles."""
    return checkins.groupBy("city_id").agg(
        F.count("*").alias("checkins"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
        F.countDistinct("style").alias("styles"),
    )


def with_prior_max(checkins: DataFrame, start_ms: int | None = None, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add ``prior_max``, the greatest ``event_ms`` seen earlier in arrival order, ``start_ms`` included; null for none.

    Arrival order is (ts, partition, offset).  The running maximum is a
    parallel prefix scan: maxima per arrival-time bucket are prefix-combined
    (one row per bucket), then each bucket scans its own rows.
    """
    arrival = F.struct("ts", "partition", "offset")
    b = checkins.withColumn("_b", F.coalesce(F.floor(F.unix_millis(F.col("ts")) / bucket_ms), F.lit(-(2**62))))
    maxima = b.groupBy("_b").agg(F.max("event_ms").alias("_m"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    base = maxima.select("_b", F.max("_m").over(before).alias("_prev"))
    within = Window.partitionBy("_b").orderBy(arrival.alias("_a")).rowsBetween(Window.unboundedPreceding, -1)
    scanned = b.withColumn("_in", F.max("event_ms").over(within)).join(base, "_b")
    prior = F.greatest(F.col("_prev"), F.col("_in"), F.lit(start_ms).cast("long"))
    return scanned.withColumn("prior_max", prior).drop("_b", "_in", "_prev")


def late_checkins(checkins: DataFrame, lateness_ms: int = 600_000) -> DataFrame:
    """Check-ins whose event time is more than ``lateness_ms`` behind the greatest seen earlier in arrival order."""
    late = with_prior_max(checkins).where(F.col("event_ms") < F.col("prior_max") - lateness_ms)
    return late.select("partition", "offset", "city_id", "event_ms", (F.col("prior_max") - F.col("event_ms")).alias("lag_ms"))


def quiet_stretches(changelog: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per city: the longest stretch at count 0 between two check-ins, when it began, and how many there were.

    A stretch starts at an update that brings the count to 0 and ends at the
    city's next update (always a check-in).  The next update is found in two
    levels: within each (city, time range) by an ordered window, and for a
    range's last update among the first updates of the city's ranges.  Only
    these and the updates to 0, at most one per window, are ordered per city.
    Cities whose count never returns to 0 before a later check-in are absent.
    """
    order = ["time_ms", "delta", F.col("count") * F.col("delta")]
    within = Window.partitionBy("city_id", "_b").orderBy(*order)
    b = changelog.withColumn("_b", F.floor(F.col("time_ms") / bucket_ms))
    near = b.withColumn("_next", F.lead("time_ms").over(within)).withColumn("_first", F.lag("time_ms").over(within).isNull())
    passed = near.where(F.col("_first") | (F.col("count") == 0))
    after = F.lead("time_ms").over(Window.partitionBy("city_id").orderBy(*order))
    ends = passed.withColumn("_end", F.coalesce("_next", after)).where(F.col("count") == 0)
    gaps = ends.select("city_id", F.col("time_ms").alias("start_ms"), (F.col("_end") - F.col("time_ms")).alias("gap_ms")).where(
        F.col("gap_ms") > 0
    )
    best = F.min_by(F.struct("gap_ms", "start_ms"), F.struct(-F.col("gap_ms"), F.col("start_ms")))
    return gaps.groupBy("city_id").agg(best.alias("_g"), F.count("*").alias("stretches")).select(
        "city_id", F.col("_g.gap_ms").alias("longest_gap_ms"), F.col("_g.start_ms").alias("start_ms"), "stretches"
    )


def update_gaps(updates: DataFrame) -> DataFrame:
    """Updates whose count differs from their city's update just before by anything but 1, or from 0 for its first one.

    Updates are dealt to tasks by ranges of (city, arrival), so that a busy city spans several tasks.  Each range
    compares its own neighbours and passes on what it reports and the last update of each city, which is all that the
    first update of the next range needs.
    """
    arrival = ["ts", "partition", "offset"]
    ranges = updates.repartitionByRange("city_id", *arrival).withColumn("_range", F.spark_partition_id())
    here = Window.partitionBy("_range", "city_id").orderBy(*arrival)
    near = ranges.withColumn("_near", F.lag("count").over(here)).withColumn("_last", F.lead("count").over(here).isNull())
    jump = F.abs(F.col("count") - F.col("previous")) != 1
    passed = near.where(F.col("_near").isNull() | F.col("_last") | (F.abs(F.col("count") - F.col("_near")) != 1))
    before = F.lag("count").over(Window.partitionBy("city_id").orderBy(*arrival))
    known = passed.withColumn("previous", F.coalesce("_near", before, F.lit(0)))
    return known.where(jump).select("partition", "offset", "city_id", "previous", "count")
