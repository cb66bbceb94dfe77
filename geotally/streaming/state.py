"""The state machine of the trailing-window counter on the wall clock (runs in ``applyInPandasWithState``).

Cities are dealt to ``SHARDS`` groups, since a call per city costs far more than
its few check-ins.  A group's state holds the check-ins whose removal is still to
come, 16 bytes each, and the clock up to which updates were emitted.  A check-in
at ``t`` makes the updates ``(t, +1)`` and ``(t + W, -1)``.  Updates at or before
the current clock are final, because no later input can produce an update that
sorts before them; they are emitted per city in (time, delta) order with the
running count.  The timeout is set to the earliest update still pending.  A city
whose count is back to 0 with nothing pending leaves nothing in the state.

With the event-time clock the clock is the watermark, so output lags input
by the watermark delay and is reproducible.  With the processing-time clock
updates are stamped with the batch time of arrival and expire on the wall
clock, which is not reproducible.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

# Ship these functions to Python workers by value (executors need no installed package).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE = T.StructType(
    [
        T.StructField("clock", T.LongType()),
        T.StructField("cities", T.BinaryType()),
        T.StructField("times", T.BinaryType()),
    ]
)

OUTPUT = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("time_ms", T.LongType()),
        T.StructField("delta", T.IntegerType()),
        T.StructField("count", T.LongType()),
    ]
)

SHARDS = 1024
# Updates handed on at a time, so that a busy city's changelog is never built whole.
OUTPUT_ROWS = 100_000


def make_counter(window_ms: int, clock: str = "event"):
    """The state function for ``applyInPandasWithState`` with a window of ``window_ms``."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:  # the end-of-input marker
            for _ in batches:
                pass
            return
        before, *packed = state.get if state.exists else (0, b"", b"")
        cities, times = (np.frombuffer(numbers, dtype=np.int64) for numbers in packed)
        now = state.getCurrentWatermarkMs() if clock == "event" else state.getCurrentProcessingTimeMs()
        counted = times <= before
        if not state.hasTimedOut:
            for_city, at = [cities], [times]
            for pdf in batches:
                for_city.append(pdf["city_id"].to_numpy(dtype=np.int64, copy=True))  # a view would keep the whole frame
                at.append(pdf["event_ms"].to_numpy(dtype=np.int64) if clock == "event" else np.full(len(pdf), now))
            cities, times = np.concatenate(for_city), np.concatenate(at)
            del for_city, at
            counted = np.concatenate([counted, np.zeros(len(times) - len(counted), dtype=bool)])
        ends = times + window_ms
        added, removed = ~counted & (times <= now), ends <= now
        left = ~removed
        if left.any():
            state.update((now, cities[left].tobytes(), times[left].tobytes()))
            first = int(np.where(times > now, times, ends)[left].min())
            if clock == "event":
                state.setTimeoutTimestamp(first)
            else:
                state.setTimeoutDuration(max(1, first - now))
        elif state.exists:
            state.remove()
        if not added.any() and not removed.any():
            return
        # Check-ins counted earlier come first in their city, so that its count starts from them.
        city = np.concatenate([cities[counted], cities[removed], cities[added]])
        time_ms = np.concatenate([np.full(counted.sum(), np.iinfo(np.int64).min), ends[removed], times[added]])
        delta = np.ones(len(city), dtype=np.int32)
        delta[counted.sum() : counted.sum() + removed.sum()] = -1
        order = np.lexsort((delta, time_ms, city))
        city, time_ms, delta, new = city[order], time_ms[order], delta[order], order >= counted.sum()
        total = np.cumsum(delta, dtype=np.int64)
        starts = np.flatnonzero(np.diff(city, prepend=city[0] - 1))
        count = total - np.repeat(total[starts] - delta[starts], np.diff(starts, append=len(city)))
        out = np.flatnonzero(new)
        del cities, times, ends, counted, added, removed, left, order, total, new
        for start in range(0, len(out), OUTPUT_ROWS):
            part = out[start : start + OUTPUT_ROWS]
            yield pd.DataFrame({"city_id": city[part], "time_ms": time_ms[part], "delta": delta[part], "count": count[part]})

    return step
