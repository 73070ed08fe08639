"""Per-country heat alarms using arbitrary stateful processing with event-time timeouts.

Alarms use hysteresis to avoid flapping: they are raised at one temperature and cleared at a lower
one. Each transition therefore depends on all previous windows, which an aggregation cannot express.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatsieve.functions.times import HOUR, period_end
from heatsieve.operators.windows import WATERMARK_DELAY
from heatsieve.streaming.custom_state import preaggregate_within_partitions

_STATE_SCHEMA = "is_raised boolean, ends array<bigint>, readings array<bigint>, totals array<double>"
_CHANGE_SCHEMA = (
    "country string, end_ms bigint, up boolean, readings bigint, total double"
)


def detect_heat_alarms(
    readings: DataFrame,
    raise_threshold: float = 30.0,
    clear_threshold: float = 25.0,
    size: timedelta = HOUR,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return the windows whose mean temperature raises or clears a country's alarm, in append mode.

    The `alarm` column is "raised" or "cleared". A window is evaluated and evicted from state once
    the maximum event time is at least `delay` past its end. It accepts all readings until then and
    drops any that arrive later.
    """
    if clear_threshold >= raise_threshold:
        raise ValueError("clear_at must lie below raise_at")

    def update_alarm_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if key == (None,):
            return
        # Spark reports an unset watermark as the Unix epoch, which must not close earlier windows.
        watermark = state.getCurrentWatermarkMs() or -math.inf
        is_raised, ends, counts, totals = (
            state.get if state.exists else (False, [], [], [])
        )
        windows = dict(zip(ends, zip(counts, totals)))
        for pdf in (pdf[pdf["end_ms"] > watermark] for pdf in pdf_iter):
            for end, count, total in zip(pdf["end_ms"], pdf["readings"], pdf["total"]):
                running_count, running_total = windows.get(end, (0, 0.0))
                windows[end] = (running_count + count, running_total + total)

        changes = []
        for end in sorted(end for end in windows if end <= watermark):
            count, total = windows.pop(end)
            avg_temp = round(total / count, 6)
            if (
                (avg_temp <= clear_threshold)
                if is_raised
                else (avg_temp >= raise_threshold)
            ):
                is_raised = not is_raised
                changes.append((*key, end, is_raised, count, total))

        if windows:
            state.update((is_raised, list(windows), *map(list, zip(*windows.values()))))
            state.setTimeoutTimestamp(max(min(windows) - 1, 1))
        elif is_raised:
            state.update((is_raised, [], [], []))
        else:
            state.remove()
        if changes:
            yield pd.DataFrame(
                changes, columns=["country", "end_ms", "up", "readings", "total"]
            )

    window_inputs = readings.select(
        "country",
        F.unix_millis(period_end("event_timestamp", size)).alias("end_ms"),
        F.lit(1).cast("long").alias("readings"),
        F.col("temperature").alias("total"),
        "event_timestamp",
    )
    return (
        preaggregate_within_partitions(
            window_inputs, {"readings": "sum", "total": "sum"}, "event_timestamp", delay
        )
        .groupBy("country")
        .applyInPandasWithState(
            update_alarm_state,
            _CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "country",
            F.timestamp_millis("end_ms").alias("window_end"),
            F.when(F.col("up"), "raised").otherwise("cleared").alias("alarm"),
            F.col("readings").alias("event_count"),
            (F.col("total") / F.col("readings")).alias("avg_temperature"),
        )
    )
