"""Handling of late-arriving and future-dated readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import to_micros, period_end
from heatsieve.operators.validation import CLOCK_SKEW_TOLERANCE, is_future_event
from heatsieve.operators.windows import (
    DEVICE_WINDOW_KEY,
    WATERMARK_DELAY,
    WINDOW_SIZE,
    Windowing,
    device_windows,
)
from heatsieve.schemas import READING_COLUMNS, RECORD_ID
from heatsieve.storage.scratch import cached
from heatsieve.storage.tables import AppendTable, KeyedTable
from heatsieve.streaming.runner import StreamJob
from heatsieve.streaming.sinks import Sink

_QUERY_NAME = "whole_windows"


def quarantine_future_readings(
    job: StreamJob,
    readings: DataFrame,
    quarantine: Sink,
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
) -> DataFrame:
    """Add a query that quarantines future-dated readings, and return the remaining readings.

    Apply windowing to the returned stream. Otherwise, a single fast device clock would advance the
    watermark and close the windows of all devices early.
    """
    is_future = is_future_event(tolerance)
    future_readings = readings.filter(is_future).select(
        *RECORD_ID, "arrived_at", *READING_COLUMNS
    )
    job.add("future_readings", future_readings, quarantine)
    return readings.filter(~is_future)


class LateCorrectedWindows:
    """Per-device window aggregates with bounded state, plus a side table of late readings.

    A single query emits both a batch's readings and the windows they updated. Its checkpoint
    records the watermark used to drop late rows, so exactly those rows are captured regardless of
    batch boundaries. The `late` table stores each one with its `window_end` and `watermark_at`,
    the watermark that caused it to be dropped.
    """

    def __init__(
        self,
        job: StreamJob,
        readings: DataFrame,
        path: str,
        size: timedelta = WINDOW_SIZE,
        delay: timedelta = WATERMARK_DELAY,
    ) -> None:
        self._job = job
        self._windowing = Windowing(size, delay=delay)
        updates = device_windows(readings, self._windowing)
        self._columns = updates.columns
        self._kept = [
            *(name for name in RECORD_ID if name in readings.columns),
            *READING_COLUMNS,
        ]
        self.on_time = KeyedTable(
            job.spark, f"{path}/on_time", DEVICE_WINDOW_KEY, updates.schema
        )
        self.late = AppendTable(
            job.spark, f"{path}/late", self._as_late(readings, 0).schema
        )
        combined_df = updates.unionByName(
            readings.select(*self._kept), allowMissingColumns=True
        )
        job.add(_QUERY_NAME, combined_df, self._store, "update")

    def read(self) -> DataFrame:
        """Return window aggregates over all readings, counting the late ones in `late_count`."""
        count = F.col("event_count")
        late_windows = device_windows(self.late.read(), self._windowing).withColumn(
            "late_count", count
        )
        return (
            late_windows.unionByName(self.on_time.read(), allowMissingColumns=True)
            .groupBy("window_start", "window_end", "device_id")
            .agg(
                (F.sum(count * F.col("avg_temperature")) / F.sum(count)).alias(
                    "avg_temperature"
                ),
                F.sum(count).alias("event_count"),
                F.zeroifnull(F.sum("late_count")).alias("late_count"),
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark_ms = self._job.late_watermark(_QUERY_NAME, batch_id)
        is_window = F.col("window_start").isNotNull()
        with cached(
            batch_df.filter(is_window | self._is_late(watermark_ms))
        ) as output_df:
            self.late.append(
                self._as_late(output_df.filter(~is_window), watermark_ms), batch_id
            )
            self.on_time.upsert(
                output_df.filter(is_window).select(self._columns), batch_id
            )

    def _is_late(self, watermark_ms: int) -> Column:
        size = self._windowing.size
        end = F.unix_micros(period_end("event_timestamp", size))
        # Windows before the Unix epoch stay open until the first window after it closes.
        return F.greatest(end, F.lit(to_micros(size))) <= watermark_ms * 1000

    def _as_late(self, readings: DataFrame, watermark_ms: int) -> DataFrame:
        watermark = F.timestamp_millis(F.lit(watermark_ms))
        end = period_end("event_timestamp", self._windowing.size).alias("window_end")
        return readings.select(*self._kept, end, watermark.alias("watermark_at"))
