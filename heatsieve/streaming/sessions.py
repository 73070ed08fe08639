"""Sessionization of device readings by inactivity gap."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import MINUTE, to_interval, add_duration
from heatsieve.operators.windows import WATERMARK_DELAY
from heatsieve.storage.tables import AppendTable
from heatsieve.streaming.runner import StreamJob

_QUERY_NAME = "device_sessions"

# Spark's initial watermark is the Unix epoch. Event times are shifted forward by this much so that
# none starts out late. The watermark in the query's progress reports includes this shift.
_TIMESTAMP_SHIFT = datetime(1971, 1, 1) - datetime.min


class DeviceSessions:
    """Per-device session windows, where inactivity longer than `gap` starts a new session.

    A session is appended to the table and evicted from state once the watermark passes its end.
    Readings are merged within each partition first, so always-active devices stay cheap to process.
    """

    def __init__(
        self,
        job: StreamJob,
        readings: DataFrame,
        path: str,
        gap: timedelta = 10 * MINUTE,
        delay: timedelta = WATERMARK_DELAY,
    ) -> None:
        sessions = _summarize_sessions(
            readings.withColumn(
                "clock", add_duration("event_timestamp", _TIMESTAMP_SHIFT)
            )
            .withWatermark("clock", to_interval(delay))
            .groupBy(F.session_window("clock", to_interval(gap)), "device_id")
            .agg(
                F.min("event_timestamp").alias("min"),
                F.max("event_timestamp").alias("max"),
                F.count("*").alias("count"),
                F.sum("temperature").alias("sum"),
            )
        )
        self._job = job
        self._table = AppendTable(job.spark, path, sessions.schema)
        job.add(_QUERY_NAME, sessions, self._table.append)

    def closed(self) -> DataFrame:
        """Return the finalized sessions."""
        return self._table.read()

    def all(self) -> DataFrame:
        """Return the closed sessions plus the open ones in the stopped job's state store."""
        if not self._table.exists():
            return self.closed()
        state = self._job.read_state(_QUERY_NAME).select("value.*")
        return self.closed().unionByName(_summarize_sessions(state))


def _summarize_sessions(aggregates: DataFrame) -> DataFrame:
    """Summarize sessions from aggregates named after their functions, as in the state store."""
    return aggregates.select(
        "device_id",
        F.col("min").alias("first_at"),
        F.col("max").alias("last_at"),
        F.col("count").alias("event_count"),
        (F.col("sum") / F.col("count")).alias("avg_temperature"),
    )
