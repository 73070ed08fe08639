"""Persisted per-batch metrics for monitoring a job's throughput and state size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from heatsieve.storage.tables import AppendTable

_PROGRESS_SCHEMA = pa.schema(
    {
        "query_name": pa.string(),
        "batch_id": pa.int64(),
        "input_rows": pa.int64(),
        "duration_ms": pa.int64(),
        "watermark_at": pa.timestamp("us", tz="UTC"),
        "state_rows": pa.int64(),
        "state_bytes": pa.int64(),
        "state_rows_removed": pa.int64(),
        "late_rows_dropped": pa.int64(),
    }
)


class ProgressLog:
    """A metrics table with one row per query and batch. Use `record` as a `StreamJob` watcher.

    Spark counts late rows after aggregating them by window and key, so
    `late_rows_dropped` can be lower than the number of late readings.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = AppendTable(spark, path, from_arrow_schema(_PROGRESS_SCHEMA))
        self._finished = CommittedBatchWatcher()

    def record(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Log the batches that have finished since the last call."""
        entries = [
            _entry(name, progress) for name, progress in self._finished.new(queries)
        ]
        if entries:
            df = self._spark.createDataFrame(
                pa.Table.from_pylist(entries, _PROGRESS_SCHEMA)
            )
            self._table.append(df.coalesce(1), self._table.next_batch_id())

    def read(self) -> DataFrame:
        """Return all logged batch metrics."""
        return self._table.read()


class CommittedBatchWatcher:
    """Tracks a job's queries and reports each committed batch once."""

    def __init__(self) -> None:
        self._last: dict[str, int] = {}

    def new(self, queries: Mapping[str, StreamingQuery]) -> Iterator[tuple]:
        """Yield the query name and progress report for each batch committed since the last call."""
        for name, query in queries.items():
            for progress in _get_progress_after(query, self.last(name)):
                self._last[name] = progress.batchId
                yield name, progress

    def last(self, name: str) -> int:
        """Return the query's last reported batch ID, or -1 if none has been reported."""
        return self._last.get(name, -1)


def _get_progress_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return the progress reports of batches committed after `batch_id`.

    Fetching `recentProgress` is slow, so `lastProgress` is checked for new batches first.
    """

    def get_last_committed_id(progress: StreamingQueryProgress) -> int:
        is_idle = "addBatch" not in progress.durationMs
        return progress.batchId - is_idle

    latest = query.lastProgress
    if latest is None or get_last_committed_id(latest) <= batch_id:
        return []
    return [
        p
        for p in query.recentProgress
        if batch_id < p.batchId == get_last_committed_id(p)
    ]


def _entry(name: str, progress: StreamingQueryProgress) -> dict:
    watermark = progress.eventTime.get("watermark")
    operators = progress.stateOperators
    return {
        "query_name": name,
        "batch_id": progress.batchId,
        "input_rows": progress.numInputRows,
        "duration_ms": progress.batchDuration,
        "watermark_at": datetime.fromisoformat(watermark) if watermark else None,
        "state_rows": sum(operator.numRowsTotal for operator in operators),
        "state_bytes": sum(operator.memoryUsedBytes for operator in operators),
        "state_rows_removed": sum(operator.numRowsRemoved for operator in operators),
        "late_rows_dropped": sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ),
    }
