"""Data retention: keep recent readings and downsample older ones to hourly device summaries."""

from __future__ import annotations

import json
import sys
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.functions.times import HOUR, period_start
from heatsieve.schemas import READING_COLUMNS, READING_SCHEMA
from heatsieve.storage.files import Folder
from heatsieve.storage.scratch import cached
from heatsieve.storage.tables import AppendTable, KeyedTable, to_epoch_day

_SUMMARY_KEYS = ["hour_start", "device_id"]
_SUMMARY_SCHEMA = (
    "hour_start timestamp, device_id string, event_count bigint, min_temperature double, "
    "max_temperature double, avg_temperature double"
)


class _Expiry(NamedTuple):
    """An expiry's scope: readings with batch ID below `batches` and epoch day before `cutoff`."""

    batches: int
    cutoff: int


_EXPIRE_NONE = _Expiry(0, to_epoch_day(date.min))
_EXPIRE_ALL = _Expiry(sys.maxsize, to_epoch_day(date.max) + 1)


class ReadingRetentionStore:
    """A store that counts every reading exactly once, as either a raw row or part of a summary.

    Each expiry is recorded in a write-ahead log and takes effect when its summary batch is
    committed. It can therefore be interrupted at any point, and the next expiry completes it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Disable compaction because expiries depend on batch boundaries.
        self._readings = AppendTable(
            spark,
            f"{path}/readings",
            READING_SCHEMA,
            dated_by="event_timestamp",
            fold_at=sys.maxsize,
        )
        self._notes = Folder(spark, f"{path}/expiries")
        self._summaries = KeyedTable(
            spark,
            f"{path}/summaries",
            _SUMMARY_KEYS,
            _SUMMARY_SCHEMA,
            dated_by="hour_start",
        )

    def append(self, readings: DataFrame, batch_id: int) -> None:
        """Append readings of any age. Batch IDs must increase; a replayed batch is ignored."""
        self._readings.append(readings.select(*READING_COLUMNS), batch_id)

    def expire(self, before: date) -> list[str]:
        """Roll up readings older than the UTC date `before`, without scanning other dates.

        Expired partitions are deleted if this run wrote them. Those written by other runs are
        excluded from reads, and their paths are returned for the store's owner to delete. The
        cutoff never moves backwards.
        """
        self._summarize()
        committed_expiry = self._done()
        target_expiry = _Expiry(
            self._readings.next_batch_id(),
            max(committed_expiry.cutoff, to_epoch_day(before)),
        )
        if target_expiry != committed_expiry:
            self._notes.write_text(
                str(self._summaries.next_batch_id()), json.dumps(target_expiry)
            )
            self._summarize()
        return self._readings.free(
            range(target_expiry.batches),
            range(_EXPIRE_NONE.cutoff, target_expiry.cutoff),
        )

    def readings(self) -> DataFrame:
        """Return the readings that have not expired."""
        return self._between(self._done(), _EXPIRE_ALL)

    def summaries(self) -> DataFrame:
        """Return the summaries of all expired readings; see `compute_hourly_summaries`."""
        return self._summaries.read()

    def _noted(self, batch_id: int) -> _Expiry:
        return _Expiry(*json.loads(self._notes.read_text(str(batch_id))))

    def _done(self) -> _Expiry:
        next_batch_id = self._summaries.next_batch_id()
        return self._noted(next_batch_id - 1) if next_batch_id else _EXPIRE_NONE

    def _between(self, earlier: _Expiry, later: _Expiry) -> DataFrame:
        """Return readings covered only by `later`: additional dates and newer batches' late rows."""
        read_section = self._readings.read_section
        old_batch_rows = read_section(
            range(earlier.batches), range(earlier.cutoff, later.cutoff)
        )
        new_batch_rows = read_section(
            range(earlier.batches, later.batches),
            range(_EXPIRE_NONE.cutoff, later.cutoff),
        )
        return old_batch_rows.unionByName(new_batch_rows)

    def _summarize(self) -> None:
        """Apply the logged but uncommitted expiry, if there is one."""
        batch_id = self._summaries.next_batch_id()
        if self._notes.has(str(batch_id)):
            expired = self._between(self._done(), self._noted(batch_id))
            with cached(compute_hourly_summaries(expired)) as new_summaries:
                existing = self._summaries.read_for(new_summaries, _SUMMARY_KEYS).join(
                    new_summaries, _SUMMARY_KEYS, "semi"
                )
                self._summaries.upsert(
                    _merge_summaries(new_summaries.unionByName(existing)), batch_id
                )


def compute_hourly_summaries(readings: DataFrame) -> DataFrame:
    """Compute the reading count and min, max and mean temperature per hour and device."""
    hour_start = period_start("event_timestamp", HOUR).alias("hour_start")
    return readings.groupBy(hour_start, "device_id").agg(
        F.count("*").alias("event_count"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    count = F.col("event_count")
    return summaries.groupBy(*_SUMMARY_KEYS).agg(
        F.sum(count).alias("event_count"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        (F.sum(count * F.col("avg_temperature")) / F.sum(count)).alias(
            "avg_temperature"
        ),
    )
