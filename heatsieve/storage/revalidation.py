"""Revalidation of stored history against updated rules, without re-ingesting the source data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.operators.validation import validate
from heatsieve.operators.windows import DEVICE_WINDOW_KEY, windowed
from heatsieve.rules import STRICT_RULES, VALID, Rules
from heatsieve.storage.tables import KeyedTable, SnapshotTable
from heatsieve.storage.upkeep import CleanArchive

_EVENT_COLUMNS = ("device_id", "event_time", "temperature", "country")
_ROW_SCHEMA = (
    "device_id string, event_time string, temperature double, country string, "
    "event_timestamp timestamp, validation_reason string, verdict string, event_date date"
)
_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, device_id string, avg_temperature double, "
    "event_count bigint, released_count bigint, withdrawn_count bigint"
)


class ValidatedHistory:
    """A store that keeps readings, quarantined rows and device windows in sync as rules change."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = SnapshotTable(spark, f"{path}/archive", _ROW_SCHEMA)
        self._windows = KeyedTable(
            spark,
            f"{path}/device_windows",
            DEVICE_WINDOW_KEY,
            _WINDOW_SCHEMA,
            dated_by="window_start",
        )
        self.archive = CleanArchive(self._rows)

    def start_with(self, events: DataFrame, rules: Rules = STRICT_RULES) -> None:
        """Validate and store raw events, unless the history is already initialized."""
        if not self._windows.exists():
            self.archive.rebuild(events.select(*_EVENT_COLUMNS), rules)
            validity_flags = dict.fromkeys(["was_valid", "is_valid"], F.lit(True))
            self._windows.upsert(
                _windows(self.archive.readings().withColumns(validity_flags)), 0
            )

    def revalidate(self, rules: Rules) -> None:
        """Release newly valid rows, quarantine newly invalid ones and update validation reasons.

        Only windows that gain or lose a row are upserted; nothing is written if no reason changes.
        Windows are recomputed before the archive is rebuilt, so an interrupted call can be retried.
        """
        stored_events = self._rows.read().select(
            *_EVENT_COLUMNS,
            F.col("validation_reason").alias("old_reason"),
            F.col("event_timestamp").alias("old_timestamp"),
        )
        validated_events = validate(
            stored_events, replace(rules, strict=True)
        ).withColumns(
            {
                "was_valid": F.col("old_reason") == VALID,
                "event_timestamp": F.coalesce("event_timestamp", "old_timestamp"),
            }
        )
        if validated_events.filter("old_reason != validation_reason").isEmpty():
            return
        windows = _windows(validated_events.filter("was_valid or is_valid"))
        affected_windows = windows.filter("released_count + withdrawn_count > 0")
        self._windows.upsert(affected_windows, self._windows.next_batch_id())
        self.archive.rebuild(stored_events.select(*_EVENT_COLUMNS), rules)

    def windows(self) -> DataFrame:
        """Return non-empty windows, with counts of rows added and removed by their last update."""
        return self._windows.read().filter("event_count > 0")


def _windows(validated_events: DataFrame) -> DataFrame:
    """Aggregate validated events into device windows.

    A window with no remaining valid rows gets a count of 0, which overwrites its stored row.
    """
    was_valid = F.col("was_valid")
    is_valid = F.col("is_valid")
    aggs = {
        "avg_temperature": F.avg(F.when(is_valid, F.col("temperature"))),
        "event_count": F.count_if(is_valid),
        "released_count": F.count_if(is_valid & ~was_valid),
        "withdrawn_count": F.count_if(was_valid & ~is_valid),
    }
    return windowed(validated_events, "device_id", aggs)
