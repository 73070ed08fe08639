"""Idempotent batch jobs for table maintenance: cleaning, backfilling and compaction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.functions.times import utc_date
from heatsieve.operators.parsing import parse_messages
from heatsieve.operators.repair import repair_rejects
from heatsieve.operators.validation import classify_events, validate
from heatsieve.operators.windows import (
    DEFAULT_WINDOWING,
    DEVICE_WINDOW_KEY,
    Windowing,
    device_windows,
)
from heatsieve.rules import BASIC_RULES, STRICT_RULES, Rules
from heatsieve.schemas import READING_COLUMNS, READING_SCHEMA, RECORD_ID
from heatsieve.sources.text_files import lines_to_messages
from heatsieve.storage.scratch import cached, materialize
from heatsieve.storage.tables import AppendTable, KeyedTable, SnapshotTable

_MERGED_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, device_id string, avg_temperature double, "
    "event_count bigint, first_increment bigint, last_increment bigint"
)


class ContentMismatchError(RuntimeError):
    """Raised when rewritten files do not contain the same rows as the source."""


class CleanArchive:
    """An archive that splits raw events into date-partitioned readings and a quarantine.

    These are the `verdict=kept` and `verdict=quarantined` partitions of one snapshot, so they are
    written in one pass, published atomically and always add up to the input. All rows retain
    their original fields so that they can be revalidated.
    """

    def __init__(self, table: SnapshotTable) -> None:
        self._table = table

    def rebuild(self, events_df: DataFrame, rules: Rules = STRICT_RULES) -> None:
        """Validate the events against `rules` and replace the archive with the result."""
        is_valid = F.col("is_valid")
        partition_cols = {
            "verdict": F.when(is_valid, "kept").otherwise("quarantined"),
            "event_date": F.when(is_valid, utc_date("event_timestamp")),
        }
        validated_df = validate(events_df, replace(rules, strict=True)).withColumns(
            partition_cols
        )
        rebalanced_df = validated_df.drop("is_valid").hint("rebalance", *partition_cols)
        self._table.replace(rebalanced_df, partition_by=list(partition_cols))

    def readings(self) -> DataFrame:
        """Return the valid readings. Filtering on `event_date` prunes partitions."""
        valid_df = self._table.read().filter(F.col("verdict") == "kept")
        return valid_df.select(*READING_COLUMNS, "event_date")

    def quarantine(self) -> DataFrame:
        """Return the rejected rows with their original fields and `validation_reason`."""
        rejected_df = self._table.read().filter(F.col("verdict") == "quarantined")
        return rejected_df.drop("verdict", "event_date", "event_timestamp")


def compact(df: DataFrame, target: SnapshotTable, partition_by: Sequence[str]) -> None:
    """Rewrite rows into a few evenly sized files per partition, leaving the source untouched.

    Large partitions are split across several tasks. The result is published only if its row count
    and checksum (the sum of the row hashes) match the source.
    """

    def hash_rows(input_df: DataFrame, sign: int) -> DataFrame:
        row_hash = F.xxhash64(*df.columns).cast("decimal(20,0)")
        return input_df.select(
            F.lit(sign).alias("rows"), (sign * row_hash).alias("hashes")
        )

    def reconcile(written_df: DataFrame) -> None:
        combined_df = hash_rows(written_df, 1).unionByName(hash_rows(df, -1))
        count_diff, checksum_diff = combined_df.agg(
            F.sum("rows"), F.sum("hashes")
        ).first()
        if count_diff or checksum_diff:
            raise ContentMismatchError(
                f"the rewritten files differ from the source ({count_diff:+} rows)"
            )

    target.replace(
        df.hint("rebalance", *partition_by), partition_by=partition_by, check=reconcile
    )


def compact_readings(readings_df: DataFrame, target: SnapshotTable) -> None:
    """Compact stored readings into `target`, partitioned by `event_date`."""
    dated_df = readings_df.select(
        *READING_COLUMNS, utc_date("event_timestamp").alias("event_date")
    )
    compact(dated_df, target, partition_by=["event_date"])


def open_window_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the date-partitioned table maintained by `merge_into_windows`."""
    return KeyedTable(
        spark, path, DEVICE_WINDOW_KEY, _MERGED_WINDOW_SCHEMA, dated_by="window_start"
    )


def merge_into_windows(
    readings_df: DataFrame,
    table: KeyedTable,
    increment: int,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> None:
    """Merge readings, however late they arrive, into a table from `open_window_table`.

    Only the affected date partitions are read, and only the affected windows are written.
    Increments are numbered upwards from 0, and already processed numbers are ignored. Each
    window records the `first_increment` and `last_increment` that contributed to it.
    """
    increment_id = F.lit(increment).cast("long")
    updates_df = device_windows(readings_df, windowing).withColumns(
        {"first_increment": increment_id, "last_increment": increment_id}
    )
    if increment < table.next_batch_id() or not table.exists():
        table.upsert(updates_df, increment)
        return
    with cached(updates_df):
        count = F.col("event_count")
        mean = F.col("avg_temperature")
        existing_df = table.read_for(updates_df, table.keys).select(
            *table.keys,
            count.alias("stored_count"),
            (count * mean).alias("stored_total"),
            F.col("first_increment").alias("stored_first"),
        )
        new_count = count + F.col("stored_count")
        merged_cols = {
            "avg_temperature": F.coalesce(
                (count * mean + F.col("stored_total")) / new_count, mean
            ),
            "event_count": F.coalesce(new_count, count),
            "first_increment": F.coalesce("stored_first", increment_id),
        }
        joined_df = updates_df.join(existing_df, table.keys, "left")
        table.upsert(
            joined_df.withColumns(merged_cols).select(*updates_df.columns), increment
        )


def open_reading_table(spark: SparkSession, path: str) -> AppendTable:
    """Open a date-partitioned readings table, as written by the application and `backfill`."""
    return AppendTable(spark, path, READING_SCHEMA, dated_by="event_timestamp")


def backfill(
    lines_df: DataFrame,
    target: AppendTable,
    quarantine: SnapshotTable,
    rules: Rules = BASIC_RULES,
) -> DataFrame:
    """Backfill missing readings from event files into `target` and return the inserted rows.

    Use the same rules that populated the table. Readings are deduplicated, keeping the `file_id`
    and `line_no` of the first occurrence, and only the affected date partitions are read.
    Invalid non-blank lines replace the contents of `quarantine`.
    """
    source_cols = ["file_id", "line_no"]
    events_df = classify_events(parse_messages(lines_to_messages(lines_df)), rules)
    is_invalid = ~F.col("is_valid")
    events_df = materialize(
        events_df.withColumn("raw_message", F.when(is_invalid, F.col("raw_message"))),
        "file-events",
    )
    quarantine.replace(
        events_df.filter(is_invalid).select(
            *source_cols, "raw_message", "validation_reason"
        )
    )
    deduplicated_df = (
        events_df.filter("is_valid")
        .groupBy(*READING_COLUMNS)
        .agg(F.min(F.struct(*source_cols)).alias("source"))
        .select(*READING_COLUMNS, "source.*")
    )
    return target.insert_missing(deduplicated_df, READING_COLUMNS)


def reprocess_rejects(
    rejects_df: DataFrame, target: AppendTable, quarantine: SnapshotTable
) -> None:
    """Repair rejected records, insert each recovered event once, and re-quarantine the rest."""
    audit_cols = [*RECORD_ID, "old_reason", "new_reason"]
    is_valid = F.col("is_valid")
    results_df = repair_rejects(rejects_df).withColumnRenamed(
        "validation_reason", "new_reason"
    )
    results_df = materialize(
        results_df.select(*audit_cols, *READING_COLUMNS, "raw_message", is_valid),
        "repairs",
    )
    target.insert_missing(
        results_df.filter(is_valid).select(*audit_cols, *READING_COLUMNS), RECORD_ID
    )
    quarantine.replace(results_df.filter(~is_valid).select(*audit_cols, "raw_message"))
