"""Batch table maintenance: cleaning, repair, merge, backfill, compaction and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.functions.times import HOUR, period_start, utc_date
from heatsieve.operators.countries import with_allowed_flag
from heatsieve.operators.validation import keep_rejects
from heatsieve.rules import STRICT_RULES, Rules
from heatsieve.schemas import READING_COLUMNS
from heatsieve.sources.dataset import Dataset
from heatsieve.storage import upkeep
from heatsieve.storage.retention import ReadingRetentionStore, compute_hourly_summaries
from heatsieve.storage.revalidation import ValidatedHistory
from heatsieve.storage.scratch import materialize, resolve_work_folder
from heatsieve.storage.tables import AppendTable, SnapshotTable


def clean_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the archive's valid readings partitioned by date and quarantine all other rows."""
    archive = upkeep.CleanArchive(
        SnapshotTable(spark, resolve_work_folder(spark, work_dir) / "archive")
    )
    archive.rebuild(Dataset(spark, data_dir).table("archived_events"))
    return archive.readings()


def revalidate_stored_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    min_temperature: float = -30.0,
    max_temperature: float = 85.0,
) -> DataFrame:
    """Revalidate the archive against new temperature limits and return the updated device windows.

    Quarantined rows that now pass are released and readings that now fail are retracted. Each
    window reports both counts, and windows with no remaining rows are deleted.
    """
    history = ValidatedHistory(spark, resolve_work_folder(spark, work_dir).path)
    history.start_with(Dataset(spark, data_dir).table("archived_events"))
    history.revalidate(Rules(min_temperature, max_temperature))
    return history.windows()


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    retention: timedelta = timedelta(days=7),
) -> DataFrame:
    """Downsample expired readings and return hourly device summaries of expired and retained data.

    Loads the archive, then appends the topic's readings one arrival date at a time. After each,
    readings before that date minus `retention` expire, so device clocks cannot affect the cutoff.
    """
    dataset = Dataset(spark, data_dir)
    store = ReadingRetentionStore(spark, resolve_work_folder(spark, work_dir).path)
    store.append(dataset.archived_readings(), 0)
    arrival_date = utc_date("arrived_at").alias("arrival")
    readings = materialize(
        dataset.readings().select(*READING_COLUMNS, arrival_date), "dates", ["arrival"]
    )
    dates = sorted(
        day
        for (day,) in dataset.table("raw_events")
        .select(arrival_date)
        .distinct()
        .collect()
    )
    for batch_id, day in enumerate(dates, start=1):
        store.append(readings.filter(F.col("arrival") == day), batch_id)
        store.expire(before=day - retention)

    def with_storage_type(storage_type: str, hourly_df: DataFrame) -> DataFrame:
        key_cols = hourly_df.columns[:2]
        agg_cols = hourly_df.columns[2:]
        return hourly_df.select(
            *key_cols, F.lit(storage_type).alias("stored_as"), *agg_cols
        )

    recent_summaries = with_storage_type(
        "readings", compute_hourly_summaries(store.readings())
    )
    return with_storage_type("summary", store.summaries()).unionByName(recent_summaries)


def country_allowlist(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store readings partitioned by allowlist status and count readings and devices per country.

    This shows the impact of enforcing the allowlist, which requires exact matches.
    """
    table = SnapshotTable(spark, resolve_work_folder(spark, work_dir) / "readings")
    readings = Dataset(spark, data_dir).readings().select(*READING_COLUMNS)
    table.replace(with_allowed_flag(readings), partition_by=["allowed"])
    return (
        table.read()
        .groupBy("country", "allowed")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("device_id").alias("device_count"),
        )
    )


def dead_letter_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply safe repairs to rejects, returning their old and new reasons and any recovered events.

    Repairs fill a missing device ID from the record key, accept other time formats and unquote
    numbers. The job is idempotent: each recovered event is released only once.
    """
    folder = resolve_work_folder(spark, work_dir)
    recovered_table = AppendTable(spark, folder / "recovered")
    quarantine_table = SnapshotTable(spark, folder / "quarantine")
    rejects = keep_rejects(Dataset(spark, data_dir).events(), STRICT_RULES)
    upkeep.reprocess_rejects(rejects, recovered_table, quarantine_table)
    still_rejected = quarantine_table.read().drop("raw_message")
    return recovered_table.read().unionByName(still_rejected, allowMissingColumns=True)


def merge_late_into_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the topic's readings into the archive's stored device windows.

    `merge_action` indicates whether each window was unchanged, updated or inserted.
    """
    dataset = Dataset(spark, data_dir)
    table = upkeep.open_window_table(
        spark, resolve_work_folder(spark, work_dir) / "device_windows"
    )
    upkeep.merge_into_windows(dataset.archived_readings(), table, increment=0)
    upkeep.merge_into_windows(dataset.readings(), table, increment=1)
    action = (
        F.when(F.col("last_increment") == 0, "unchanged")
        .when(F.col("first_increment") == 1, "inserted")
        .otherwise("updated")
    )
    return (
        table.read()
        .withColumn("merge_action", action)
        .drop("first_increment", "last_increment")
    )


def backfill_from_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missing readings from the event files and return the inserted rows.

    Each row includes the file and line of its first occurrence. Reruns insert nothing.
    """
    dataset = Dataset(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    events_table = upkeep.open_reading_table(spark, folder / "events")
    if not events_table.exists():
        events_table.insert(dataset.readings().select(*READING_COLUMNS))
    rejects_table = SnapshotTable(spark, folder / "rejected_lines")
    return upkeep.backfill(
        dataset.table("event_file_lines"), events_table, rejects_table
    )


def compact_event_folder(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact small hourly files and report rows, devices, time range and files per event date.

    Readings are first written as small files to simulate a streaming sink. The date-partitioned
    copy is published only after its rows are verified to match. The small files are not modified.
    """
    folder = resolve_work_folder(spark, work_dir)
    landing_table = SnapshotTable(spark, folder / "small_files")
    arrival_hour = F.unix_seconds(period_start("arrived_at", HOUR)).alias(
        "arrival_hour"
    )
    readings = (
        Dataset(spark, data_dir).readings().select(*READING_COLUMNS, arrival_hour)
    )
    landing_table.replace(
        readings.hint("rebalance", "arrival_hour"), partition_by=["arrival_hour"]
    )

    compacted_table = SnapshotTable(spark, folder / "compacted")
    upkeep.compact_readings(landing_table.read(), compacted_table)
    return (
        compacted_table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("device_id").alias("device_count"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
            F.count_distinct("_metadata.file_path").alias("file_count"),
        )
    )
