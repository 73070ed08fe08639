"""Stateful streaming queries for running aggregates, deduplication and latest readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import to_interval
from heatsieve.operators.summaries import RECENCY_ORDER_COLUMNS, get_latest_readings
from heatsieve.operators.windows import WATERMARK_DELAY
from heatsieve.schemas import READING_COLUMNS, READING_SCHEMA
from heatsieve.storage.tables import AppendTable, KeyedTable
from heatsieve.streaming.runner import StreamJob

_NEWEST_QUERY = "newest_readings"
_STARTING_ROWS = "starting_readings"


def aggregate_device_state(readings: DataFrame) -> DataFrame:
    """Return each device's running count, latest event time and mean temperature.

    In update mode, Spark keeps four values per device indefinitely and emits a row when they
    change. Partial aggregation combines a high-volume device's readings before the shuffle.
    """
    return readings.groupBy("device_id").agg(
        F.count("*").alias("event_count"),
        F.max("event_timestamp").alias("last_event_timestamp"),
        F.avg("temperature").alias("avg_temperature"),
    )


def aggregate_partition_progress(validated: DataFrame) -> DataFrame:
    """Return each partition's offset range and its total, valid and invalid record counts."""
    return validated.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("record_count"),
        F.count_if("is_valid").alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )


def add_deduplication(
    job: StreamJob,
    readings: DataFrame,
    table: AppendTable,
    delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Add a query that appends deduplicated readings, with state bounded by the watermark.

    `dropDuplicates` would shuffle all duplicates of a reading to one task, so a producer stuck
    resending a message could stall the job. An aggregation combines duplicates before the shuffle.
    A reading is new when its first and last occurrences are in the same batch. Readings behind the
    watermark are dropped, since they cannot be distinguished from duplicates.
    """
    batch_time = F.current_timestamp()
    # Spark's initial watermark is the Unix epoch, so clamp earlier timestamps to just after it.
    clamped_time = F.greatest("event_timestamp", F.timestamp_micros(F.lit(1)))
    deduplicated = (
        readings.select(
            *READING_COLUMNS, clamped_time.alias("clock"), batch_time.alias("seen_at")
        )
        .withWatermark("clock", to_interval(delay))
        .groupBy(*READING_COLUMNS, "clock")
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .select(*READING_COLUMNS)
    )
    return job.add("distinct_readings", deduplicated, table.append, "update")


class LatestReadingsTable:
    """A serving table of each device's latest reading and its `origin`."""

    def __init__(self, table: KeyedTable) -> None:
        self.table = table

    def seed(self, readings: DataFrame, origin: str) -> None:
        """Initialize the table with each device's latest reading, unless it already exists."""
        if not self.table.exists():
            self.table.upsert(
                get_latest_readings(readings).withColumn("origin", F.lit(origin)), 0
            )

    def follow(self, job: StreamJob, readings: DataFrame, origin: str) -> StreamJob:
        """Add a query that upserts readings strictly newer than their device's stored row.

        Each device's latest reading is kept in the state store, so a batch never reads the table.
        On the job's first run, existing table rows are streamed in to bootstrap that state.
        """
        candidates = readings.select(*READING_COLUMNS, F.lit(False).alias("is_stored"))
        if self.table.exists() and not job.checkpoint.has(_NEWEST_QUERY):
            self._copy_starting_rows(job)
        if job.checkpoint.has(_STARTING_ROWS):
            stored = job.spark.readStream.schema(READING_SCHEMA)
            stored = stored.parquet(job.checkpoint / _STARTING_ROWS)
            candidates = candidates.unionByName(
                stored.withColumn("is_stored", F.lit(True))
            )

        # Break ties by preferring the stored reading, then the one from the earliest batch.
        age = -F.unix_micros(F.current_timestamp())
        latest = F.max(F.struct(*RECENCY_ORDER_COLUMNS, "is_stored", "age")).alias(
            "newest"
        )
        changes = (
            candidates.withColumn("age", age)
            .groupBy("device_id")
            .agg(latest, F.min("age").alias("age_of_batch"))
            .filter(
                ~F.col("newest.is_stored")
                & (F.col("newest.age") == F.col("age_of_batch"))
            )
            .select("device_id", *(f"newest.{name}" for name in RECENCY_ORDER_COLUMNS))
            .withColumn("origin", F.lit(origin))
        )

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            # Batch 0 of the table is reserved for the seed.
            self.table.upsert(batch_df, batch_id + 1)

        return job.add(_NEWEST_QUERY, changes, upsert, "update")

    def _copy_starting_rows(self, job: StreamJob) -> None:
        if not job.checkpoint.has(_STARTING_ROWS):
            staged = job.checkpoint.draft()
            self.table.read().write.parquet(staged.path)
            staged.publish(_STARTING_ROWS)
