"""Readers for a sensor fleet's Parquet tables, using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heatsieve.operators.parsing import decode_records, parse_messages
from heatsieve.operators.validation import keep_readings
from heatsieve.schemas import EVENT_SCHEMA, RECORD_SCHEMA
from heatsieve.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "raw_events": RECORD_SCHEMA,
    "event_file_lines": "file_id bigint, line_no bigint, line_text string",
    "archived_events": EVENT_SCHEMA,
    "country_spellings": "spelling string, country_code string",
    "device_inspections": (
        "inspection_id bigint, device_id string, inspected_at timestamp, faulty boolean"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table in `TABLE_SCHEMAS` as a NAME.parquet file or directory."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._location(name))

    def topic(self) -> FolderTopic:
        """Return the recorded input topic.

        Parsing costs far more than reading, so input whose splits would occupy at most half of the
        cores is first repartitioned across all of them. Larger input skips this shuffle.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_splits = self.table("raw_events").rdd.getNumPartitions()
        target_partitions = num_cores if 2 * num_splits <= num_cores else None
        return FolderTopic(self._location("raw_events"), spread_over=target_partitions)

    def messages(self) -> DataFrame:
        """Return all topic records with their decoded `raw_message`."""
        return decode_records(self.topic().read(self.spark))

    def events(self) -> DataFrame:
        """Return all topic records parsed into events."""
        return parse_messages(self.messages())

    def readings(self) -> DataFrame:
        """Return the topic's valid readings, including their broker record columns."""
        return keep_readings(self.events())

    def archived_readings(self) -> DataFrame:
        """Return the archive's valid readings."""
        return keep_readings(self.table("archived_events"))

    def _location(self, name: str) -> str:
        return f"{str(self.path).rstrip('/')}/{name}.parquet"
