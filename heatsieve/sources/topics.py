"""Topic sources backed by a Kafka broker or by Parquet files that emulate one.

Both produce records with `RECORD_SCHEMA`. A new consumer begins at its start position:
"latest", "earliest" or a starting offset per partition. An existing consumer resumes from its
checkpoint, regardless of the start position.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from heatsieve.schemas import RAW_TOPIC, RECORD_ID, RECORD_SCHEMA
from heatsieve.storage.files import Folder

StartPosition = str | Mapping[int, int]

_POSITION_FILE = "start_position.json"
_UNLIMITED_FILE_AGE = timedelta(days=36_500)


class Topic(Protocol):
    """A source that can be consumed as a stream of records."""

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "latest"
    ) -> DataFrame:
        """Return the record stream for the consumer that stores its progress under `checkpoint`."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. The session needs Spark's Kafka connector.

    Attributes:
        servers: comma-separated bootstrap servers.
        name: the topic name.
        fail_on_data_loss: fail if unread offsets have expired, instead of skipping them silently.
        max_records_per_batch: limits the batch size while the consumer catches up.
        min_partitions: splits busy partitions into offset ranges to produce this many tasks.
        extra_options: additional connector options, such as security settings.
    """

    servers: str
    name: str = RAW_TOPIC
    fail_on_data_loss: bool = True
    max_records_per_batch: int | None = None
    min_partitions: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self, start: StartPosition = "latest") -> dict[str, str]:
        """Build the Kafka source options."""
        _validate_start_position(start)
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                start if isinstance(start, str) else json.dumps({self.name: start})
            ),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": self.max_records_per_batch,
            "minPartitions": self.min_partitions,
            **self.extra_options,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "latest"
    ) -> DataFrame:
        """Stream records from `start`. The connector checkpoints that position for each query."""
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism
        } | self.options(start)
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to `RECORD_SCHEMA`."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("arrived_at"),
        F.col("timestampType").alias("timestamp_type"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file, or by a directory tree that may receive new files.

    Attributes:
        path: the file or directory path.
        max_files_per_batch: limits the batch size while the consumer catches up.
        spread_over: target partition count, to improve parallelism when there are few files.
        max_file_age: limits the file names a consumer tracks; see `create_file_stream_reader`.
    """

    path: str
    max_files_per_batch: int | None = None
    spread_over: int | None = None
    max_file_age: timedelta | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available records as a batch."""
        reader = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", True)
        return self._spread(reader.parquet(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest."""
        reader = create_file_stream_reader(
            spark, self.max_files_per_batch, self.max_file_age
        )
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        path_glob = re.sub(r"([^/]+\.parquet)$", r"{\1}", self.path)
        return self._spread(reader.schema(RECORD_SCHEMA).parquet(path_glob))

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = "latest"
    ) -> DataFrame:
        """Stream records from `start`, which is persisted under `checkpoint` on the first call.

        Partitions not listed in the start position are read from the beginning.
        """
        _validate_start_position(start)
        checkpoint_dir = Folder(spark, checkpoint)
        if not checkpoint_dir.has(_POSITION_FILE):
            checkpoint_dir.write_text(
                _POSITION_FILE, json.dumps(self._position(spark, start))
            )
        return self.stream(spark).filter(
            _is_at_or_after_position(
                **json.loads(checkpoint_dir.read_text(_POSITION_FILE))
            )
        )

    def _position(self, spark: SparkSession, start: StartPosition) -> dict:
        if start != "latest":
            return {
                "offsets": {} if start == "earliest" else dict(start),
                "arrived_after": None,
            }
        latest_positions = (
            self.read(spark)
            .groupBy("msg_partition")
            .agg(F.max("msg_offset"), F.unix_micros(F.max("arrived_at")))
            .collect()
        )
        return {
            "offsets": {
                partition: offset + 1 for partition, offset, _ in latest_positions
            },
            "arrived_after": max(
                (arrival_micros for _, _, arrival_micros in latest_positions),
                default=None,
            ),
        }

    def _spread(self, records: DataFrame) -> DataFrame:
        return (
            records.repartition(self.spread_over, *RECORD_ID)
            if self.spread_over
            else records
        )


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None, max_file_age: timedelta | None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively.

    Spark tracks the names of files that are at most `max_file_age` older than the newest file,
    and skips older ones even if they were just moved in. With None, no files are skipped, so
    every file name is tracked.
    """
    max_age_ms = (max_file_age or _UNLIMITED_FILE_AGE) // timedelta(milliseconds=1)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=f"{max_age_ms}ms"
    )
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def _validate_start_position(start: StartPosition) -> None:
    if isinstance(start, str) and start not in ("latest", "earliest"):
        raise ValueError(
            f"start must be latest, earliest or offsets by partition, not {start!r}"
        )


def _is_at_or_after_position(
    offsets: Mapping[str, int], arrived_after: int | None
) -> Column:
    """Build a predicate that matches records at or after a start position.

    A file-backed topic has no broker to order its offsets, so a later arrival counts as new
    regardless of its offset. Comparing plain columns with literals lets Parquet predicate pushdown
    skip older row groups.
    """
    partition = F.col("msg_partition")
    offset = F.col("msg_offset")
    conditions = [
        (partition == int(partition_id)) & (offset >= start)
        for partition_id, start in offsets.items()
    ]
    conditions.append(~partition.isin(*map(int, offsets)))
    if arrived_after is not None:
        conditions.append(
            F.col("arrived_at") > F.timestamp_micros(F.lit(arrived_after))
        )
    return _any_of(conditions)


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR in a balanced expression tree.

    A linear chain over thousands of partitions would overflow Spark's stack.
    """
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )
