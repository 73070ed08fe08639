"""Streaming sinks.

A sink is either a built-in Spark sink, described by a `NativeSink`, or a `foreachBatch` function
that takes a batch and its ID, such as a table's `append`, `upsert` or `replace` method.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.operators.payloads import JSON_OPTIONS
from heatsieve.storage.scratch import cached

CONSOLE_ROWS = 50

# Require acks from all replicas, retry up to three times, and preserve message order on retries.
PRODUCER_DELIVERY_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}

_console_lock = threading.Lock()


@dataclass(frozen=True)
class NativeSink:
    """A Spark data source format and its write options."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def write(self, rows: DataFrame) -> None:
        """Append a batch DataFrame to this sink."""
        writer = rows.write.format(self.format).options(**self.options).mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save()


BatchWriter = Callable[[DataFrame, int], None]
Sink = NativeSink | BatchWriter


def console_sink(rows: int = CONSOLE_ROWS) -> NativeSink:
    """Print the first rows of each batch without truncating them."""
    return NativeSink("console", {"numRows": str(rows), "truncate": "false"})


def file_sink(
    path: str, format: str = "parquet", partition_by: Sequence[str] = ()
) -> NativeSink:
    """Append Parquet or JSON files to a directory, exactly once across failures and restarts."""
    options = JSON_OPTIONS if format == "json" else {}
    return NativeSink(format, {"path": path, **options}, partition_by)


def kafka_sink(
    servers: str, extra_options: Mapping[str, str] | None = None
) -> NativeSink:
    """Publish each record to the Kafka topic in its `topic` column, with at-least-once delivery."""
    options = {
        "kafka.bootstrap.servers": servers,
        **PRODUCER_DELIVERY_OPTIONS,
        **(extra_options or {}),
    }
    return NativeSink("kafka", options)


def topic_folders_sink(path: str) -> NativeSink:
    """Emulate a broker by writing outgoing records to files partitioned by topic."""
    return file_sink(path, partition_by=["topic"])


def with_batch_ids(sink: NativeSink) -> BatchWriter:
    """Append to a sink that supports only batch writes, with at-least-once delivery.

    Adds a `batch_id` column so readers can find a key's latest version and detect retried batches.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        sink.write(rows.withColumn("batch_id", F.lit(batch_id).cast("long")))

    return write


def console_view(title: str, rows: int = CONSOLE_ROWS) -> BatchWriter:
    """Print the first rows of each batch under a title, for use in a `fan_out` branch."""

    def show(batch_df: DataFrame, batch_id: int) -> None:
        # Counting consumes the whole batch, which a stateful query needs to commit its state.
        count = batch_df.count()
        with _console_lock:
            print(f"{title}, batch {batch_id}: {count} rows")
            batch_df.show(rows, truncate=False)

    return show


@dataclass(frozen=True)
class Branch:
    """A transformation applied to each batch, and the writers that receive its output."""

    select: Callable[[DataFrame], DataFrame]
    writers: Sequence[BatchWriter]


def fan_out(branches: Sequence[Branch]) -> BatchWriter:
    """Cache each batch so it is computed once, then send each branch's output to its writers."""

    def write(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            for branch in branches:
                for writer in branch.writers:
                    writer(branch.select(rows), batch_id)

    return write
