"""Publish every non-blank line of event files to the input topic, including malformed lines.

Messages are sent as UTF-8 bytes without a key. All lines of a file go to the same topic partition,
in order. Lines are numbered in blocks so that a large file is spread across many tasks. A broker
guarantees ordering only per producer, so each file is sent to it by one producer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatsieve.operators.sequences import with_sum_before
from heatsieve.operators.skew import broadcast_if_small, lookup_join
from heatsieve.schemas import RAW_TOPIC
from heatsieve.sources.text_files import lines_to_messages
from heatsieve.storage.scratch import materialize
from heatsieve.storage.tables import AppendTable

TOPIC_PARTITIONS = 3

_FILE_GROUPS = 4096
_BROKER_ASSIGNED = 1


class FeedReport(NamedTuple):
    """Counts of messages that were delivered to the topic and that failed."""

    sent: int
    failed: int


class FeedError(RuntimeError):
    """Raised when the broker rejects a message or is unreachable.

    `report` counts the entire failing batch and all later batches as failed.
    """

    def __init__(self, report: FeedReport, first_unconfirmed: int) -> None:
        super().__init__(
            f"sent {report.sent} messages, {report.failed} failed or are unconfirmed: "
            f"those of each file from its message number {first_unconfirmed} on"
        )
        self.report = report


def assign_message_positions(
    lines_df: DataFrame, num_partitions: int = TOPIC_PARTITIONS, block_bits: int = 15
) -> DataFrame:
    """Convert lines to messages and assign each a position in its file and topic partition.

    `send_order` is the 1-based position within the file. `position` is the 0-based position within
    the `msg_partition`, ordered by file and then by line. Each block spans 2**`block_bits` lines.
    """
    block_keys = ["file_id", "block"]
    messages_df = lines_to_messages(lines_df).withColumn(
        "block", F.shiftright("line_no", block_bits)
    )
    sizes_df = materialize(
        messages_df.groupBy(*block_keys).agg(F.count("*").alias("size")), "line-blocks"
    )
    running_total = F.sum("size").over(Window.partitionBy("file_id").orderBy("block"))
    blocks_df = sizes_df.withColumns(
        {
            "msg_partition": _assign_file_bucket(num_partitions),
            "slice": _assign_file_bucket(_FILE_GROUPS),
            "sent_before": running_total - F.col("size"),
        }
    )
    blocks_df = with_sum_before(
        blocks_df, "placed_before", F.col("size"), ["msg_partition"], block_keys
    )
    rank = F.row_number().over(Window.partitionBy(*block_keys).orderBy("line_no"))
    return (
        messages_df.withColumn("rank", rank)
        .join(blocks_df, block_keys)
        .select(
            "file_id",
            "line_no",
            (F.col("sent_before") + F.col("rank")).alias("send_order"),
            "msg_partition",
            (F.col("placed_before") + F.col("rank") - 1).alias("position"),
            "raw_message",
        )
    )


def feed_folder(
    lines_df: DataFrame,
    table: AppendTable,
    topic: str = RAW_TOPIC,
    num_partitions: int = TOPIC_PARTITIONS,
) -> FeedReport:
    """Atomically append the messages to a folder that a `FolderTopic` can consume.

    Offsets continue from each partition's last stored offset. Records also include `file_id`,
    `line_no` and `send_order`, which consumers ignore.
    """
    messages_df = assign_message_positions(lines_df, num_partitions)
    offset = F.col("position")
    if table.exists():
        end_offsets_df = (
            table.read()
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("end"))
        )
        messages_df = lookup_join(
            messages_df, broadcast_if_small(end_offsets_df), ["msg_partition"], "left"
        )
        offset += F.zeroifnull("end")
    published_df = table.insert(
        messages_df.select(
            "msg_partition",
            offset.alias("msg_offset"),
            F.lit(topic).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("raw_message").cast("binary").alias("msg_value"),
            F.date_trunc("millisecond", F.current_timestamp()).alias("arrived_at"),
            F.lit(_BROKER_ASSIGNED).alias("timestamp_type"),
            "file_id",
            "line_no",
            "send_order",
        )
    )
    return FeedReport(sent=published_df.count(), failed=0)


def feed_broker(
    lines_df: DataFrame,
    send: Callable[[DataFrame], None],
    topic: str = RAW_TOPIC,
    num_partitions: int = TOPIC_PARTITIONS,
    wave_size: int = 10_000_000,
) -> FeedReport:
    """Publish every message at least once through `send`, such as `kafka_sink(servers).write`.

    Files are sent in parallel and in batches: each batch reads and sends only the next `wave_size`
    messages of every file. Raises `FeedError` if the broker rejects a message, e.g. as too large.
    """
    batch_expr = F.floor((F.col("send_order") - 1) / wave_size)
    batched_df = assign_message_positions(lines_df, num_partitions).withColumn(
        "wave", batch_expr
    )
    messages_df = materialize(batched_df, "messages", partition_by=["wave"])
    batch_sizes = [
        size for _, size in sorted(messages_df.groupBy("wave").count().collect())
    ]
    for batch_index in range(len(batch_sizes)):
        records_df = (
            messages_df.filter(F.col("wave") == batch_index)
            .repartition("file_id")
            .sortWithinPartitions("file_id", "send_order")
            .select(
                F.lit(topic).alias("topic"),
                F.col("msg_partition").cast("int").alias("partition"),
                F.col("raw_message").cast("binary").alias("value"),
            )
        )
        try:
            send(records_df)
        except Exception as exc:
            report = FeedReport(
                sum(batch_sizes[:batch_index]), sum(batch_sizes[batch_index:])
            )
            raise FeedError(report, batch_index * wave_size + 1) from exc
    return FeedReport(sent=sum(batch_sizes), failed=0)


def _assign_file_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("file_id", F.lit(num_buckets)), F.lit(num_buckets))
