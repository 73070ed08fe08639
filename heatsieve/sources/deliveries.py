"""Replay of historical records into a file-backed topic, one day at a time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from heatsieve.functions.times import utc_date
from heatsieve.schemas import RECORD_ID
from heatsieve.session import SMALL_SPLIT_CONFIG, defaults
from heatsieve.sources.topics import FolderTopic
from heatsieve.storage.files import Folder

# Parsing costs far more than reading, so use small row groups to split each file across cores.
# Messages, offsets and timestamps have high cardinality, so dictionary encoding would not help.
_PARQUET_OPTIONS = {"parquet.block.size": 4 * 2**20, "parquet.enable.dictionary": False}


class DailyReplayTopic:
    """A topic that receives the records of one UTC arrival date per step, oldest first.

    Simulates running a daily job over historical data, including late data and restarts. The input
    is read once; each step only renames that date's partition directory. Records already delivered
    by an earlier run under the same path are skipped.
    """

    def __init__(self, records: DataFrame, path: str) -> None:
        spark = records.sparkSession
        root = Folder(spark, path)
        self._pending = Folder(spark, f"{root.create_temporary('pending')}/dates")
        self._delivered = Folder(spark, root.subfolder("topic"))
        self.topic = FolderTopic(self._delivered.path)
        self.is_resumed = bool(self._delivered.names())
        if self.is_resumed:
            records = records.join(self.topic.read(spark), list(RECORD_ID), "left_anti")
        writer = records.withColumn("arrival_date", utc_date("arrived_at")).write
        with defaults(spark, SMALL_SPLIT_CONFIG):
            writer.options(**_PARQUET_OPTIONS).parquet(
                self._pending.path, partitionBy="arrival_date"
            )

    def deliver_next(self) -> date | None:
        """Publish the oldest pending partition and return its date, or None if none remain."""
        if not (pending_partitions := self._pending.names()):
            return None
        delivery_id = len(self._delivered.names())
        self._pending.move(
            pending_partitions[0], self._delivered / f"delivery-{delivery_id}"
        )
        return date.fromisoformat(pending_partitions[0].removeprefix("arrival_date="))
