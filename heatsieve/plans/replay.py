"""Replay a recorded topic through a streaming job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatsieve.operators.parsing import decode_records, parse_messages
from heatsieve.operators.validation import keep_readings
from heatsieve.session import SMALL_SPLIT_CONFIG, defaults
from heatsieve.sources.dataset import Dataset
from heatsieve.sources.deliveries import DailyReplayTopic
from heatsieve.storage.scratch import resolve_work_folder
from heatsieve.storage.tables import KeyedTable, SnapshotTable
from heatsieve.streaming.runner import StreamJob, Watcher
from heatsieve.streaming.sinks import file_sink

# Use a short trigger interval because the recorded data is already available.
_TRIGGER_INTERVAL = timedelta(milliseconds=100)


class Replay:
    """Replays a dataset's topic as a stream, managing the consuming job and its output directory.

    By default, records arrive as a single backlog, so none are late. With `daily`, they are
    delivered one arrival date at a time, and the job is restarted between deliveries. Enable
    `count_state` when logging the job's progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        *,
        daily: bool = False,
        count_state: bool = False,
    ) -> None:
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.folder = resolve_work_folder(spark, work_dir)
        self.job = StreamJob(spark, self.folder / "checkpoint", count_state=count_state)
        self.topic = self.data.topic()
        self.deliveries = None
        if daily:
            self.deliveries = DailyReplayTopic(
                self.topic.read(spark), self.folder / "input"
            )
            self.topic = self.deliveries.topic

    def messages(self) -> DataFrame:
        """Return the stream of records with their decoded `raw_message`."""
        return decode_records(self.topic.stream(self.spark))

    def events(self) -> DataFrame:
        """Return the stream of parsed records."""
        return parse_messages(self.messages())

    def readings(self) -> DataFrame:
        """Return the stream of valid readings."""
        return keep_readings(self.events())

    def run(self, watch: Watcher | None = None) -> None:
        """Run the job until all recorded data has been processed."""
        with defaults(self.spark, SMALL_SPLIT_CONFIG):
            if not self.deliveries or self.deliveries.is_resumed:
                self.job.catch_up(watch)
            while self.deliveries and self.deliveries.deliver_next():
                self.job.catch_up(watch)

    def serve(self) -> None:
        """Run the job continuously, delivering the next day's records whenever it catches up."""

        def advance_and_check_done(queries: Mapping[str, StreamingQuery]) -> bool:
            for query in queries.values():
                query.processAllAvailable()
            return not self.deliveries.deliver_next()

        with defaults(self.spark, SMALL_SPLIT_CONFIG):
            self.job.serve(_TRIGGER_INTERVAL, advance_and_check_done)

    def upserted(
        self, name: str, stream_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Run the stream in update mode, upserting into a table, and return its contents."""
        table = KeyedTable(self.spark, self.folder / name, key_cols, stream_df.schema)
        self.job.add(name, stream_df, table.upsert, "update")
        self.run()
        return table.read()

    def republished(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Run the stream in complete mode, writing a snapshot per batch, and return the latest."""
        table = SnapshotTable(self.spark, self.folder / name, stream_df.schema)
        self.job.add(name, stream_df, table.replace, "complete")
        self.run()
        return table.read()

    def appended(
        self, name: str, stream_df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Run the stream in append mode, writing to a file sink, and return its contents."""
        sink = file_sink(self.folder.subfolder(name), file_format)
        self.job.add(name, stream_df, sink)
        self.run()
        return (
            self.spark.read.format(file_format)
            .schema(stream_df.schema)
            .options(**sink.options)
            .load()
        )
