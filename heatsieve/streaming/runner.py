"""Run and manage a group of checkpointed streaming queries as one job."""

from __future__ import annotations

import json
import threading
import zlib
from collections.abc import Callable, Collection, Mapping
from datetime import timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from heatsieve.functions.times import to_interval
from heatsieve.operators.windows import TRIGGER_INTERVAL
from heatsieve.session import defaults
from heatsieve.storage.files import Folder
from heatsieve.streaming.sinks import NativeSink, Sink

Watcher = Callable[[Mapping[str, StreamingQuery]], bool | None]

_POLL_INTERVAL_SECONDS = 1

_STREAMING_CONFIG = {
    # Keep state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Merge session windows within each partition before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Batches are cached for only seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Tracking the row count costs the state store an extra lookup on every write and delete.
_NO_ROW_TRACKING_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

# Long-running jobs upload only each batch's changelog; snapshots and cleanup run in the background.
_SERVING_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

# Short runs end before background maintenance starts, so clean up and unload state on each commit.
_CATCH_UP_CONFIG = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

# On a mounted file system, the default manager starts several processes for every file it writes.
_LOCAL_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session config at startup, so jobs must apply their configs one at a time.
_config_lock = threading.Lock()


class StreamJob:
    """Named streaming queries that share a checkpoint directory, and start and stop together.

    Each run resumes from the checkpoint. The callbacks in `watchers` are called on every run, in
    the same way as the `watch` callback passed to `serve`.

    Disabling `count_state` makes state updates about a third cheaper, but progress reports then
    show 0 state rows. `ProgressLog` needs that count. The setting can change between runs.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, *, count_state: bool = True
    ) -> None:
        self.spark = spark
        self.checkpoint = Folder(spark, checkpoint)
        self.watchers: list[Watcher] = []
        self._tuning = (
            _STREAMING_CONFIG
            if count_state
            else _STREAMING_CONFIG | _NO_ROW_TRACKING_CONFIG
        )
        self._writers: dict[str, DataStreamWriter] = {}
        self._turns: dict[str, int] = {}

    def add(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        mode: str = "append",
        after: str | None = None,
    ) -> StreamJob:
        """Add a query that writes the stream in append, update or complete mode.

        `after` names an upstream query that must finish before `catch_up` starts this one.
        """
        if name in self._writers:
            raise ValueError(f"the job already has a query named {name}")
        # Active queries need unique names, even when one session runs the same job twice.
        unique_name = f"{name}_{zlib.crc32(self.checkpoint.path.encode()):08x}"
        writer = df.writeStream.queryName(unique_name).outputMode(mode)
        writer = writer.option("checkpointLocation", self.checkpoint / name)
        if isinstance(sink, NativeSink):
            writer = writer.format(sink.format).options(**sink.options)
            if sink.partition_by:
                writer = writer.partitionBy(*sink.partition_by)
        else:
            writer = writer.foreachBatch(sink)
        self._writers[name] = writer
        self._turns[name] = self._turns[after] + 1 if after else 0
        return self

    def catch_up(self, watch: Watcher | None = None) -> None:
        """Process all currently available data, then stop."""
        sorted_names = sorted(self._turns, key=self._turns.get)
        query_groups = [
            list(names) for _, names in groupby(sorted_names, self._turns.get)
        ]
        self._run(query_groups, {"availableNow": True}, _CATCH_UP_CONFIG, watch)

    def serve(
        self, trigger: timedelta = TRIGGER_INTERVAL, watch: Watcher | None = None
    ) -> None:
        """Process a batch per trigger interval until interrupted, or until a query fails.

        `watch` is called with the queries, keyed by name, about once a second and once more after
        they stop. It can end the run by returning True.
        """
        self._run(
            [list(self._writers)],
            {"processingTime": to_interval(trigger)},
            _SERVING_CONFIG,
            watch,
        )

    def read_state(self, name: str) -> DataFrame:
        """Read a query's state store as of its last batch, as `key` and `value` columns."""
        return self.spark.read.format("statestore").load(self.checkpoint / name)

    def next_batch_id(self, name: str) -> int:
        """Return the ID following the query's last committed batch, or 0 if there is none."""
        committed_ids = Folder(self.spark, self.checkpoint / f"{name}/commits").names()
        return max(map(int, committed_ids), default=-1) + 1

    def late_watermark(self, name: str, batch_id: int) -> int:
        """Return the previous batch's watermark in ms, which this batch uses to drop late rows."""
        if not batch_id:
            return 0
        offsets = self.checkpoint.read_text(f"{name}/offsets/{batch_id - 1}")
        return json.loads(offsets.splitlines()[1])["batchWatermarkMs"]

    def _run(
        self,
        query_groups: list[list[str]],
        trigger: Mapping[str, str | bool],
        settings: dict[str, str],
        watch: Watcher | None,
    ) -> None:
        queries: dict[str, StreamingQuery] = {}

        def poll_watchers() -> bool:
            stop_requests = [
                watcher(queries) for watcher in (*self.watchers, watch) if watcher
            ]
            return any(stop_requests)

        def run_query_groups() -> None:
            for names in query_groups:
                with _config_lock, defaults(self.spark, self._settings() | settings):
                    for name in names:
                        queries[name] = self._writers[name].trigger(**trigger).start()
                while _any_running(queries.values()):
                    if poll_watchers():
                        return

        try:
            run_query_groups()
        finally:
            for query in queries.values():
                query.stop()
        poll_watchers()

    def _settings(self) -> dict[str, str]:
        # State partitions are never coalesced, and their count cannot change after the first run.
        cores = self.spark.sparkContext.defaultParallelism
        is_local = self.spark.sparkContext.master.startswith("local")
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(cores if is_local else max(200, cores))
        }
        return (
            self._tuning
            | shuffle_config
            | (_LOCAL_CHECKPOINT_CONFIG if self.checkpoint.is_local else {})
        )


def _any_running(queries: Collection[StreamingQuery]) -> bool:
    """Return whether any query is active, waiting briefly if so. Re-raise any query failure."""
    running = [query for query in queries if query.isActive]
    for query in queries:
        if error := query.exception():
            raise error
    if running:
        running[0].awaitTermination(_POLL_INTERVAL_SECONDS)
    return bool(running)
