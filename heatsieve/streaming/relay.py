"""Chain a job's queries through intermediate files, so that the source is read only once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatsieve.storage.files import StagedEntry, Folder
from heatsieve.streaming.progress import CommittedBatchWatcher
from heatsieve.streaming.runner import StreamJob

_BATCH_ID_COLUMN = "relayed_batch"


class Relay:
    """A checkpoint subdirectory that the `sender` query writes to and `receiver` streams from.

    Each batch is delivered exactly once. It is deleted as soon as both queries have committed it,
    provided that happens in the run that wrote it, so the directory holds only in-flight batches.
    """

    def __init__(self, job: StreamJob, sender: str, receiver: str, schema: str) -> None:
        self._spark = job.spark
        self._sender = sender
        self._receiver = receiver
        self._folder = Folder(
            job.spark, job.checkpoint.subfolder(f"{sender}_to_{receiver}")
        )
        self._schema = f"{schema}, {_BATCH_ID_COLUMN} bigint"
        self._progress = CommittedBatchWatcher()
        self._under_way: dict[int, StagedEntry] = {}
        self._received: set[int] = set()
        job.watchers.append(self._tidy)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a batch from the sender unless it is empty. The caller should cache the batch."""
        name = f"batch-{batch_id}"
        if self._folder.has(name):
            return
        staged = self._folder.draft()
        batch_df.withColumn(
            _BATCH_ID_COLUMN, F.lit(batch_id).cast("long")
        ).write.parquet(staged.path)
        # An empty write produces at most one file, so skip `isEmpty` when there are several.
        if len(Folder(self._spark, staged.path).names()) > 1 or not batch_df.isEmpty():
            self._under_way[batch_id] = staged
            staged.publish(name)
        else:
            staged.discard()

    def stream(self) -> DataFrame:
        """Return the receiver's input stream. Consumed batches may be deleted during listing."""
        reader = self._spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        df = reader.schema(self._schema).parquet(self._folder.path)
        return df.observe(
            _BATCH_ID_COLUMN, F.collect_set(_BATCH_ID_COLUMN).alias("numbers")
        ).drop(_BATCH_ID_COLUMN)

    def _tidy(self, queries: Mapping[str, StreamingQuery]) -> None:
        for name, progress in self._progress.new(queries):
            if name == self._receiver and _BATCH_ID_COLUMN in progress.observedMetrics:
                self._received.update(
                    progress.observedMetrics[_BATCH_ID_COLUMN].numbers
                )
        # Wait for the sender to commit before deleting a batch, or a retry would write it again.
        for batch_id in [
            n for n in self._received if n <= self._progress.last(self._sender)
        ]:
            self._received.remove(batch_id)
            if staged := self._under_way.pop(batch_id, None):
                staged.discard()
