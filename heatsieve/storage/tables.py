"""Parquet tables with idempotent writes keyed by batch ID.

`foreachBatch` may replay a batch after a failure. These tables stage each batch in a hidden
folder and then rename it, so a batch is committed atomically and exactly once, and nothing is ever
overwritten. Like Spark's own checkpoints, they require a single writer and atomic renames.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatsieve.functions.times import utc_date
from heatsieve.operators.skew import is_broadcastable
from heatsieve.storage.files import StagedEntry, Folder
from heatsieve.storage.scratch import cached

Schema = StructType | str
Check = Callable[[DataFrame], None]
EpochDays = Sequence[int] | None

_BATCH_PREFIX = "batch="
_PART_NAME_PATTERN = re.compile(rf"{_BATCH_PREFIX}(\d+)-to-(\d+)")
_DATE_COLUMN = "event_date"
_OWNER_FILE = "_streaming_query"


def to_epoch_day(day: date) -> int:
    """Convert a date to days since 1970-01-01, the format used to filter date partitions."""
    return (day - date(1970, 1, 1)).days


class WriterConflictError(RuntimeError):
    """Raised when a table's batch IDs belong to another streaming query or an old checkpoint."""


class _Part(NamedTuple):
    """A subfolder holding the output of batches `first` through `last`."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{_BATCH_PREFIX}{self.first}-to-{self.last}"


class Table:
    """A folder of parts, where each part supersedes any others within its batch range.

    If `dated_by` names a timestamp column, each part is partitioned by that column's UTC date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        *,
        dated_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._dated_by = dated_by
        self._written: dict[_Part, StagedEntry] = {}
        self._last_offered: int | None = None

    def exists(self) -> bool:
        """Return whether any batch has been written, even an empty one."""
        return bool(self._names())

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        parts = self._parts()
        return parts[-1].last + 1 if parts else 0

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._rows(days=None)

    def read_for(self, incoming_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a superset of the current rows that match `incoming_df` on `keys`.

        Date partitions are pruned if `keys` includes the `dated_by` column. If the incoming keys
        are small enough to broadcast, other keys are filtered out without a shuffle. Cache
        `incoming_df` first, as it is evaluated several times.
        """
        days = None
        if self._dated_by in keys:
            # Safe to collect: there are fewer than four million dates with a four-digit year.
            dates_df = incoming_df.select(
                F.unix_date(utc_date(self._dated_by))
            ).distinct()
            days = [day for (day,) in dates_df.collect()]
        df = self._rows(days)
        key_hashes_df = incoming_df.select(F.xxhash64(*keys).alias("_wanted"))
        if not is_broadcastable(key_hashes_df):
            return df
        return df.join(
            F.broadcast(key_hashes_df), F.xxhash64(*keys) == F.col("_wanted"), "semi"
        )

    def superseded(self) -> list[str]:
        """Return the paths of parts that are no longer read and that the table's owner may delete.

        A run cleans up only the parts it wrote itself, never those of other runs.
        """
        return [
            self._folder / name
            for name in sorted(set(self._names()) - set(self._current()))
        ]

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith(_BATCH_PREFIX)]

    def _parts(self) -> list[_Part]:
        """Return the numbered parts that have not been superseded, oldest first."""
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self._names()))
        all_parts = [_Part(*map(int, match.groups())) for match in matches]
        active_parts: list[_Part] = []
        for part in sorted(all_parts, key=lambda part: (part.first, -part.last)):
            if not active_parts or part.last > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _current(self) -> list[str]:
        unnumbered = [
            name for name in self._names() if not _PART_NAME_PATTERN.fullmatch(name)
        ]
        return [part.name for part in self._parts()] + unnumbered

    def _rows(self, days: EpochDays) -> DataFrame:
        return self._load(self._current(), days)

    def _accepts(self, df: DataFrame, part: _Part) -> bool:
        """Return whether a batch still needs writing. All batch IDs must come from one query."""
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if self._folder.has(_OWNER_FILE):
            if self._folder.read_text(_OWNER_FILE) != query_id:
                raise WriterConflictError(
                    f"{self._folder.path} belongs to another checkpoint"
                )
        elif query_id:
            self._folder.write_text(_OWNER_FILE, query_id)
        # Avoid listing the whole folder while a stream's batch IDs are consecutive.
        is_next = query_id and self._last_offered == part.last - 1
        is_stored = (
            self._folder.has(part.name) if is_next else part.last < self.next_batch_id()
        )
        self._last_offered = part.last
        if is_stored and query_id:
            # A stateful query commits its state only when its output is consumed.
            df.write.format("noop").mode("append").save()
        return not is_stored

    def _write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
        few_files: bool = False,
    ) -> StagedEntry:
        self._schema = self._schema or df.schema
        if self._dated_by:
            df = df.withColumn(_DATE_COLUMN, utc_date(self._dated_by))
            partition_by = [_DATE_COLUMN, *partition_by]
        if few_files:
            df = df.hint("rebalance", *partition_by)
        staged = self._folder.draft()
        try:
            df.write.partitionBy(*partition_by).parquet(staged.path)
            if check:
                check(self._load([staged.name]))
        except Exception:
            staged.discard()
            raise
        staged.publish(name)
        return staged

    def _load(self, names: Iterable[str], days: EpochDays = None) -> DataFrame:
        paths = [self._folder / name for name in names]
        reader = self._spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        elif not paths:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        if not (self._dated_by and paths):
            return reader.parquet(*paths)
        df = reader.option("basePath", self._folder.path).parquet(*paths)
        if days is not None and _DATE_COLUMN in df.columns:
            epoch_day = F.unix_date(F.col(_DATE_COLUMN).cast("date"))
            if isinstance(days, range):
                df = df.filter(epoch_day.between(days.start, days.stop - 1))
            else:
                df = df.filter(epoch_day.isin(days))
        return df.drop(_BATCH_PREFIX.rstrip("="), _DATE_COLUMN)

    def _discard_superseded(self) -> None:
        """Delete superseded parts written by this run."""
        for part in self._written.keys() - set(self._parts()):
            self._written.pop(part).discard()


class AppendTable(Table):
    """An append-only table.

    Every `fold_at` batches appended by a run are compacted into one part with few files, so a
    long-running service produces one folder per hour rather than one per trigger.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        *,
        dated_by: str | None = None,
        fold_at: int = 240,
    ) -> None:
        super().__init__(spark, path, schema, dated_by=dated_by)
        self._fold_at = fold_at

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows under `batch_id`, unless that batch is already committed."""
        part = _Part(batch_id, batch_id)
        if self._accepts(df, part):
            self._written[part] = self._write(df, part.name)
            if len(self._written) >= self._fold_at:
                self._fold(self._written.__contains__)

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert rows without a batch ID and return them as read back from storage."""
        name = f"{_BATCH_PREFIX}inserted-{uuid4().hex}"
        entry = self._write(df, name, few_files=bool(self._dated_by))
        return (
            self._spark.read.schema(df.schema).parquet(entry.path).select(*df.columns)
        )

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert and return rows whose keys are not in the table. Keys must be unique in `df`.

        The existing keys returned by `read_for` are deduplicated and matched in a single shuffle.
        """
        if not self.exists():
            return self.insert(df)
        with cached(df):
            existing_df = self.read_for(df, keys).select(
                *keys, F.lit(True).alias("_is_stored")
            )
            combined_df = df.unionByName(existing_df, allowMissingColumns=True)
            aggs = [
                F.max(name).alias(name)
                for name in combined_df.columns
                if name not in keys
            ]
            merged_df = combined_df.groupBy(*keys).agg(*aggs)
            return self.insert(
                merged_df.filter(F.col("_is_stored").isNull()).select(*df.columns)
            )

    def read_section(self, batch_ids: range, days: range) -> DataFrame:
        """Read the given date partitions of the parts whose last batch is in `batch_ids`."""
        return self._load(
            [part.name for part in self._parts() if part.last in batch_ids], days
        )

    def free(self, batch_ids: range, days: range) -> list[str]:
        """Delete the partitions that `read_section` selects, if this run wrote them.

        Return the paths of the remaining selected partitions.
        """
        remaining_paths = []
        for part in (part for part in self._parts() if part.last in batch_ids):
            folder = Folder(self._spark, self._folder / part.name)
            for name in folder.names():
                if (
                    to_epoch_day(
                        date.fromisoformat(name.removeprefix(f"{_DATE_COLUMN}="))
                    )
                    not in days
                ):
                    continue
                if part in self._written:
                    self._written[part].discard_within(name)
                else:
                    remaining_paths.append(folder / name)
        return remaining_paths

    def compact(self) -> None:
        """Compact single-batch parts left by earlier runs, skipping already compacted parts.

        The original folders remain and are listed by `superseded`. Until they are deleted, use
        `read`, as reading the files directly returns duplicates.
        """
        self._fold(lambda part: part.first == part.last)

    def _fold(self, should_compact: Callable[[_Part], bool]) -> None:
        for is_eligible, adjacent_parts in groupby(self._parts(), should_compact):
            if is_eligible and len(parts := list(adjacent_parts)) > 1:
                merged = _Part(parts[0].first, parts[-1].last)
                self._write(
                    self._load(part.name for part in parts), merged.name, few_files=True
                )
        self._discard_superseded()


class SnapshotTable(Table):
    """A full-refresh table. The previous snapshot stays readable until the next refresh."""

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        *,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> None:
        """Publish a new snapshot, unless `check` raises when validating the staged data."""
        part = _Part(0, self.next_batch_id() if batch_id is None else batch_id)
        if self._accepts(df, part):
            self._discard_superseded()
            self._written[part] = self._write(df, part.name, partition_by, check)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where later batches replace earlier rows.

    A batch writes only its own rows, regardless of table size, and `read` returns the latest row
    per key. Compaction is tiered: every `fold_at` batches are merged into one part, every `fold_at`
    of those into a larger one, and so on. This keeps the part count and write amplification low.
    Superseded parts stay readable until the next compaction. If set, `dated_by` must be a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: Schema | None = None,
        *,
        dated_by: str | None = None,
        fold_at: int = 16,
    ) -> None:
        if fold_at < 2 or dated_by not in (None, *keys):
            raise ValueError("fold_at must be at least 2, and dated_by one of the keys")
        super().__init__(spark, path, schema, dated_by=dated_by)
        self.keys = list(keys)
        self._fold_at = fold_at

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. Keys must be unique within a batch."""
        part = _Part(batch_id, batch_id)
        if self._accepts(df, part):
            self._written[part] = self._write(df, part.name)
            self._fold(batch_id)

    def _rows(self, days: EpochDays) -> DataFrame:
        return self._latest(self._parts(), days)

    def _fold(self, batch_id: int) -> None:
        span = 1
        while (batch_id + 1) % (span * self._fold_at) == 0:
            span *= self._fold_at
        merged = _Part(batch_id + 1 - span, batch_id)
        parts = [part for part in self._parts() if part.first >= merged.first]
        if len(parts) > 1:
            self._discard_superseded()
            self._written[merged] = self._write(
                self._latest(parts), merged.name, few_files=True
            )

    def _latest(self, parts: Sequence[_Part], days: EpochDays = None) -> DataFrame:
        """Return the latest row for each key across the given parts.

        An anti join keeps the oldest part out of the window sort, but reads the later parts twice.
        If those need deduplicating anyway, it only pays off when the oldest part is larger than
        all of them combined.
        """
        names = [part.name for part in parts]
        if len(names) < 2:
            return self._load(names, days)
        base, *deltas = names
        if len(deltas) > 1 and self._folder.size(base) <= sum(
            map(self._folder.size, deltas)
        ):
            return self._newest(self._load(names, days))
        base_df = self._load([base], days)
        changes_df = self._load(deltas, days)
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        unchanged_df = base_df.join(changes_df, join_condition, "left_anti")
        return unchanged_df.unionByName(
            self._newest(changes_df) if len(deltas) > 1 else changes_df
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate loaded rows by key, keeping the row from the latest part."""
        last_batch = F.substring_index(
            F.substring_index("_metadata.file_path", "-to-", -1), "/", 1
        )
        key_window = Window.partitionBy(*self.keys).orderBy("_batch")
        return (
            versions_df.withColumn("_batch", last_batch.cast("long"))
            .withColumn("_replaced_by", F.lead("_batch").over(key_window))
            .filter(F.col("_replaced_by").isNull())
            .drop("_batch", "_replaced_by")
        )
