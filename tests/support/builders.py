"""Builders for small test inputs. All devices, messages and measurements are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatsieve import FolderTopic, decode_records, keep_readings, parse_messages
from heatsieve.schemas import READING_SCHEMA, RECORD_SCHEMA
from heatsieve.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 1, 1, 10)
ABSENT = object()


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the UTC timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def message(time: datetime = START, **members: object) -> str:
    """Build a JSON event from valid defaults. `members` sets fields, or omits them if `ABSENT`."""
    defaults = {
        "device_id": "d1",
        "event_time": time.isoformat(timespec="microseconds"),
        "temperature": 20.0,
        "country": "France",
    }
    payload = {
        name: value
        for name, value in (defaults | members).items()
        if value is not ABSENT
    }
    return json.dumps(payload, ensure_ascii=False)


def record(
    offset: int,
    value: str | bytes | None,
    arrived_at: datetime = START,
    partition: int = 0,
    key: str | bytes | None = None,
) -> tuple:
    """Build a row matching `RECORD_SCHEMA`."""
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    return partition, offset, "raw-events", key, value, arrived_at, 1


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows, interpreting timestamps as UTC."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create readings from (device, time, temperature[, country]) rows; country defaults to France."""
    return make_dataframe(spark, [(*row, "France")[:4] for row in rows], READING_SCHEMA)


def make_records(
    spark: SparkSession, values: Iterable[str | bytes | None]
) -> DataFrame:
    """Create a DataFrame with one record per message and offsets starting at 0."""
    return make_dataframe(
        spark, [record(*pair) for pair in enumerate(values)], RECORD_SCHEMA
    )


def write_dataset(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> Path:
    """Write a Parquet dataset, creating empty tables for any missing from `tables`."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


class GrowingTopic:
    """A folder-backed test topic that appends one file of records per send."""

    def __init__(
        self, spark: SparkSession, folder: Path, max_files_per_batch: int | None = None
    ) -> None:
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._next_offset = 0
        self.topic = FolderTopic(str(folder), max_files_per_batch)

    def send(self, *values: str | bytes | None, arrived_at: datetime = START) -> None:
        """Publish the messages atomically as a single file."""
        rows = [
            record(self._next_offset + n, value, arrived_at)
            for n, value in enumerate(values)
        ]
        staging_path = self._folder / "_incomplete"
        pq.write_table(_to_arrow_table(rows, RECORD_SCHEMA), staging_path)
        # Spark processes files in modification time order, so each file needs a distinct mtime.
        os.utime(staging_path, (0, START.timestamp() + self._next_offset))
        staging_path.rename(self._folder / f"{self._next_offset}.parquet")
        self._next_offset += len(rows)

    def messages(self) -> DataFrame:
        """Return a streaming DataFrame of all records with their decoded `raw_message`."""
        return decode_records(self.topic.stream(self._spark))

    def readings(self) -> DataFrame:
        """Return a streaming DataFrame of all valid readings."""
        return keep_readings(parse_messages(self.messages()))


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row, strict=True)) for row in rows], pa_schema
    )
