"""Helpers for multi-stage jobs: materialization, skewed joins and Arrow-based Python transforms."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatsieve.operators.skew import find_hot_keys, salted_left_join
from heatsieve.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_OUTPUT_BATCH = 256


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up the upstream shuffle files.

    Downstream stages can then survive executor loss, and a job only needs enough disk for its
    largest step rather than for all steps combined.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df, purpose)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a materialized `df` to a lookup table with one row per key, salting hot keys."""
    return salted_left_join(df, lookup_df, keys, find_hot_keys(df, keys))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def decode_utf8_texts(texts: pa.Array) -> list[str]:
    """Decode binary texts. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [(text or b"").decode(errors="replace") for text in texts.to_pylist()]


def map_rows(
    df: DataFrame, transform: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator using Arrow, with bounded memory.

    The generator receives named tuples, with structs as dicts and numeric arrays as NumPy arrays,
    and must yield tuples that match `schema`.
    """
    limit_arrow_batch_size(df.sparkSession)
    column_names = df.columns
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", column_names)._make
        input_rows = (
            make_row(row)
            for batch in batches
            for row in zip(*map(_values, batch.columns))
        )
        output_rows = iter(transform(input_rows))
        while chunk := list(islice(output_rows, _ROWS_PER_OUTPUT_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(transform_batches, schema)


def _values(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        flat_values = column.values.to_numpy()
        return [
            flat_values[start:end] for start, end in pairwise(column.offsets.to_numpy())
        ]
    return column.to_pylist()
