"""Readers and writers for JSON Lines files, with one message per line."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatsieve.functions.text import decode_utf8, strip
from heatsieve.operators.skew import lookup_join
from heatsieve.sources.topics import create_file_stream_reader
from heatsieve.storage.scratch import materialize

_BYTE_ORDER_MARK = "\ufeff"


def lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert `line_text` to `raw_message`, only stripping whitespace and dropping blank lines."""
    stripped = lines.withColumn("raw_message", strip(F.col("line_text"))).drop(
        "line_text"
    )
    return stripped.filter(F.col("raw_message") != "")


def stream_messages(
    spark: SparkSession,
    path: str,
    max_files_per_batch: int | None = None,
    max_file_age: timedelta | None = None,
) -> DataFrame:
    """Stream messages from the text files in a directory, picking up new files as they arrive."""
    lines = create_file_stream_reader(spark, max_files_per_batch, max_file_age).text(
        path
    )
    return lines_to_messages(lines.select(_decode_line_text()))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of `file_id` (the file path), `line_no` (1-based) and `line_text`.

    Large files are read in parallel splits. Lines within a split get consecutive IDs as they are
    read, so adding a per-split offset converts those IDs to line numbers.
    """
    raw_lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        _decode_line_text(),
    )
    lines = materialize(raw_lines, "lines")
    cumulative_window = Window.partitionBy("file_id").orderBy("split")
    line_offset = F.sum("lines").over(cumulative_window) - F.col("last_id")
    split_offsets = (
        lines.groupBy("file_id", "split")
        .agg(F.count("*").alias("lines"), F.max("id").alias("last_id"))
        .select("file_id", "split", line_offset.alias("correction"))
    )
    line_no = (F.col("id") + F.col("correction")).alias("line_no")
    return lookup_join(lines, split_offsets, ["file_id", "split"]).select(
        "file_id", line_no, "line_text"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write `line_text` to a new directory of text files so that messages round-trip unchanged."""
    text = F.col("line_text")
    # The reader drops a byte order mark at the start of a file, so prepend a space to preserve it.
    escaped_text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(" "), text)
    ).otherwise(text)
    lines.select(escaped_text).write.text(path)


def _decode_line_text() -> Column:
    return decode_utf8(F.col("value")).alias("line_text")
