"""Helpers for inspecting Spark query plans and execution."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def count_spark_jobs(spark: SparkSession, query: StreamingQuery) -> int:
    """Count the Spark jobs started by a streaming query run, including its sink's jobs."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(query.runId))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that the enclosed block does not read them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    try:
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
