"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from heatsieve.storage.files import Folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that all executors can access, kept until the application ends."""
    return Folder(spark, _get_shared_folder(spark)).create_temporary(purpose)


def resolve_work_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output folder: `path` if given, otherwise a new scratch folder."""
    return Folder(spark, create_scratch_folder(spark, "work") if path is None else path)


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write a DataFrame to a scratch folder and read it back.

    Use this for results that are reused or that end an iteration step. Unlike cached data, the
    files survive executor loss and give Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the `with` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="heatsieve-"))
    return sc.getCheckpointDir()
