"""Spark configuration and a session builder for the CLI. The library works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyspark
from pyspark.sql import SparkSession

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

# Messages compress so well that a default-sized split holds millions, leaving cores idle
# while the last straggler task finishes.
SMALL_SPLIT_CONFIG = {"spark.sql.files.maxPartitionBytes": "16m"}


def build_session_config(kafka: bool = False) -> dict[str, str]:
    """Build the Spark config, optionally with the Kafka connector. The launcher sets the master."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        # Unlike the default encoding, this supports predicate pushdown on timestamps.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    if kafka:
        settings["spark.jars.packages"] = KAFKA_CONNECTOR
    return settings


def build_session(app_name: str = "heatsieve", kafka: bool = False) -> SparkSession:
    """Get or create a SparkSession configured by `build_session_config`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=build_session_config(kafka))
        .getOrCreate()
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
