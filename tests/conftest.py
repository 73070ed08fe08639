from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session in a non-UTC time zone to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("heatsieve-tests")
        .config("spark.driver.memory", "6g")
        # Test queries are so short that the optimizing JIT compiler would only slow them down.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])
