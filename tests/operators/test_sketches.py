"""Tests for sketch error bounds, using groups far larger than the sketch size."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from heatsieve import Windowing, parse_messages
from heatsieve.functions.times import HOUR
from heatsieve.operators import quality, sketches
from heatsieve.operators.windows import estimate_active_devices
from tests.support.compare import collect_tuples

NUM_ROWS = 400_000


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate readings for a single hour and country with unique delays and temperatures."""
    permuted_id = F.col("id") * 7919 % NUM_ROWS
    return spark.range(NUM_ROWS, numPartitions=16).select(
        (F.col("id") % (NUM_ROWS // 2)).cast("string").alias("device_id"),
        F.timestamp_micros(F.lit(0)).alias("event_timestamp"),
        F.timestamp_micros(permuted_id).alias("arrived_at"),
        (permuted_id / NUM_ROWS).alias("temperature"),
        F.lit("France").alias("country"),
    )


def test_delay_quantiles(crowd):
    [(_, count, *quantiles)] = collect_tuples(sketches.hourly_delay_quantiles(crowd))
    assert count == NUM_ROWS
    assert [delay / NUM_ROWS for delay in quantiles] == pytest.approx(
        [0.5, 0.9, 0.99], abs=0.002
    )


def test_temperature_quantiles(crowd):
    [quantiles] = collect_tuples(
        sketches.daily_temperature_quantiles(crowd), "p05", "p50", "p95"
    )
    assert quantiles == pytest.approx((0.05, 0.5, 0.95), abs=0.01)


def test_distinct_devices(crowd):
    [(estimate,)] = collect_tuples(
        estimate_active_devices(crowd, Windowing(HOUR)), "approx_devices"
    )
    assert estimate == pytest.approx(NUM_ROWS // 2, rel=0.05)


def test_finds_heavy_hitters_among_many_unique_values(spark):
    bucket = F.col("id") % 1000
    text = (
        F.when(bucket < 300, "common")
        .when(bucket < 310, "enough")
        .when(bucket < 314, "rare")
    )
    malformed_df = spark.range(100_000).select(
        text.otherwise(F.hex("id")).alias("raw_message")
    )
    frequent_df = sketches.frequent_bad_values(parse_messages(malformed_df))
    counts = dict(collect_tuples(frequent_df, "bad_value", "approx_count"))
    assert counts == pytest.approx({"common": 30_000, "enough": 1000}, abs=250)


def test_sample_is_uniform_and_independent_of_row_order(spark):
    malformed_df = spark.range(20_000).select(
        (F.col("id") / 5000).cast("long").alias("msg_partition"),
        (F.col("id") % 5000).alias("msg_offset"),
        F.lit("broken").alias("raw_message"),
    )

    def collect_sample(messages_df, seed: int = 0) -> list[tuple]:
        sample_df = quality.sample_rejects(parse_messages(messages_df), 800, seed)
        return collect_tuples(sample_df, "msg_partition", "msg_offset", "sample_no")

    sample = collect_sample(malformed_df)
    assert (
        sample
        == collect_sample(malformed_df.repartition(3))
        != collect_sample(malformed_df, seed=1)
    )
    assert all(
        150 < count < 250 for count in Counter(row[0] for row in sample).values()
    )
