"""Tests for sequence operators. Partitioning a sequence into time slices must not change results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby
from statistics import fmean, median_low

import pytest
from pyspark.sql import functions as F

from heatsieve.operators import sequences
from heatsieve.operators.skew import HOT_KEY_THRESHOLD
from tests.support.brute_force import group_by
from tests.support.builders import at, make_dataframe
from tests.support.compare import collect_rows, collect_tuples


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple]]:
    """Build series for a bursty hot key with a long constant run, a pre-1970 key and two small keys."""
    rng = random.Random(3)
    times_by_key = {
        "busy": [at(seconds=n) for n in range(600)]
        + [at(days=n) for n in range(1, 200)],
        "early": [at(days=n) for n in range(-19_800, -19_650)],
        "quiet": [at(n) for n in range(9)],
        "lone": [at()],
    }

    def generate_value(n: int) -> int:
        return 7 if 200 < n < 500 else rng.choice([1, 1, 1, n])

    return {
        key: [(time, generate_value(n)) for n, time in enumerate(times)]
        for key, times in times_by_key.items()
    }


@pytest.fixture(scope="module", params=[20, HOT_KEY_THRESHOLD], ids=["cut", "whole"])
def sliced(request, spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    points_df = make_dataframe(spark, rows, "key string, time timestamp, value bigint")
    return sequences.with_time_slices(points_df, "key", "time", max_rows=request.param)


def test_previous_row(sliced, series):
    expected = [
        (key, time, *previous)
        for key, points in series.items()
        for previous, (time, _) in zip([(None, None), *points], points)
    ]
    lagged_df = sequences.with_previous(sliced, "key", "time", "value")
    assert collect_tuples(
        lagged_df, "key", "time", "previous_at", "previous_value"
    ) == sorted(expected)


def test_previous_value_is_forward_filled_across_all_null_slices(sliced, series):
    with_nulls_df = sliced.withColumn("value", F.nullif("value", F.lit(7)))
    lagged_df = sequences.with_previous(with_nulls_df, "key", "time", "value").filter(
        "key = 'busy'"
    )
    actual = collect_tuples(lagged_df, "time", "previous_at", "previous_value")
    assert {row[1:] for row in actual[201:501]} == {series["busy"][200]}


def test_running_maximum_and_sum(sliced, series):
    preceding_values = {
        (key, time): [value for _, value in points[:n]]
        for key, points in series.items()
        for n, (time, _) in enumerate(points)
    }
    running_max_df = sequences.with_max_before(
        sliced, "max", F.col("value"), ["key"], "time"
    )
    result_df = sequences.with_sum_before(
        running_max_df, "sum", F.col("value"), ["key"], ["time"]
    )
    expected = [
        (*row, max(values, default=None), sum(values))
        for row, values in preceding_values.items()
    ]
    assert collect_tuples(result_df, "key", "time", "max", "sum") == sorted(expected)


def test_history(sliced, series):
    actual = collect_rows(
        sequences.with_history(sliced, "key", "time", "value", depth=3)
    )
    assert len(actual) == sum(map(len, series.values()))
    for row in actual:
        preceding = [point for point in series[row["key"]] if point[0] < row["time"]]
        latest = [
            (entry["at"].replace(tzinfo=None), entry["value"])
            for entry in row["latest"]
        ]
        assert latest == preceding[:-4:-1]
        assert row["mean_before"] == (
            fmean(value for _, value in preceding) if preceding else None
        )


def test_runs(sliced, series):
    expected = []
    for key, points in series.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for run, next_at in zip(runs, next_starts):
            expected.append((key, run[0][1], run[0][0], run[-1][0], len(run), next_at))
    assert collect_tuples(sequences.runs(sliced, "key", "time", "value")) == sorted(
        expected
    )


def test_lookback_spans_slice_boundaries(spark):
    def count_recent(window):
        lookback_window = window.orderBy(F.unix_seconds("time")).rangeBetween(-180, -1)
        return {"recent": F.count("*").over(lookback_window)}

    df = make_dataframe(
        spark,
        [("a", at(minute)) for minute in range(500)],
        "key string, time timestamp",
    )
    result_df = sequences.with_lookback(
        df, "key", "time", timedelta(minutes=3), count_recent
    )
    assert collect_tuples(result_df) == [
        ("a", at(minute), min(minute, 3)) for minute in range(500)
    ]


def test_hot_key_concentrated_in_one_minute_is_split_into_bounded_slices(spark):
    is_hot_key = F.col("id") % 3 == 0
    skewed_df = spark.range(90_000).select(
        F.when(is_hot_key, -1).otherwise(F.col("id") % 1000).alias("key"),
        F.timestamp_micros(
            F.col("id") * F.when(is_hot_key, 600).otherwise(10**7)
        ).alias("time"),
    )
    slice_sizes = Counter(
        collect_tuples(
            sequences.with_time_slices(skewed_df, "key", "time", 5000), "key", "slice"
        )
    )
    assert max(slice_sizes.values()) <= 5000
    assert {key for key, slice_id in slice_sizes if slice_id is not None} == {-1}


def test_subsecond_burst_gets_finer_slices_than_the_rest_of_its_key(spark):
    burst_df = spark.range(0, 800_000, 2)
    sparse_df = spark.range(10**7, 10**8, 10**4)
    df = burst_df.union(sparse_df).select(
        F.lit(1).alias("key"), F.timestamp_micros("id").alias("at")
    )
    slice_counts_df = (
        sequences.with_time_slices(df, "key", "at").groupBy("slice").count()
    )
    slice_sizes = [size for _, size in collect_tuples(slice_counts_df)]
    assert (
        sum(slice_sizes),
        max(slice_sizes) <= HOT_KEY_THRESHOLD,
        len(slice_sizes) < 200,
    ) == (409_000, True, True)


@pytest.mark.parametrize("bucket_bits", [0, 2, 3, 18, 31])
def test_lower_medians(spark, bucket_bits):
    rng = random.Random(4)
    rows = [
        (size, rng.randrange(-20, 20)) for size in range(1, 30) for _ in range(size)
    ]
    rows += [(0, -(2**62)), (0, 2**62)]
    counts_df = make_dataframe(spark, rows, "k int, v bigint").groupBy("k", "v").count()
    medians_df = sequences.compute_lower_medians(
        counts_df, "k", "v", "count", bucket_bits
    )
    values_by_key = group_by(rows, lambda row: row[0], lambda row: row[1])
    assert dict(collect_tuples(medians_df)) == {
        key: median_low(values) for key, values in values_by_key.items()
    }
