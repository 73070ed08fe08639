"""Anomaly detection and gap filling for per-device time series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from heatsieve.functions.times import HOUR, MINUTE, to_micros, micros_between
from heatsieve.operators.sequences import (
    with_time_slices,
    runs,
    with_lookback,
    with_previous,
)
from heatsieve.operators.skew import find_hot_keys, salted_left_join
from heatsieve.operators.validation import keep_readings
from heatsieve.operators.windows import WINDOW_SIZE
from heatsieve.rules import BASIC_RULES, Rules
from heatsieve.schemas import RECORD_ID

_POINT_KEYS = ("device_id", "event_timestamp")


def deduplicate_points(readings_df: DataFrame) -> DataFrame:
    """Keep the highest temperature per device and timestamp, and assign time slices."""
    deduplicated_df = readings_df.groupBy(*_POINT_KEYS).agg(
        F.max("temperature").alias("temperature")
    )
    return with_time_slices(deduplicated_df, *_POINT_KEYS)


def with_previous_point(readings_df: DataFrame) -> DataFrame:
    """Return each device's deduplicated points with `previous_at` and `previous_temperature`."""
    lagged_df = with_previous(
        deduplicate_points(readings_df), *_POINT_KEYS, "temperature"
    ).drop("slice")
    return lagged_df.withColumnRenamed("previous_value", "previous_temperature")


def find_stuck_runs(readings_df: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of at least `min_points` consecutive points with the same temperature."""
    return (
        runs(deduplicate_points(readings_df), *_POINT_KEYS, "temperature")
        .filter(F.col("point_count") >= min_points)
        .select("device_id", "first_at", "last_at", "temperature", "point_count")
    )


def find_jumps(
    readings_df: DataFrame,
    threshold_degrees: float = 10.0,
    max_gap: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Find changes above `threshold_degrees` between consecutive points at most `max_gap` apart."""
    change = F.abs(F.col("temperature") - F.col("previous_temperature"))
    is_within_gap = micros_between("previous_at", "event_timestamp") <= to_micros(
        max_gap
    )
    return with_previous_point(readings_df).filter(
        is_within_gap & (F.round(change, 6) > threshold_degrees)
    )


def find_conflicts(readings_df: DataFrame) -> DataFrame:
    """Find timestamps where a device sent conflicting values, and report the last to arrive."""
    versions_df = readings_df.groupBy(*_POINT_KEYS, "temperature", "country").agg(
        F.count("*").alias("copies"),
        F.max(F.struct("arrived_at", *RECORD_ID)).alias("arrival"),
    )
    return (
        versions_df.groupBy(*_POINT_KEYS)
        .agg(
            F.sum("copies").alias("event_count"),
            F.count("*").alias("version_count"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.max_by("temperature", "arrival").alias("last_temperature"),
            F.max_by("country", "arrival").alias("last_country"),
        )
        .filter(F.col("version_count") > 1)
    )


def impute_temperatures(
    events_df: DataFrame, max_gap: timedelta = 10 * MINUTE, rules: Rules = BASIC_RULES
) -> DataFrame:
    """Return events missing only a temperature, forward-filled from the device's last valid one.

    The donor is the latest point at or before the event and at most `max_gap` earlier. Distinct
    timestamps are matched to donors first, so duplicate events cannot skew a single task.
    """
    temperature = F.col("temperature")
    missing_df = events_df.filter(
        temperature.isNull() | (temperature == rules.sentinel_temperature)
    )
    placeholder_df = missing_df.withColumn("temperature", F.lit(rules.min_temperature))
    targets_df = keep_readings(placeholder_df, rules).select(*_POINT_KEYS, "country")
    donors_df = keep_readings(events_df, rules).select(*_POINT_KEYS, "temperature")
    points_df = (
        donors_df.unionByName(targets_df.select(*_POINT_KEYS), allowMissingColumns=True)
        .groupBy(*_POINT_KEYS)
        .agg(
            F.max(temperature).alias("temperature"),
            F.max(temperature.isNull()).alias("wanted"),
        )
    )
    matches_df = (
        with_previous(
            with_time_slices(points_df, *_POINT_KEYS), *_POINT_KEYS, "temperature"
        )
        .filter("wanted")
        .select(
            *_POINT_KEYS,
            F.coalesce(temperature, "previous_value").alias("filled_temperature"),
            F.nvl2(temperature, "event_timestamp", "previous_at").alias("donor_at"),
        )
        .filter(micros_between("donor_at", "event_timestamp") <= to_micros(max_gap))
    )
    return salted_left_join(
        targets_df, matches_df, _POINT_KEYS, find_hot_keys(targets_df, _POINT_KEYS)
    )


def fill_gaps(
    windows_df: DataFrame,
    window_size: timedelta = WINDOW_SIZE,
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Linearly interpolate missing windows between device windows starting up to `max_gap` apart."""

    def build_gap_columns(window: WindowSpec) -> dict[str, Column]:
        gap_micros = micros_between(F.lag("window_start").over(window), "window_start")
        span = F.when(
            gap_micros <= to_micros(max_gap),
            (gap_micros / to_micros(window_size)).cast("long"),
        )
        return {
            "span": span.otherwise(1),
            "previous_avg": F.lag("avg_temperature").over(window),
        }

    lagged_df = with_lookback(
        windows_df, "device_id", "window_start", max_gap, build_gap_columns
    )
    span = F.col("span")
    steps_back = F.col("back")
    mean = F.col("avg_temperature")
    is_filled = steps_back > 0
    interpolated = mean + (F.col("previous_avg") - mean) * steps_back / span
    window_start = F.timestamp_micros(
        F.unix_micros("window_start") - steps_back * to_micros(window_size)
    )
    return lagged_df.withColumn(
        "back", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        "device_id",
        window_start.alias("window_start"),
        F.when(is_filled, 0).otherwise(F.col("event_count")).alias("event_count"),
        F.when(is_filled, interpolated).otherwise(mean).alias("avg_temperature"),
        is_filled.alias("filled"),
    )
