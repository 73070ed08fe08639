"""Aggregations and comparisons of readings across devices and countries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatsieve.functions.times import DAY, HOUR, period_start, utc_date
from heatsieve.operators.skew import lookup_join
from heatsieve.operators.windows import WINDOW_SIZE

ALL_COUNTRIES = "*"

# Sort columns that determine a device's latest reading, in order of precedence.
RECENCY_ORDER_COLUMNS = ("event_timestamp", "temperature", "country")


def get_latest_readings(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading for each device according to `RECENCY_ORDER_COLUMNS`."""
    latest_df = readings_df.groupBy("device_id").agg(
        F.max(F.struct(*RECENCY_ORDER_COLUMNS)).alias("newest")
    )
    return latest_df.select("device_id", "newest.*")


def rollup_by_time(readings_df: DataFrame) -> DataFrame:
    """Aggregate by hour and day, per country and for `ALL_COUNTRIES`, with exact device counts.

    Readings are pre-aggregated by device and hour before being exploded into the four grouping
    sets. Grouping by device again replaces a distinct count with a plain count.
    """
    hour = period_start("event_timestamp", HOUR).alias("hour")
    device_hours_df = readings_df.groupBy(hour, "country", "device_id").agg(
        F.count("*").alias("readings"),
        F.sum("temperature").alias("total"),
        F.min("temperature").alias("low"),
        F.max("temperature").alias("high"),
    )
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            country.alias("country"),
        )
        for grain, start in (
            ("hour", F.col("hour")),
            ("day", period_start("hour", DAY)),
        )
        for country in (F.col("country"), F.lit(ALL_COUNTRIES))
    ]
    agg_fns = {"readings": F.sum, "total": F.sum, "low": F.min, "high": F.max}
    return (
        device_hours_df.select(F.inline(F.array(*grouping_sets)), "device_id", *agg_fns)
        .groupBy("grain", "period_start", "country", "device_id")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .groupBy("grain", "period_start", "country")
        .agg(
            F.sum("readings").alias("event_count"),
            F.count("*").alias("device_count"),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
            (F.sum("total") / F.sum("readings")).alias("avg_temperature"),
        )
    )


def rank_hottest_devices_by_day(readings_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` hottest devices per UTC date and country, breaking ties by device ID."""
    peak_sort_key = F.struct(-F.col("temperature"), "event_timestamp")
    event_date = utc_date("event_timestamp").alias("event_date")
    device_peaks_df = readings_df.groupBy(event_date, "country", "device_id").agg(
        F.max("temperature").alias("max_temperature"),
        F.min_by("event_timestamp", peak_sort_key).alias("peak_at"),
        F.count("*").alias("event_count"),
    )
    group_keys = ["event_date", "country"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("max_temperature"), "device_id"
    )
    return (
        device_peaks_df.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *group_keys,
            "place",
            "device_id",
            "max_temperature",
            "peak_at",
            "event_count",
        )
    )


def compare_with_peers(
    readings_df: DataFrame, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Compare each device's mean temperature per window with that of the others in its country.

    Peer totals are the country's totals minus the device's own, which avoids a pairwise self-join.
    """
    group_keys = ["window_start", "country"]
    window_start = period_start("event_timestamp", window_size).alias("window_start")
    device_totals_df = readings_df.groupBy(window_start, "country", "device_id").agg(
        F.count("*").alias("event_count"), F.sum("temperature").alias("total")
    )
    country_totals_df = device_totals_df.groupBy(*group_keys).agg(
        F.count("*").alias("all_devices"),
        F.sum("event_count").alias("all_readings"),
        F.sum("total").alias("all_total"),
    )
    device_mean = F.col("total") / F.col("event_count")
    peer_mean = F.try_divide(
        F.col("all_total") - F.col("total"),
        F.col("all_readings") - F.col("event_count"),
    )
    return lookup_join(device_totals_df, country_totals_df, group_keys).select(
        *group_keys,
        "device_id",
        "event_count",
        device_mean.alias("avg_temperature"),
        (F.col("all_devices") - 1).alias("peer_devices"),
        peer_mean.alias("peer_avg_temperature"),
        (device_mean - peer_mean).alias("deviation"),
    )
