"""Event-time window aggregations over batch and streaming readings.

All aggregates support partial aggregation before the shuffle, so a skewed device or country key
shuffles only one row per task and window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import HOUR, MINUTE, to_interval, to_micros, period_start

WINDOW_SIZE = 5 * MINUTE
WATERMARK_DELAY = 10 * MINUTE
TRIGGER_INTERVAL = timedelta(seconds=15)

DEVICE_WINDOW_KEY = ("window_start", "device_id")
COUNTRY_WINDOW_KEY = ("window_start", "country")


@dataclass(frozen=True)
class Windowing:
    """Configuration for epoch-aligned windows with an inclusive start and exclusive end.

    Attributes:
        size: the window duration.
        slide: the interval between window starts, or None for tumbling windows.
        delay: how far the watermark lags the maximum event time seen. Once a window ends at or
            before the watermark, its state is evicted and late rows for it are dropped. If None,
            or for batch input, all windows stay open.
    """

    size: timedelta = WINDOW_SIZE
    slide: timedelta | None = None
    delay: timedelta | None = WATERMARK_DELAY

    def __post_init__(self) -> None:
        if not timedelta(0) < self.step <= self.size:
            raise ValueError(
                "a window needs a positive size, and a positive slide up to that size"
            )

    @property
    def step(self) -> timedelta:
        """The interval between window starts."""
        return self.size if self.slide is None else self.slide


DEFAULT_WINDOWING = Windowing()


def windowed(
    df: DataFrame,
    key_col: str,
    aggs: Mapping[str, Column],
    windowing: Windowing = DEFAULT_WINDOWING,
    time_col: str = "event_timestamp",
) -> DataFrame:
    """Aggregate by window and key, returning `window_start`, `window_end`, the key and `aggs`."""
    return (
        _with_window(df, time_col, windowing)
        .groupBy("window", "clock_shift", key_col)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(_get_window_bound("start"), _get_window_bound("end"), key_col, *aggs)
    )


def device_windows(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compute the mean temperature and reading count per window and device."""
    aggs = {"avg_temperature": F.avg("temperature"), "event_count": F.count("*")}
    return windowed(readings, "device_id", aggs, windowing)


def country_windows(
    readings: DataFrame,
    windowing: Windowing = DEFAULT_WINDOWING,
    country: str = "country",
) -> DataFrame:
    """Compute the reading count and mean temperature per window and unnormalized country."""
    return windowed(readings, country, build_count_and_mean_aggs(), windowing)


def build_count_and_mean_aggs() -> dict[str, Column]:
    """Build the count and mean temperature aggregates shared by all reading summaries."""
    return {"event_count": F.count("*"), "avg_temperature": F.avg("temperature")}


def aggregate_device_and_country_windows(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Aggregate device and country windows in a single pass with a shared state store.

    Each row has either a `device_id` or a `country`; the other is null.
    """
    null_string = F.lit(None).cast("string")
    group_keys = F.array(
        F.struct("device_id", null_string.alias("country")),
        F.struct(null_string.alias("device_id"), "country"),
    )
    exploded = readings.select(
        "event_timestamp", "temperature", F.explode(group_keys).alias("subject")
    )
    aggs = build_count_and_mean_aggs()
    return windowed(exploded, "subject", aggs, windowing).select(
        "window_start", "window_end", "subject.*", *aggs
    )


def extract_windows_from_state(state: DataFrame) -> DataFrame:
    """Decode open windows from the key/value state of `aggregate_device_and_country_windows`."""
    agg_buffer = F.col("value").cast(
        "struct<event_count: bigint, total: double, terms: bigint>"
    )
    mean = (F.col("running.total") / F.col("running.terms")).alias("avg_temperature")
    return state.select("key.*", agg_buffer.alias("running")).select(
        _get_window_bound("start"),
        _get_window_bound("end"),
        "subject.*",
        mean,
        "running.event_count",
    )


def compute_device_window_stats(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compute the count, min, max, mean and sample standard deviation per window and device."""
    aggs = {
        "event_count": F.count("*"),
        "min_temperature": F.min("temperature"),
        "max_temperature": F.max("temperature"),
        "avg_temperature": F.avg("temperature"),
        "stddev_temperature": F.stddev_samp("temperature"),
    }
    return windowed(readings, "device_id", aggs, windowing)


def estimate_active_devices(
    readings: DataFrame, windowing: Windowing, lg_nom_entries: int = 14
) -> DataFrame:
    """Compute the reading count and approximate distinct device count per window and country.

    The Theta sketch retains the 2**`lg_nom_entries` smallest device hashes. It is exact up to that
    many devices, with about 0.8% error beyond (by default), and ignores order and duplicates.
    """
    aggs = {
        "event_count": F.count("*"),
        "approx_devices": F.theta_sketch_estimate(
            F.theta_sketch_agg("device_id", lg_nom_entries)
        ),
    }
    return windowed(readings, "country", aggs, windowing)


def aggregate_device_windows_by_size(
    readings: DataFrame, minutes: Sequence[int]
) -> DataFrame:
    """Aggregate tumbling device windows for each size (`window_minutes`) in one batch pass."""
    windows = [
        F.struct(
            F.lit(size).alias("window_minutes"),
            period_start("event_timestamp", size * MINUTE).alias("window_start"),
        )
        for size in sorted(set(minutes))
    ]
    size_micros = F.col("window_minutes").cast("long") * to_micros(MINUTE)
    window_end = F.timestamp_micros(F.unix_micros("window_start") + size_micros).alias(
        "window_end"
    )
    return (
        readings.select("device_id", "temperature", F.inline(F.array(*windows)))
        .groupBy("window_minutes", "window_start", window_end, "device_id")
        .agg(
            F.avg("temperature").alias("avg_temperature"),
            F.count("*").alias("event_count"),
        )
    )


def rollup_device_windows_hourly(
    readings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Roll up device windows by hour, including each hour's highest window mean.

    Streaming queries must use append mode. Each hour is emitted once the watermark passes it.
    """
    if HOUR % size:
        raise ValueError("the window size must divide an hour")
    windows = (
        _with_window(
            readings, "event_timestamp", Windowing(size, delay=delay), within=HOUR
        )
        .groupBy("window", "clock_shift", "device_id")
        .agg(F.count("*").alias("readings"), F.sum("temperature").alias("total"))
    )
    aggs = {
        "window_count": F.count("*"),
        "event_count": F.sum("readings"),
        "avg_temperature": F.sum("total") / F.sum("readings"),
        "peak_window_avg": F.max(F.col("total") / F.col("readings")),
    }
    return (
        windows.groupBy(
            F.window("window", to_interval(HOUR)), "clock_shift", "device_id"
        )
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select(_get_window_bound("start").alias("hour_start"), "device_id", *aggs)
    )


def _with_window(
    df: DataFrame, time_col: str, windowing: Windowing, within: timedelta | None = None
) -> DataFrame:
    """Emit one row per input row and matching `window`, adding a watermark to streaming input.

    Spark's initial watermark is the Unix epoch, so pre-epoch windows count as late even in the
    first batch, and reset clocks west of UTC do report 1969. Such a window, or its enclosing
    `within` period, is shifted to start at the epoch. `clock_shift` records the offset, which
    keeps shifted windows distinct and lets `_get_window_bound` restore their original bounds.
    """
    window = F.window(
        time_col, to_interval(windowing.size), to_interval(windowing.step)
    )
    if windowing.delay is None or not df.isStreaming:
        return df.withColumns({"window": window, "clock_shift": F.lit(0)})

    size = to_micros(windowing.size)
    step = to_micros(windowing.step)
    event_micros = F.unix_micros(time_col)
    shift = F.col("clock_shift")
    min_shift = -F.unix_micros(period_start(time_col, within or windowing.step))

    def with_shifted_window(shifts: Column) -> DataFrame:
        return (
            df.withColumn("clock_shift", shifts)
            .withColumn(time_col, F.timestamp_micros(event_micros + shift))
            .withWatermark(time_col, to_interval(windowing.delay))
            .withColumn("window", window)
        )

    if step == size:
        return with_shifted_window(F.greatest(min_shift, F.lit(0)))
    # Sliding windows overlap, so a pre-epoch row is shifted once for each of its windows.
    window_shifts = F.sequence(min_shift, min_shift + size - 1, F.lit(step))
    shifts = F.when(event_micros < 0, F.array_append(window_shifts, 0)).otherwise(
        F.array(F.lit(0))
    )
    is_valid_unshifted = (shift == 0) & (F.unix_micros("window.end") > 0)
    is_shifted_to_epoch = (shift >= size) & (F.unix_micros("window.start") == 0)
    return with_shifted_window(F.explode(shifts)).filter(
        is_valid_unshifted | is_shifted_to_epoch
    )


def _get_window_bound(bound: str) -> Column:
    bound_micros = F.unix_micros(F.col("window")[bound]) - F.col("clock_shift")
    return F.timestamp_micros(bound_micros).alias(f"window_{bound}")
