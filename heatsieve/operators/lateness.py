"""Late-arriving data analysis and watermark simulation.

All functions require readings that include the source record's `arrived_at`. A slot is one trigger
interval of arrivals, and its high-water mark is the maximum event time across all earlier slots.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    period_end,
    period_start,
    add_duration,
)
from heatsieve.operators.sequences import (
    with_time_slices,
    compute_lower_medians,
    with_max_before,
)
from heatsieve.operators.skew import broadcast_if_small, lookup_join
from heatsieve.operators.windows import TRIGGER_INTERVAL, WATERMARK_DELAY, WINDOW_SIZE
from heatsieve.storage.scratch import materialize


def late_readings_by_hour(
    readings: DataFrame,
    size: timedelta = WINDOW_SIZE,
    delay: timedelta = WATERMARK_DELAY,
    trigger: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Count readings behind the watermark and those whose window has closed, per arrival hour."""
    slot = period_start("arrived_at", trigger).alias("slot")
    slotted = materialize(readings.select(slot, "event_timestamp"), "slotted-readings")
    watermark = add_duration("high_water", -delay)
    return (
        _with_high_water_mark(slotted)
        .groupBy(period_start("slot", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.col("event_timestamp") < watermark).alias("behind_count"),
            F.count_if(period_end("event_timestamp", size) <= watermark).alias(
                "dropped_count"
            ),
        )
    )


def count_dropped_by_setting(
    readings: DataFrame,
    delay_minutes: Sequence[int] = (1, 5, 10, 30, 60),
    window_minutes: Sequence[int] = (1, 5, 10),
    trigger: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Count the readings that each combination of watermark delay and window size would drop.

    Readings that share a slot and all their windows are kept or dropped together, so they are
    pre-aggregated. All settings are then evaluated in a single pass over those counts.
    """
    bucket_size = math.gcd(*window_minutes) * MINUTE
    bucket_counts = readings.groupBy(
        period_start("arrived_at", trigger).alias("slot"),
        period_start("event_timestamp", bucket_size).alias("period"),
    ).agg(
        F.count("*").alias("readings"),
        F.max("event_timestamp").alias("event_timestamp"),
    )

    outcomes = []
    for delay, size in product(delay_minutes, window_minutes):
        watermark = add_duration("high_water", -delay * MINUTE)
        dropped = F.when(
            period_end("period", size * MINUTE) <= watermark, F.col("readings")
        )
        outcomes.append(
            F.struct(
                F.lit(delay).alias("delay_minutes"),
                F.lit(size).alias("window_minutes"),
                F.zeroifnull(F.sum("readings")).alias("reading_count"),
                F.zeroifnull(F.sum(dropped)).alias("dropped_count"),
            )
        )
    return (
        _with_high_water_mark(materialize(bucket_counts, "slot-cells"))
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("dropped_share", F.try_divide("dropped_count", "reading_count"))
    )


def compute_device_delay_stats(readings: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum delay and the out-of-order count per device.

    A reading is out of order if one with a later event time arrived strictly before it. Duplicate
    readings are aggregated first, because time slicing cannot split them.
    """
    event_time = F.col("event_timestamp")
    delay = F.col("delay")
    row_count = F.col("copies")
    deduplicated = readings.groupBy("device_id", "arrived_at", event_time).agg(
        F.count("*").alias("copies"),
        micros_between(event_time, "arrived_at").alias("delay"),
    )
    sliced = with_time_slices(deduplicated, "device_id", "arrived_at")
    out_of_order_count = F.when(event_time < F.col("high_water"), row_count).otherwise(
        0
    )
    medians = compute_lower_medians(sliced, "device_id", "delay", "copies")
    return (
        with_max_before(sliced, "high_water", event_time, ["device_id"], "arrived_at")
        .unionByName(medians, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            F.sum(row_count).alias("event_count"),
            F.min(delay).alias("min_delay_us"),
            F.max("median").alias("median_delay_us"),
            F.max(delay).alias("max_delay_us"),
            F.sum(out_of_order_count).alias("out_of_order_count"),
        )
    )


def _with_high_water_mark(slotted: DataFrame) -> DataFrame:
    slots = slotted.groupBy("slot").agg(F.max("event_timestamp").alias("latest"))
    by_day = slots.withColumn("slice", period_start("slot", DAY))
    high_water_marks = with_max_before(
        by_day, "high_water", F.col("latest"), [], "slot"
    )
    return lookup_join(
        slotted,
        broadcast_if_small(high_water_marks.select("slot", "high_water")),
        ["slot"],
    )
