"""Per-device temperature baselines and outlier detection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import HOUR, period_start
from heatsieve.operators.skew import lookup_join
from heatsieve.schemas import RECORD_ID
from heatsieve.storage.scratch import materialize

# Added to every threshold, so floating-point error never flags a constant value as an outlier.
TOLERANCE = 1e-6

_ITERATIONS_PER_JOB = 2


def compute_baselines(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute the mean and sample standard deviation of each device with enough readings."""
    return (
        readings.groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("baseline_mean"),
            F.stddev_samp("temperature").alias("baseline_stddev"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )


def find_outliers(
    readings: DataFrame, baselines: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Return readings more than `sigmas` standard deviations from their device's baseline mean.

    Supports batch and streaming readings.
    """
    columns = [*RECORD_ID, "device_id", "event_timestamp", "temperature"]
    deviation = F.abs(F.col("temperature") - F.col("baseline_mean"))
    return (
        lookup_join(readings.select(*columns), baselines, ["device_id"])
        .filter(deviation > sigmas * F.col("baseline_stddev") + TOLERANCE)
        .select(*columns, "baseline_mean", "baseline_stddev")
    )


def compute_clipped_baselines(readings: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each device's mean and standard deviation by sigma clipping until convergence.

    Readings are reduced to a histogram per device. Each iteration is one aggregation over the
    histograms of unconverged devices, so no single task has to hold all of a device's data.
    """
    counts = readings.groupBy("device_id", "temperature").agg(
        F.count("*").alias("weight")
    )
    histograms = materialize(counts, "histograms")
    device_stats = histograms.groupBy("device_id").agg(
        F.sum("weight").alias("event_count"),
        (F.sum(F.col("weight") * F.col("temperature")) / F.sum("weight")).alias(
            "center"
        ),
    )
    return reduce(
        DataFrame.unionByName, _iter_converged_devices(histograms, device_stats, sigmas)
    )


def estimate_device_biases(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each device's temperature bias relative to others in the same country and hour.

    A device's mean in each (country, hour) group is modeled as the group's level plus the device's
    bias. The two are fitted by alternating least squares, starting from zero bias.
    """
    group_keys = ["country", "hour"]
    hour = period_start("event_timestamp", HOUR).alias("hour")
    means = readings.groupBy("device_id", "country", hour).agg(
        F.avg("temperature").alias("mean")
    )
    observations = materialize(means, "observations")
    mean = F.col("mean")
    cell_count = F.count("*").alias("cell_count")
    biases = observations.groupBy("device_id").agg(cell_count, F.lit(0.0).alias("bias"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_JOB == 0:
            biases = materialize(biases, "biases")
        levels = (
            lookup_join(observations, biases, ["device_id"])
            .groupBy(*group_keys)
            .agg(F.avg(mean - F.col("bias")).alias("level"))
        )
        biases = (
            lookup_join(observations, levels, group_keys)
            .groupBy("device_id")
            .agg(cell_count, F.avg(mean - F.col("level")).alias("bias"))
        )
    return biases


def _iter_converged_devices(
    histograms: DataFrame, device_stats: DataFrame, sigmas: float
) -> Iterator[DataFrame]:
    """Yield, for each clipping iteration, the devices that have no outliers left.

    A device's retained values always form a range, so an iteration only narrows `low` and `high`.
    Sums are centered on the previous mean, `center`, for numerical stability.
    """
    temperature = F.col("temperature")
    weight = F.col("weight")
    offset = temperature - F.col("center")
    kept_count = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    sum_squares = F.greatest(
        F.sum(weight * offset**2) - offset_sum**2 / kept_count, F.lit(0.0)
    )
    mean = F.col("baseline_mean")
    threshold = sigmas * F.zeroifnull("baseline_stddev") + TOLERANCE
    converged = (F.col("low") >= mean - threshold) & (F.col("high") <= mean + threshold)

    active = device_stats.withColumns(
        {"low": F.lit(-math.inf), "high": F.lit(math.inf)}
    )
    for iteration in count():
        remaining = lookup_join(histograms, active, ["device_id"]).filter(
            temperature.between(F.col("low"), F.col("high"))
        )
        moments = remaining.groupBy("device_id", "event_count").agg(
            kept_count.alias("kept_count"),
            F.lit(iteration).alias("clip_rounds"),
            (F.first("center") + offset_sum / kept_count).alias("baseline_mean"),
            F.sqrt(F.try_divide(sum_squares, kept_count - 1)).alias("baseline_stddev"),
            F.min(temperature).alias("low"),
            F.max(temperature).alias("high"),
        )
        moments = materialize(moments, "moments")
        yield moments.filter(converged).drop("low", "high")
        active = moments.filter(~converged).select(
            "device_id",
            "event_count",
            mean.alias("center"),
            F.greatest("low", mean - threshold).alias("low"),
            F.least("high", mean + threshold).alias("high"),
        )
        if active.isEmpty():
            return
