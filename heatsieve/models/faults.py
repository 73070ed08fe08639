"""Device fault scoring, trained on technicians' inspection verdicts."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.text import normalize_spelling, is_blank
from heatsieve.functions.times import MINUTE, to_micros, micros_between
from heatsieve.models.fitting import fit_in_parallel
from heatsieve.operators.series import with_previous_point
from heatsieve.operators.validation import (
    build_rejection_conditions,
    with_event_timestamp,
)
from heatsieve.rules import BASIC_RULES, Rules
from heatsieve.storage.scratch import materialize

FEATURES = (
    "sentinel_share",
    "implausible_share",
    "stuck_share",
    "spike_share",
    "noise",
)

_MAX_STEP_GAP = 15 * MINUTE
_SPIKE_DEGREES = 6.0

# Added to each share's denominator, so a few bad events don't inflate a low-volume device's score.
_SMOOTHING_COUNT = 5


def compute_device_features(events: DataFrame, rules: Rules = BASIC_RULES) -> DataFrame:
    """Compute `FEATURES` for each non-blank device ID from unvalidated events.

    The features measure how often a device sends an unusable temperature, how often its
    temperature is stuck or spikes between consecutive points, and how noisy it is.
    """

    def smoothed_mean(value: Column) -> Column:
        return F.zeroifnull(F.sum(value.cast("double"))) / (
            F.count("*") + _SMOOTHING_COUNT
        )

    checks = build_rejection_conditions(rules)
    sentinel = checks["invalid_sentinel_temperature"]
    out_of_range = checks["temperature_out_of_range"]
    device_events = events.filter(~is_blank(F.col("device_id")))
    value_features = device_events.groupBy("device_id").agg(
        smoothed_mean(sentinel).alias("sentinel_share"),
        smoothed_mean(out_of_range & ~sentinel).alias("implausible_share"),
    )

    timestamped = with_event_timestamp(
        device_events.filter(~out_of_range), rules
    ).dropna(subset="event_timestamp")
    step = F.abs(F.col("temperature") - F.col("previous_temperature"))
    step_features = (
        with_previous_point(timestamped)
        .filter(
            micros_between("previous_at", "event_timestamp") <= to_micros(_MAX_STEP_GAP)
        )
        .groupBy("device_id")
        .agg(
            smoothed_mean(step == 0).alias("stuck_share"),
            smoothed_mean(step > _SPIKE_DEGREES).alias("spike_share"),
            smoothed_mean(F.when(step <= _SPIKE_DEGREES, step)).alias("noise"),
        )
    )
    return value_features.join(step_features, "device_id", "left").fillna(0.0)


def get_latest_verdicts(inspections: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each inspected device."""
    latest = F.max_by("faulty", F.struct("inspected_at", "inspection_id"))
    return (
        inspections.dropna(subset="faulty")
        .groupBy("device_id")
        .agg(latest.alias("faulty"))
    )


def score_devices(
    features: DataFrame, verdicts: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Return each device with its verdict, if any, and an out-of-fold `fault_score` from 0 to 1.

    Devices are hashed into folds, and each fold is scored by a random forest trained only on the
    other folds. This prevents label leakage, so scores can be evaluated against the verdicts.
    IDs that differ only in case or padding share a fold.
    """
    devices = features.join(verdicts, "device_id", "left").select(
        "device_id",
        "faulty",
        F.col("faulty").cast("double").alias("label"),
        F.array(*FEATURES).alias("features"),
        F.pmod(
            F.xxhash64(normalize_spelling(F.col("device_id"))), F.lit(num_folds)
        ).alias("fold"),
    )
    devices = materialize(devices, "devices").withColumn(
        "features", array_to_vector("features")
    )

    def score_fold(fold: int) -> DataFrame:
        holdout_df = devices.filter(F.col("fold") == fold)
        train_df = devices.filter((F.col("fold") != fold) & F.col("label").isNotNull())
        positive_rate = train_df.agg(F.avg("label")).first()[0]
        if positive_rate in (None, 0.0, 1.0):
            score = F.lit(0.5 if positive_rate is None else positive_rate)
        else:
            forest = RandomForestClassifier(
                numTrees=60, maxDepth=5, minInstancesPerNode=2, seed=0
            )
            holdout_df = forest.fit(train_df).transform(holdout_df)
            score = vector_to_array("probability")[1]
        return holdout_df.select("device_id", "faulty", score.alias("fault_score"))

    return reduce(
        DataFrame.unionByName,
        fit_in_parallel(devices.sparkSession, score_fold, num_folds),
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC over labeled devices, or None unless both classes are present."""
    labeled = scores.dropna(subset="faulty").withColumn(
        "label", F.col("faulty").cast("double")
    )
    if labeled.agg(F.avg("label")).first()[0] in (None, 0.0, 1.0):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="fault_score").evaluate(
        labeled
    )
