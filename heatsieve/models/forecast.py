"""Forecasting of a device's next window mean from its history and preceding windows.

The prediction is the device's mean level plus a linear correction. The correction combines lagged
deviations from that level, decayed by age, with a daily seasonality term scaled by the standard
deviation of the device's window means.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import DAY, HOUR, MINUTE, to_micros, micros_between
from heatsieve.models.fitting import fit_ridge_regression
from heatsieve.operators.sequences import with_time_slices, with_history
from heatsieve.operators.skew import lookup_join
from heatsieve.operators.windows import device_windows
from heatsieve.storage.scratch import materialize

_LAGS = (1, 2)
_FAST_FADE, _SLOW_FADE = 20 * MINUTE, 3 * HOUR
_FEATURES = (
    *(f"{kind}_{lag}" for lag in _LAGS for kind in ("fast", "slow", "daily")),
    "day_sine",
    "day_cosine",
)


class ForecastErrors(NamedTuple):
    """Mean absolute errors in degrees, or None if there are no windows."""

    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class WindowForecaster:
    """A fitted forecasting model.

    Attributes:
        devices: each known device's mean (`usual`) and the standard deviation of its window
            means (`spread`).
        overall_mean: the mean of all training readings.
        weights: the regression coefficient of each feature.
    """

    devices: DataFrame
    overall_mean: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, readings: DataFrame) -> WindowForecaster:
        """Fit the model on historical readings."""
        windows = materialize(
            device_windows(readings).drop("window_end"), "training-windows"
        )
        count = F.col("event_count")
        mean = F.sum(count * F.col("avg_temperature")) / F.sum(count)
        device_stats = windows.groupBy("device_id").agg(
            mean.alias("usual"), F.stddev_pop("avg_temperature").alias("spread")
        )
        device_stats = materialize(device_stats, "device-levels")
        overall_mean = windows.agg(F.zeroifnull(mean)).first()[0]
        train_df = _with_features(windows, device_stats, overall_mean)
        weights = fit_ridge_regression(
            train_df, _FEATURES, F.col("avg_temperature") - F.col("level")
        )
        return cls(device_stats, overall_mean, weights)

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add `predicted_temperature` to each device window, using only earlier windows.

        Also adds `baseline_temperature`: the device's training mean, or the overall mean for an
        unseen device.
        """
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return _with_features(windows, self.devices, self.overall_mean).select(
            *windows.columns,
            sum(terms, F.col("level")).alias("predicted_temperature"),
            F.coalesce("usual", F.lit(self.overall_mean)).alias("baseline_temperature"),
        )


def evaluate_forecast(predictions: DataFrame) -> ForecastErrors:
    """Return the mean absolute errors of the model and baseline against actual window means."""
    errors = [
        F.avg(F.abs(F.col(prediction_col) - F.col("avg_temperature")))
        for prediction_col in ("predicted_temperature", "baseline_temperature")
    ]
    return ForecastErrors(*predictions.agg(*errors).first())


def _with_features(
    windows: DataFrame, device_stats: DataFrame, overall_mean: float
) -> DataFrame:
    """Add `level` and `_FEATURES`. An unseen device's level comes from its earlier windows."""
    features = {}
    for lag in _LAGS:
        deviation = _lagged_window(lag).value - F.col("level")
        features[f"fast_{lag}"] = deviation * F.exp(
            -_lag_age(lag) / to_micros(_FAST_FADE)
        )
        features[f"slow_{lag}"] = deviation * F.exp(
            -_lag_age(lag) / to_micros(_SLOW_FADE)
        )
        features[f"daily_{lag}"] = deviation * F.cos(_daily_angle(_lag_age(lag)))
    amplitude = F.col("spread") * (
        1 - F.zeroifnull(F.exp(-_lag_age(1) / to_micros(_SLOW_FADE)))
    )
    phase = _daily_angle(F.unix_micros("window_start"))
    features |= {
        "day_sine": amplitude * F.sin(phase),
        "day_cosine": amplitude * F.cos(phase),
    }
    keys = ("device_id", "window_start")
    history = with_history(
        with_time_slices(windows, *keys), *keys, "avg_temperature", max(_LAGS)
    )
    return (
        lookup_join(history, device_stats, ["device_id"], "left")
        .withColumn("level", F.coalesce("usual", "mean_before", F.lit(overall_mean)))
        .withColumns({name: F.zeroifnull(features[name]) for name in _FEATURES})
    )


def _lagged_window(lag: int) -> Column:
    """Return the start (`at`) and mean (`value`) of the device's window at `lag`, or null."""
    return F.get("latest", lag - 1)


def _lag_age(lag: int) -> Column:
    return micros_between(_lagged_window(lag).at, "window_start")


def _daily_angle(microseconds: Column) -> Column:
    return 2 * math.pi * F.pmod(microseconds, F.lit(to_micros(DAY))) / to_micros(DAY)
