"""Data leakage and consistency tests for the models. Accuracy is covered by the query tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from heatsieve import device_windows
from heatsieve.models import faults, forecast, profiles
from tests.support import brute_force
from tests.support.builders import at, make_dataframe, readings
from tests.support.compare import collect_rows, collect_tuples


def test_forecast_does_not_use_current_or_future_windows(spark):
    history = [("a", at(-5 * n), 20 + 5 * math.sin(n / 20)) for n in range(1, 400)]
    model = forecast.WindowForecaster.fit(readings(spark, history))

    def collect_predictions(temperatures: list[float]) -> list[tuple]:
        rows = [
            (device_id, at(5 * n), value)
            for n, value in enumerate(temperatures)
            for device_id in "ab"
        ]
        predictions_df = model.predict(device_windows(readings(spark, rows)))
        return collect_tuples(
            predictions_df, "window_start", "device_id", "predicted_temperature"
        )

    baseline = collect_predictions([21.0, 22.0, 23.0, 24.0])
    perturbed = collect_predictions([21.0, 22.0, -40.0, 55.0])
    assert baseline[:6] == perturbed[:6]
    assert all(before != after for before, after in zip(baseline[6:], perturbed[6:]))


def test_equal_histories_give_equal_forecasts_on_every_date(spark):
    history = [("a", at(-5 * n), 20 + 5 * math.sin(n / 20)) for n in range(1, 400)]
    model = forecast.WindowForecaster.fit(readings(spark, history))
    rows = [
        (f"new{n}", at(days=n, hours=hours), -20.0)
        for n in range(70)
        for hours in (0, 26)
    ]
    predictions = collect_rows(model.predict(device_windows(readings(spark, rows))))
    second_window_forecasts = [
        row["predicted_temperature"]
        for row in predictions
        if row["window_start"].hour == 12
    ]
    assert second_window_forecasts == [-20.0] * 70


def test_device_label_does_not_leak_into_its_own_fault_score(spark):
    row_id = F.col("id")
    features_df = spark.range(80, numPartitions=1).select(
        row_id.cast("string").alias("device_id"),
        *(
            (row_id * (3 + 2 * n) % 80 / 80).alias(name)
            for n, name in enumerate(faults.FEATURES)
        ),
    )

    def compute_scores(flipped_device_id: str | None):
        is_faulty = (F.col(faults.FEATURES[0]) > 0.6) != F.col("device_id").eqNullSafe(
            flipped_device_id
        )
        return faults.score_devices(
            features_df, features_df.select("device_id", is_faulty.alias("faulty"))
        )

    baseline_df = compute_scores(None)
    before, after = (
        dict(collect_tuples(df, "device_id", "fault_score"))
        for df in (baseline_df, compute_scores("7"))
    )
    assert before["7"] == after["7"]
    assert before != after
    expected_auc = brute_force.area_under_curve(collect_rows(baseline_df))
    assert faults.area_under_roc(baseline_df) == pytest.approx(expected_auc)


def test_identical_device_profiles_share_one_cluster(spark):
    schema = "device_id string, avg_temperature double, stddev_temperature double"
    profiles_df = make_dataframe(
        spark, [(device_id, 20.0, 0.0) for device_id in "abc"], schema
    )
    assert (
        len(set(collect_tuples(profiles.cluster_profiles(profiles_df), "cluster_id")))
        == 1
    )
