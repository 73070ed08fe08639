"""Country and device analytics on sensor readings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from heatsieve.models import faults, forecast, profiles
from heatsieve.operators import baselines, countries, series, sketches, summaries
from heatsieve.operators.windows import device_windows
from heatsieve.sources.dataset import Dataset
from heatsieve.storage.scratch import materialize

log = logging.getLogger(__name__)


def country_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archived temperatures by hour and day, per country and overall.

    `grain` is "hour" or "day", and the country "*" marks the total across all countries.
    """
    return summaries.rollup_by_time(Dataset(spark, data_dir).archived_readings())


def hottest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three devices by archived temperature per country and day."""
    return summaries.rank_hottest_devices_by_day(
        Dataset(spark, data_dir).archived_readings()
    )


def device_vs_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device window from the topic with other devices in the same country.

    A large `deviation` suggests a device issue rather than weather. It is null without peers.
    """
    return summaries.compare_with_peers(Dataset(spark, data_dir).readings())


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper quantiles of archived temperatures per country and day."""
    return sketches.daily_temperature_quantiles(
        Dataset(spark, data_dir).archived_readings()
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor was stuck at a single valid value.

    A run needs at least 6 consecutive timestamps. Per-event validation cannot detect this fault.
    """
    return series.find_stuck_runs(Dataset(spark, data_dir).archived_readings())


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes of over 10 degrees within 5 minutes between a device's consecutive readings."""
    return series.find_jumps(Dataset(spark, data_dir).archived_readings())


def impute_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill archived events missing only a temperature with the device's last valid value.

    `filled_temperature` is null if there is no valid value within the 10-minute lookback.
    """
    return series.impute_temperatures(Dataset(spark, data_dir).table("archived_events"))


def device_window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular time series of archived device windows, interpolating gaps up to an hour.

    Interpolated windows are flagged as `filled` and have an event count of zero.
    """
    return series.fill_gaps(
        device_windows(Dataset(spark, data_dir).archived_readings())
    )


def device_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's country history, distinguishing relocations from spelling changes.

    `valid_to` is null for the current period. Readings with an unknown spelling are ignored.
    """
    dataset = Dataset(spark, data_dir)
    return countries.build_country_history(
        dataset.archived_readings(), dataset.table("country_spellings")
    )


def device_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's baseline temperature and spread using iterative sigma clipping.

    Values over three standard deviations from the mean of the remaining readings are removed until
    convergence. The result can be used to set per-device thresholds.
    """
    return baselines.compute_clipped_baselines(
        Dataset(spark, data_dir).archived_readings()
    )


def device_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's temperature bias relative to others in the same country and hour.

    The device `bias` and the country-hour level are fitted alternately for ten iterations.
    """
    return baselines.estimate_device_biases(
        Dataset(spark, data_dir).archived_readings()
    )


def device_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices with at least 10 readings into four groups by temperature level and spread.

    Different environments, such as freezers and boiler rooms, need different thresholds.
    """
    readings = Dataset(spark, data_dir).archived_readings()
    return profiles.cluster_profiles(profiles.compute_device_profiles(readings))


def window_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the mean of each device window from the topic using a model trained on the archive.

    Each prediction uses only earlier windows. Logs the mean absolute error of the model and of a
    baseline that predicts the device's mean.
    """
    dataset = Dataset(spark, data_dir)
    model = forecast.WindowForecaster.fit(dataset.archived_readings())
    windows = device_windows(dataset.readings()).select(
        "window_start", "device_id", "avg_temperature"
    )
    predictions = materialize(model.predict(windows), "predictions")
    errors = forecast.evaluate_forecast(predictions)
    log.info(
        "mean absolute error: model %s, baseline %s", errors.model, errors.baseline
    )
    return predictions.drop("baseline_temperature")


def faulty_device_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each archived device's fault probability, training on other devices' labels.

    `faulty` is the device's latest inspection label, if any, and is held out when computing its
    `fault_score`. Logs the area under the ROC curve.
    """
    dataset = Dataset(spark, data_dir)
    features = faults.compute_device_features(dataset.table("archived_events"))
    labels = faults.get_latest_verdicts(dataset.table("device_inspections"))
    scores = materialize(faults.score_devices(features, labels), "fault-scores")
    log.info("held-out area under the ROC curve: %s", faults.area_under_roc(scores))
    return scores
