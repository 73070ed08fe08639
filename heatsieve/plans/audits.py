"""Data quality and topic health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatsieve.operators import (
    countries,
    lateness,
    message_shapes,
    quality,
    series,
    sketches,
    topic_health,
)
from heatsieve.sources.dataset import Dataset


def rule_failure_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of field failures, since the rejection reason shows only the first.

    Each field is "ok" or "missing"; a time or country can also be "invalid", and a temperature
    "sentinel" or "out_of_range".
    """
    return quality.count_status_combinations(Dataset(spark, data_dir).events())


def validator_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records where a row-by-row Python validator disagrees with the streaming validator.

    Python's built-ins handle whitespace, digits and NaN differently from Spark's.
    """
    return quality.find_validator_disagreements(Dataset(spark, data_dir).events())


def event_time_multi_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each event time's format and parse it, recovering non-standard timestamps.

    Supported formats are standard, iso, day_first, epoch_seconds and epoch_millis; anything else
    is "unparsed".
    """
    return quality.time_formats(Dataset(spark, data_dir).events())


def lenient_json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that pass only because of lenient parsing, so their producers can be fixed.

    `not_strict` flags non-standard JSON, `coerced_field` a non-string device or country, and
    `repeated_name` a duplicate JSON key.
    """
    return message_shapes.find_leniently_parsed_readings(
        Dataset(spark, data_dir).messages()
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field names and JSON types, including those the fixed schema ignores.

    `first_seen` dates schema drift (e.g. new firmware); `expected` flags the four declared fields.
    """
    return message_shapes.profile_members(Dataset(spark, data_dir).messages())


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and duplicate messages per sender, even those with no parseable device ID.

    The sender is the record key; records without a key are grouped under the empty string.
    """
    return quality.score_senders(Dataset(spark, data_dir).events())


def quarantine_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 rejected messages per reason for manual review."""
    return quality.sample_rejects(Dataset(spark, data_dir).events())


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid values that cause at least 1% of a reason's rejects, to prioritize fixes."""
    return sketches.frequent_bad_values(Dataset(spark, data_dir).events())


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting readings per device and timestamp, resolving them to the latest arrival.

    A version is a (temperature, country) pair. Exact duplicates are not conflicts.
    """
    return series.find_conflicts(Dataset(spark, data_dir).readings())


def country_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster country spellings transitively by edit distance to suggest new known spellings.

    An edit inserts, deletes or substitutes one character, or transposes two. `canonical` is the
    spelling with the most readings in its cluster.
    """
    return countries.cluster_spellings(Dataset(spark, data_dir).readings())


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all offset ranges missing from the topic.

    A consumer that skips lost offsets never sees these records. `before_at` and `after_at` are
    the arrival times on either side of a gap.
    """
    return topic_health.find_offset_gaps(Dataset(spark, data_dir).table("raw_events"))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partition's hourly volume, peak per trigger and skew, for consumer sizing."""
    return topic_health.compute_partition_load(
        Dataset(spark, data_dir).table("raw_events")
    )


def file_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each event file that have a matching record in the topic.

    A record matches if its value is byte-for-byte equal to the stripped line.
    """
    dataset = Dataset(spark, data_dir)
    return topic_health.reconcile_files(
        dataset.table("event_file_lines"), dataset.table("raw_events")
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings behind the watermark and those that miss their window, per arrival hour.

    The watermark is simulated with a 15-second trigger interval and lags the maximum event time of
    all earlier batches by 10 minutes.
    """
    return lateness.late_readings_by_hour(Dataset(spark, data_dir).readings())


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading drop rate for 15 combinations of watermark delay and window size."""
    return lateness.count_dropped_by_setting(Dataset(spark, data_dir).readings())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail arrival delay per hour, for tuning the watermark delay."""
    return sketches.hourly_delay_quantiles(Dataset(spark, data_dir).readings())


def device_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays and out-of-order readings per device to detect clock skew and slow links.

    Delay is arrival time minus event time in microseconds, so a negative value means the device
    clock is ahead.
    """
    return lateness.compute_device_delay_stats(Dataset(spark, data_dir).readings())
