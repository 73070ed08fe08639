"""Batch queries for parsing, validation and window aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatsieve.operators import windows
from heatsieve.operators.validation import keep_rejects, validate
from heatsieve.rules import STRICT_RULES
from heatsieve.schemas import EVENT_COLUMNS, READING_COLUMNS, RECORD_ID, REJECT_COLUMNS
from heatsieve.sources.dataset import Dataset

_VALIDATION_RESULT_COLUMNS = (*RECORD_ID, "is_valid", "validation_reason")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into its raw message text and the four event fields.

    Malformed messages never fail the query or get dropped; unparseable fields are null.
    """
    return (
        Dataset(spark, data_dir)
        .events()
        .select(*RECORD_ID, "raw_message", *EVENT_COLUMNS)
    )


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record against the basic rules, which check only field values.

    Malformed JSON is reported as a missing device, and the event time format is not checked.
    """
    return validate(Dataset(spark, data_dir).events()).select(
        *_VALIDATION_RESULT_COLUMNS
    )


def validate_events_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record against the strict rules, which flag malformed JSON and invalid times.

    Every record that passes is a reading, so readings and rejects together cover all input.
    """
    return validate(Dataset(spark, data_dir).events(), STRICT_RULES).select(
        *_VALIDATION_RESULT_COLUMNS
    )


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings: valid records with a usable timestamp, typed for event-time processing.

    Duplicate, late and future-dated events are retained, and strings are not normalized.
    """
    return Dataset(spark, data_dir).readings().select(*RECORD_ID, *READING_COLUMNS)


def invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected by the basic rules, with the raw message and rejection reason."""
    return keep_rejects(Dataset(spark, data_dir).events()).select(
        *RECORD_ID, *REJECT_COLUMNS
    )


def invalid_events_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected by the strict rules, with the raw message and rejection reason."""
    rejects = keep_rejects(Dataset(spark, data_dir).events(), STRICT_RULES)
    return rejects.select(*RECORD_ID, *REJECT_COLUMNS)


def device_temp_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and count per device and 5-minute window, including late data."""
    return windows.device_windows(Dataset(spark, data_dir).readings())


def country_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and mean temperature per country and 5-minute window, including late data."""
    return windows.country_windows(Dataset(spark, data_dir).readings())


def device_temp_window_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both 1-minute and 10-minute device windows, for choosing a window size."""
    return windows.aggregate_device_windows_by_size(
        Dataset(spark, data_dir).readings(), minutes=(1, 10)
    )
