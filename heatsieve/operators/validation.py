"""Event validation and splitting into readings and rejects.

A reading is a valid event with a parseable event time. Field rules are defined once, in
`build_rejection_conditions`, so the validity flag, the reason and the quality reports stay in sync.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.columns import (
    built_once,
    first_matching_label,
    with_columns_once,
)
from heatsieve.functions.text import contains_any, is_blank
from heatsieve.functions.times import MINUTE, parse_time, add_duration
from heatsieve.rules import BASIC_RULES, VALID, Rules

CLOCK_SKEW_TOLERANCE = 10 * MINUTE


def build_rejection_conditions(rules: Rules) -> dict[str, Column]:
    """Map each field-level rejection reason to its condition, in priority order."""
    temperature = F.col("temperature")
    country = F.col("country")
    conditions = {
        "missing_device_id": is_blank(F.col("device_id")),
        "missing_event_time": is_blank(F.col("event_time")),
    }
    if rules.strict:
        conditions["invalid_event_time"] = F.col("event_timestamp").isNull()
    is_in_range = temperature.between(rules.min_temperature, rules.max_temperature)
    conditions |= {
        "missing_temperature": temperature.isNull(),
        "invalid_sentinel_temperature": temperature == rules.sentinel_temperature,
        "temperature_out_of_range": ~is_in_range,
        "missing_country": is_blank(country),
        "invalid_country_format": contains_any(
            country, rules.forbidden_country_characters
        ),
    }
    if rules.allowed_countries is not None:
        conditions["country_not_allowed"] = ~country.isin(*rules.allowed_countries)
    return conditions


def is_future_event(
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
    arrival_time: Column | str = "arrived_at",
) -> Column:
    """Check whether an event's timestamp is more than `tolerance` after its arrival time."""
    return F.col("event_timestamp") > add_duration(arrival_time, tolerance)


def with_event_timestamp(events_df: DataFrame, rules: Rules = BASIC_RULES) -> DataFrame:
    """Add `event_timestamp`, parsed from `event_time`, or null if it cannot be parsed."""
    return with_columns_once(
        events_df, {"event_timestamp": _parse_event_time(rules.time_formats)}
    )


def validate(events_df: DataFrame, rules: Rules = BASIC_RULES) -> DataFrame:
    """Add non-null `validation_reason` (the first failed check or "valid") and `is_valid` columns.

    Strict rules also add `event_timestamp`, and give `malformed_json` the highest priority if the
    events were parsed from messages.
    """
    if rules.strict:
        events_df = with_event_timestamp(events_df, rules)
    reason = _build_validation_reason(
        rules, "is_malformed" in events_df.columns, "arrived_at" in events_df.columns
    )
    labelled_df = events_df.withColumn("validation_reason", reason)
    return labelled_df.withColumn("is_valid", F.col("validation_reason") == VALID)


def classify_events(events_df: DataFrame, rules: Rules = BASIC_RULES) -> DataFrame:
    """Validate events, marking as valid exactly those that `keep_readings` returns.

    All other events get their reason from the strict rules, so every event is either a reading or
    a reject, never both.
    """
    strict_rules = replace(rules, strict=True)
    validated_df = validate(events_df, strict_rules)
    if rules.strict:
        return validated_df
    is_reading = (
        _build_validation_reason(strict_rules, False, "arrived_at" in events_df.columns)
        == VALID
    )
    reason = F.when(is_reading, VALID).otherwise(F.col("validation_reason"))
    return validated_df.withColumns(
        {"validation_reason": reason, "is_valid": is_reading}
    )


def keep_readings(events_df: DataFrame, rules: Rules = BASIC_RULES) -> DataFrame:
    """Return valid events with a parseable event time, added as `event_timestamp`."""
    valid_df = (
        validate(events_df, rules)
        .filter("is_valid")
        .drop("is_valid", "validation_reason")
    )
    if rules.strict:
        return valid_df
    return with_event_timestamp(valid_df, rules).filter(
        F.col("event_timestamp").isNotNull()
    )


def keep_rejects(events_df: DataFrame, rules: Rules = BASIC_RULES) -> DataFrame:
    """Return invalid events with their `validation_reason`."""
    return validate(events_df, rules).filter(~F.col("is_valid")).drop("is_valid")


@built_once
def _parse_event_time(time_formats: tuple[str, ...]) -> Column:
    return parse_time(F.col("event_time"), time_formats)


@built_once
def _build_validation_reason(
    rules: Rules, from_messages: bool, from_topic: bool
) -> Column:
    conditions = build_rejection_conditions(rules)
    if rules.strict and from_messages:
        conditions = {"malformed_json": F.col("is_malformed")} | conditions
    if rules.max_clock_lead is not None:
        arrival_time = F.col("arrived_at") if from_topic else F.current_timestamp()
        conditions["event_time_in_future"] = is_future_event(
            rules.max_clock_lead, arrival_time
        )
    return first_matching_label(conditions, otherwise=VALID)
