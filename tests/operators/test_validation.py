from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from heatsieve import (
    BASIC_RULES,
    STRICT_RULES,
    Rules,
    keep_readings,
    keep_rejects,
    parse_records,
    validate,
)
from heatsieve.functions.times import TIME_FORMATS, parse_time
from tests.support.builders import ABSENT, at, make_dataframe, message, make_records
from tests.support.compare import collect_tuples

# Each case is (message, reason under the basic rules[, reason under the strict rules if different]).
CASES = [
    (message(), "valid"),
    (message(temperature=60), "valid"),
    (message(temperature=-50), "valid"),
    (message(device_id="\t"), "valid"),
    (message(country="F²"), "valid"),
    (message(country="Côte-d'Ivoire!"), "valid"),
    (None, "missing_device_id", "malformed_json"),
    ("hello", "missing_device_id", "malformed_json"),
    ("{}", "missing_device_id"),
    (message(device_id="  ", event_time=ABSENT), "missing_device_id"),
    (message(event_time="", temperature=None), "missing_event_time"),
    (message(event_time="noon"), "valid", "invalid_event_time"),
    (
        message(event_time="noon", temperature=None),
        "missing_temperature",
        "invalid_event_time",
    ),
    (message(temperature="hot", country=""), "missing_temperature"),
    (message(temperature=-999, country=""), "invalid_sentinel_temperature"),
    (message(temperature=60.000001, country=""), "temperature_out_of_range"),
    (message(temperature=-50.000001), "temperature_out_of_range"),
    (message(temperature="NaN"), "temperature_out_of_range"),
    (message(temperature=math.nan), "temperature_out_of_range", "malformed_json"),
    (message(country=" "), "missing_country"),
    *(
        (message(country=f"Fr{char}nce"), "invalid_country_format")
        for char in "09@#$%^&*()"
    ),
]


def get_validation_reasons(spark, messages: list, rules: Rules) -> list[str]:
    validated_df = validate(parse_records(make_records(spark, messages)), rules)
    results = collect_tuples(
        validated_df, "msg_offset", "is_valid", "validation_reason"
    )
    assert all(is_valid is (reason == "valid") for _, is_valid, reason in results)
    return [reason for _, _, reason in results]


@pytest.mark.parametrize(("rules", "column"), [(BASIC_RULES, 1), (STRICT_RULES, -1)])
def test_validation_reason_is_first_failed_check(spark, rules, column):
    assert get_validation_reasons(spark, [case[0] for case in CASES], rules) == [
        case[column] for case in CASES
    ]


def test_only_basic_rules_silently_drop_events_with_unparseable_time(spark):
    events_df = parse_records(make_records(spark, [message(event_time="noon")]))
    assert (keep_readings(events_df).count(), keep_rejects(events_df).count()) == (0, 0)
    assert keep_rejects(events_df, STRICT_RULES).count() == 1


def test_validation_rules_are_configurable(spark):
    rules = Rules(
        min_temperature=0,
        max_temperature=100,
        sentinel_temperature=85,
        forbidden_country_characters="]-\\",
        allowed_countries=("France", "Area 5"),
        time_formats=("standard", "epoch_seconds"),
        strict=True,
    )
    cases = {
        message(temperature=100, country="Area 5", event_time="1704103200"): "valid",
        message(temperature=-1): "temperature_out_of_range",
        message(temperature=85): "invalid_sentinel_temperature",
        message(country="a\\b"): "invalid_country_format",
        message(country="france"): "country_not_allowed",
    }
    assert get_validation_reasons(spark, list(cases), rules) == list(cases.values())


def test_max_clock_lead_uses_arrival_time_or_falls_back_to_current_time(spark):
    rules = Rules(strict=True, max_clock_lead=timedelta(minutes=10))
    messages = [
        message(at(10)),
        message(at(10, microseconds=1)),
        message(datetime(9000, 1, 1)),
    ]
    assert get_validation_reasons(spark, messages, rules) == [
        "valid",
        *["event_time_in_future"] * 2,
    ]
    no_arrival_time_df = parse_records(make_records(spark, messages)).drop("arrived_at")
    assert collect_tuples(keep_rejects(no_arrival_time_df, rules), "msg_offset") == [
        (2,)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"min_temperature": 61},
        {"time_formats": ()},
        {"time_formats": ("roman",)},
        {"max_clock_lead": timedelta(0)},
    ],
)
def test_invalid_rules_raise_value_error(settings):
    with pytest.raises(ValueError):
        Rules(**settings)


def parse_timestamps(spark, texts, formats) -> dict[str, datetime | None]:
    df = make_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(
        collect_tuples(df.withColumn("time", parse_time(F.col("text"), formats)))
    )


def test_standard_format_requires_one_to_six_fractional_digits_and_a_valid_date(spark):
    expected = {
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "0001-01-01T00:00:00.000001": datetime(1, 1, 1, microsecond=1),
        "2024-01-01T10:00:00": None,
        "2024-01-01T10:00:00.": None,
        "2024-01-01T10:00:00.1234567": None,
        "2024-01-01T10:00:00.1Z": None,
        "2024-01-01 10:00:00.1": None,
        " 2024-01-01T10:00:00.1": None,
        "2024-01-01T10:00:00.1\n": None,
        "2024-01-01T10:00:0٣.1": None,
        "2023-02-29T10:00:00.1": None,
        "2024-01-01T24:00:00.0": None,
        "2024-01-01T23:59:60.0": None,
    }
    assert parse_timestamps(spark, expected, ["standard"]) == expected


def test_other_time_formats(spark):
    expected = {
        "2024-01-01 10:00:00": datetime(2024, 1, 1, 10),
        "2024-01-01T10:00:00.999999999Z": datetime(2024, 1, 1, 10, 0, 0, 999_999),
        "2024-01-01T10:00:00-05:30": datetime(2024, 1, 1, 15, 30),
        "2024-01-01T10:00:00+18:01": None,
        "02/01/2024 10:00:00": datetime(2024, 1, 2, 10),
        "01/13/2024 10:00:00": None,
        "1704103200": datetime(2024, 1, 1, 10),
        "1704103200123": datetime(2024, 1, 1, 10, 0, 0, 123_000),
        "17041032001": None,
    }
    assert parse_timestamps(spark, expected, TIME_FORMATS) == expected
