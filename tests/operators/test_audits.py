"""Tests for data quality audits on edge-case messages. All messages are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from heatsieve import (
    STRICT_RULES,
    decode_records,
    keep_rejects,
    parse_messages,
    parse_records,
)
from heatsieve.operators import quality, topic_health
from heatsieve.operators.message_shapes import (
    find_leniently_parsed_readings,
    profile_members,
)
from heatsieve.operators.repair import repair_rejects
from heatsieve.schemas import RECORD_SCHEMA
from tests.support.builders import at, make_dataframe, message, record, make_records
from tests.support.compare import collect_tuples

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def test_leniently_parsed_readings_are_flagged_by_category(spark):
    expected_flags = {
        message() + "]": (True, False, False),
        message() + ',{"seal":0}]': (True, False, False),
        message(country="it?s").replace("?", "\\'"): (True, False, False),
        message(country=True).replace('"', "'"): (True, True, False),
        message(device_id=7): (False, True, False),
        '{"device_id": 7, ' + message()[1:]: (False, False, True),
        '{"x": 1, "\\u0078": 2, ' + message()[1:]: (False, False, True),
    }
    well_formed = [
        message(),
        f" {message()}\r\n",
        message(device_id="7", a={"b": 1}, c={"b": 1}),
    ]
    flagged_df = find_leniently_parsed_readings(
        decode_records(make_records(spark, [*expected_flags, *well_formed]))
    )
    assert collect_tuples(flagged_df) == [
        (0, n, *flags) for n, flags in enumerate(expected_flags.values())
    ]


def test_member_profile_matches_stdlib_json_on_fuzzed_messages(spark):
    rng = random.Random(9)
    original = message(
        battery=-70, on=False, radio={"rssi": 1.5}, flags=["a"], note=None
    )
    texts = [
        original,
        '{"a": 1, "a": "x"}',
        '{"a": NaN}',
        "{'a': 1}",
        "{}",
        "[{}]",
        "{}{}",
    ]
    for _ in range(10_000):
        position = rng.randrange(len(original))
        char = rng.choice(['"', "'", "\\", "}", ",", ":", "\t", "0", ".", "e", "-", ""])
        texts.append(
            original[:position] + char + original[position + rng.randrange(2) :]
        )

    def parse_member_types(text: str) -> list[tuple[str, str]]:
        try:
            parsed = json.loads(text, parse_constant=int)
            return [(name, JSON_TYPES[type(value)]) for name, value in parsed.items()]
        except (ValueError, AttributeError):
            return []

    expected = Counter(member for text in texts for member in parse_member_types(text))
    profile_df = profile_members(decode_records(make_records(spark, texts)))
    actual = collect_tuples(profile_df, "member_name", "json_type", "record_count")
    assert actual == sorted((*member, count) for member, count in expected.items())


def test_audits_handle_pathological_messages(spark):
    pathological_messages = [
        "[" * 100_000 + "}",
        '{"a":' * 5000 + "1" + "}" * 5000,
        '{"temperature": ' + "9" * 5000 + "}",
        '{"temperature": 1e99999999999, "\\ud800": "NaN"}',
        "\"'" * 50_000 + "}",
        message(temperature="7", note="\\" * 50_000),
        message(**{f"member{n}": n for n in range(5000)}) + "!",
    ]
    decoded_df = decode_records(make_records(spark, pathological_messages))
    assert collect_tuples(find_leniently_parsed_readings(decoded_df)) == [
        (0, 6, True, False, False)
    ]
    assert ("note",) in collect_tuples(profile_members(decoded_df), "member_name")
    repaired_df = repair_rejects(keep_rejects(parse_messages(decoded_df), STRICT_RULES))
    assert collect_tuples(repaired_df, "msg_offset", "is_valid") == [
        (n, n == 5) for n in range(6)
    ]


def test_finds_disagreements_with_row_by_row_validator(spark):
    disagreeing_cases = [
        {"device_id": "\u00a0\x1f"},
        {"temperature": "NaN"},
        {"country": "F²"},
    ]
    agreeing_cases = [
        {"device_id": "\u200b"},
        {"temperature": "Infinity"},
        {"country": "F½"},
    ]
    events_df = parse_records(
        make_records(
            spark, [message(**fields) for fields in disagreeing_cases + agreeing_cases]
        )
    )
    assert collect_tuples(quality.find_validator_disagreements(events_df)) == [
        (0, 0, "valid", "missing_device_id"),
        (0, 1, "temperature_out_of_range", "valid"),
        (0, 2, "valid", "invalid_country_format"),
    ]


def test_repairs_only_unambiguous_rejects(spark):
    expected_reasons = {
        message(
            device_id=" ", event_time="01/01/2024 10:00:00", temperature="-7.50"
        ): "valid",
        message(temperature="-999"): "invalid_sentinel_temperature",
        message(temperature="7,5"): "missing_temperature",
        message(temperature="1e1"): "missing_temperature",
        message(temperature="7\n"): "missing_temperature",
        message(event_time="noon"): "invalid_event_time",
        message(temperature="7")[:-1]: "malformed_json",
    }
    records = [record(n, text, key="keyed") for n, text in enumerate(expected_reasons)]
    repaired_df = repair_rejects(
        keep_rejects(
            parse_records(make_dataframe(spark, records, RECORD_SCHEMA)), STRICT_RULES
        )
    )
    assert collect_tuples(repaired_df, "msg_offset", "validation_reason") == [
        *enumerate(expected_reasons.values())
    ]
    recovered = collect_tuples(
        repaired_df.filter("is_valid"), "device_id", "event_timestamp", "temperature"
    )
    assert recovered == [("keyed", at(), -7.5)]


@pytest.mark.parametrize("block_bits", [1, 3, 16])
def test_offset_gaps_within_and_between_blocks(spark, block_bits):
    offsets = sorted(random.Random(10).sample(range(-50, 250), 200)) + [2**40]
    records = [record(offset, None, at(n)) for n, offset in enumerate(offsets)]
    records.append(record(1000, None, partition=1))
    gaps_df = topic_health.find_offset_gaps(
        make_dataframe(spark, records, RECORD_SCHEMA), block_bits
    )
    assert collect_tuples(gaps_df) == [
        (0, low + 1, high - 1, high - low - 1, at(n), at(n + 1))
        for n, (low, high) in enumerate(zip(offsets, offsets[1:]))
        if high - low > 1
    ]
