"""Tests for parsing messages into fields. The malformed and corrupted messages are synthetic."""

from __future__ import annotations

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatsieve import STRICT_RULES, keep_readings, keep_rejects, parse_records
from heatsieve.schemas import EVENT_COLUMNS
from tests.support.builders import ABSENT, message, make_records
from tests.support.compare import assert_same_rows, collect_rows, collect_tuples

VALID_EVENT = json.loads(message())
MALFORMED_RESULT = dict.fromkeys(EVENT_COLUMNS) | {"is_malformed": True}


def make_message_with_extra_fields(extra_fields: str) -> str:
    return f"{message()[:-1]}, {extra_fields}}}"


# Case name -> (message, parsed fields expected to differ from those of the valid message).
CASES = {
    "good": (message(), {}),
    "null value": (None, MALFORMED_RESULT),
    "empty": ("", MALFORMED_RESULT),
    "white space": (" \n", MALFORMED_RESULT),
    "plain text": ("hello", MALFORMED_RESULT),
    "json null": ("null", MALFORMED_RESULT),
    "scalar": ("5", MALFORMED_RESULT),
    "array of one event": (f"[{message()}]", MALFORMED_RESULT),
    "cut off": (message()[:-1], MALFORMED_RESULT),
    "cut off after a nested object": (
        message(radio={"rssi": 1})[:-1],
        MALFORMED_RESULT,
    ),
    "cut off after a wrong type": (
        message(temperature="hot", radio={})[:-1],
        MALFORMED_RESULT,
    ),
    "trailing comma": (make_message_with_extra_fields(""), MALFORMED_RESULT),
    "unquoted name": (make_message_with_extra_fields("battery: 3"), MALFORMED_RESULT),
    "unquoted text": (
        make_message_with_extra_fields('"battery": low'),
        MALFORMED_RESULT,
    ),
    "unknown escape": (message(country="a?b").replace("?", "\\x"), MALFORMED_RESULT),
    "line break in a string": (
        message(country="a?b").replace("?", "\n"),
        MALFORMED_RESULT,
    ),
    "leading zero": (message().replace("20.0", "020"), MALFORMED_RESULT),
    "byte order mark": ("\ufeff" + message(), MALFORMED_RESULT),
    "empty object": ("{}", dict.fromkeys(EVENT_COLUMNS)),
    "wrapped": (f'{{"event": {message()}}}', dict.fromkeys(EVENT_COLUMNS)),
    "line breaks between members": ("\n" + json.dumps(VALID_EVENT, indent=2), {}),
    "single quotes": (message().replace('"', "'"), {}),
    "text after the object": (message() + ' "junk NaN', {}),
    "second object": (message() + message(device_id="d2"), {}),
    "extra members": (message(radio={"device_id": "d2"}, note="NaN"), {}),
    "member named like the error column": (message(complaint="none"), {}),
    "name in other case": (
        message(device_id=ABSENT, Device_ID="d1"),
        {"device_id": None},
    ),
    "repeated name": (
        make_message_with_extra_fields('"device_id": "d2"'),
        {"device_id": "d2"},
    ),
    "repeated name with escape": (
        make_message_with_extra_fields('"\\u0063ountry": "X"'),
        {"country": "X"},
    ),
    "repeated as null": (
        make_message_with_extra_fields('"country": null'),
        {"country": None},
    ),
    "repeated as unusable": (
        make_message_with_extra_fields('"temperature": "hot"'),
        {"temperature": None},
    ),
    "unusable, then repeated": ('{"temperature": "hot", ' + message()[1:], {}),
    "padding stays": (message(device_id=" d1\t"), {"device_id": " d1\t"}),
    "number as text": (message(device_id=17), {"device_id": "17"}),
    "object as text": (message(country={"c": [1, "F"]}), {"country": '{"c":[1,"F"]}'}),
    "whole degrees": (message(temperature=21), {"temperature": 21.0}),
    "quoted number": (message(temperature="21.5"), {"temperature": None}),
    "empty text for a number": (message(temperature=""), {"temperature": None}),
    "boolean for a number": (message(temperature=True), {"temperature": None}),
    "object for a number": (
        message(temperature={"country": "X"}),
        {"temperature": None},
    ),
    "quoted NaN": (message(temperature="NaN"), {"temperature": math.nan}),
    "quoted infinity": (message(temperature="-INF"), {"temperature": -math.inf}),
    "overflow": (message().replace("20.0", "1e999"), {"temperature": math.inf}),
    "bare NaN": (
        message(temperature=math.nan),
        {"temperature": math.nan, "is_malformed": True},
    ),
    "bare infinity elsewhere": (message(radio=[math.inf]), {"is_malformed": True}),
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict[str, dict]:
    events_df = parse_records(make_records(spark, [text for text, _ in CASES.values()]))
    return dict(
        zip(
            CASES,
            collect_rows(events_df.orderBy("msg_offset").select(*MALFORMED_RESULT)),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_parses_expected_fields(parsed, case):
    assert_same_rows(
        [parsed[case]], [VALID_EVENT | {"is_malformed": False} | CASES[case][1]]
    )


def test_each_invalid_byte_or_truncated_sequence_decodes_to_one_replacement_character(
    spark,
):
    payloads = [
        b"a\xffb",
        b"\xe2\x82",
        b"\xe2\x82A",
        b"\xf0\x9f\x8c",
        b"\x80\x80",
        b"\xc0\xaf\x00",
    ]
    decoded = collect_tuples(
        parse_records(make_records(spark, payloads)), "msg_offset", "raw_message"
    )
    assert [text for _, text in decoded] == [
        payload.decode(errors="replace") for payload in payloads
    ]


EVENT_STRATEGY = st.fixed_dictionaries(
    {name: st.none() | st.text() for name in EVENT_COLUMNS}
    | {"temperature": st.none() | st.floats()}
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(events=st.lists(EVENT_STRATEGY, min_size=20, max_size=40), escaped=st.booleans())
def test_events_round_trip_through_json(spark, events, escaped):
    records_df = make_records(
        spark, [json.dumps(event, ensure_ascii=escaped) for event in events]
    )
    assert_same_rows(parse_records(records_df).select(*EVENT_COLUMNS), events)


def test_each_corrupted_message_is_either_accepted_or_rejected(spark):
    rng = random.Random(1)

    def make_corrupted_message() -> bytes:
        payload = bytearray(message(country="Perú", radio={"levels": [1, 2]}).encode())
        for _ in range(rng.randrange(3)):
            payload[rng.randrange(len(payload))] = rng.choice(
                b"\"'\\{}[],:e-0 \x00\xff\xe2"
            )
        return bytes(payload[: rng.choice([None, None, rng.randrange(len(payload))])])

    events_df = parse_records(
        make_records(spark, [make_corrupted_message() for _ in range(5000)])
    )
    accepted = collect_tuples(keep_readings(events_df, STRICT_RULES), "msg_offset")
    rejected = collect_tuples(keep_rejects(events_df, STRICT_RULES), "msg_offset")
    assert accepted and rejected
    assert sorted(accepted + rejected) == [(offset,) for offset in range(5000)]


def test_parser_matches_stdlib_json_on_fuzzed_messages(spark):
    rng = random.Random(2)

    def make_fuzzed_message() -> str:
        text = message(temperature=rng.choice([20.5, "hot", [1]]), radio={"on": True})
        for _ in range(rng.randrange(1, 3)):
            position = rng.randrange(len(text))
            char = rng.choice(['"', "\\", "{", "}", "[", "]", ",", ":", "\n", "x", ""])
            text = text[:position] + char + text[position + rng.randrange(2) :]
        return text

    def parse_with_stdlib(offset: int, text: str) -> tuple:
        try:
            event = json.JSONDecoder().raw_decode(text.lstrip())[0]
        except ValueError:
            event = None
        if not isinstance(event, dict):
            return offset, None, None, True
        is_number = type(event.get("temperature")) in (int, float)
        return (
            offset,
            event.get("country"),
            event["temperature"] if is_number else None,
            False,
        )

    texts = [make_fuzzed_message() for _ in range(20_000)]
    events_df = parse_records(make_records(spark, texts))
    actual = collect_tuples(
        events_df, "msg_offset", "country", "temperature", "is_malformed"
    )
    assert [
        (texts[row[0]], row)
        for row in actual
        if row != parse_with_stdlib(row[0], texts[row[0]])
    ] == []
