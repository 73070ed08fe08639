"""A small edge-case dataset. All rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.support.builders import ABSENT, at, message, record

DEVICES = ["d1"] * 6 + [
    "d2",
    "d2",
    "D2",
    " d2",
    "d3",
    "\t",
    "\u00a0",
    "\uff5e",
    "\U0001f321",
]
COUNTRIES = ["France"] * 5 + [
    "france",
    " FRANCE ",
    "Frnace",
    "Frnac",
    "Perú",
    "USA",
    "F²",
    "日本",
]
TEMPERATURES = [20.0] * 8 + [-50.0, 60.0, 0.0, -0.0, 30.0, 30.1, 20.1, 9.9]

BAD_DEVICES = [None, "", "  "]
BAD_COUNTRIES = [None, "", " ", "Fr@nce", "France1", "(FR)"]
BAD_TEMPERATURES = [
    None,
    None,
    -999.0,
    -999.0,
    60.01,
    -50.01,
    math.nan,
    math.inf,
    1e300,
]
BAD_TIMES = [
    None,
    " ",
    "yesterday",
    "2024-01-01T10:00:00",
    "2024-01-01 10:00:00.5",
    "2024-01-01T10:00:00.1234567",
    "2024-01-01T10:00:00.5Z",
    "2024-01-01T10:00:00.5+18:00",
    "2024-01-01T10:00:00.5-18:01",
    "2024-01-01T10:00:00.5\n",
    "2024-01-01T24:00:00.0",
    "2024-01-01T23:59:60.0",
    "2023-02-29T10:00:00.0",
    "29/02/2024 10:00:00",
    "1704103200",
    "1704103200123",
]

# Faulty clock values: near the Unix epoch, in the 1582 Gregorian calendar gap, and in the distant past.
OLD_TIMES = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1969, 12, 31, 16, 2),
    datetime(1582, 10, 10, 12),
    datetime(101, 1, 1),
]

_EDGE_CASE_TEMPLATES = [
    "",
    "  ",
    "null",
    "5",
    "{}",
    "boot error",
    f"[{message()}]",
    message()[:-1],
    message()[:-1] + ",}",
    message() + " junk",
    message() + message(temperature=1),
    f"\t {message()} ",
    f"\ufeff{message()}",
    f"\u3000{message(temperature=7)}\x1c",
    message().replace('"', "'"),
    message()[:-1] + ', "temperature": 21}',
    message()[:-1] + ', "temperature": "hot"}',
    message()[:-1] + ', "\\u0063ountry": "Spain"}',
    message(device_id=17),
    message(device_id=ABSENT, Device_ID="d1"),
    message(country={"name": "FR"}),
    message(country=True),
    message(temperature="21.5"),
    message(temperature="NaN"),
    message(temperature=[21]),
    message(event_time=1704103200),
    message(radio={"level": math.nan}),
    message(note='}] "NaN" \\', flags=[], battery=None, **{"": 1, "a.b`c": False}),
    message(country="x" * 70_000),
]
# Give each case a unique device ID so that an identical reading cannot mask a missing one.
EDGE_CASE_TEXTS = [
    text.replace("d1", f"odd{index}") for index, text in enumerate(_EDGE_CASE_TEMPLATES)
]
EDGE_CASE_BYTES = [
    None,
    b"\xff\xfe",
    message(country="Per?").encode().replace(b"?", b"\xe2\x82"),
]

COUNTRY_SPELLINGS = [
    ("France", "FR"),
    ("france ", "FX"),
    ("FRANCE", None),
    ("PERÚ", "PE"),
    ("usa", "US"),
    ("F²", None),
]


def tables() -> dict[str, list[tuple]]:
    """Generate rows for every table, using coarse timestamps to produce ties and boundary values."""
    rng = random.Random(7)
    messages = _generate_messages(rng)
    sent_texts = [value for value, _ in messages if isinstance(value, str)]
    unsent_texts = [
        _event_to_json(_generate_event(rng, at(rng.randrange(600)))) for _ in range(60)
    ]
    lines = rng.choices(sent_texts + unsent_texts * 4, k=200) + EDGE_CASE_TEXTS
    lines += [text.replace("odd", "unsent") for text in EDGE_CASE_TEXTS]
    times = [at(5 * rng.randrange(-300, 6)) for _ in range(700)] + OLD_TIMES * 2
    archive = [_generate_event(rng, time) for time in times]
    return {
        "raw_events": _generate_records(rng, messages),
        "event_file_lines": [(n % 5, 3 * n + 1, line) for n, line in enumerate(lines)]
        + [(-9, 1, " "), (-9, 2**40, "")],
        "archived_events": archive + archive[:40] + [(None, None, None, None)],
        "country_spellings": COUNTRY_SPELLINGS,
        "device_inspections": [
            (n, rng.choice([*DEVICES, "gone"]), at(60 * (n % 2)), is_faulty)
            for n, is_faulty in enumerate([True, False, None] * 7)
        ],
    }


def _generate_event(rng: random.Random, time: datetime) -> tuple:
    def sample_value(valid_values: list, invalid_values: list) -> object:
        return rng.choice(invalid_values if rng.random() < 0.08 else valid_values)

    return (
        sample_value(DEVICES, BAD_DEVICES),
        sample_value([time.isoformat(timespec="microseconds")], BAD_TIMES),
        sample_value(TEMPERATURES, BAD_TEMPERATURES),
        sample_value(COUNTRIES, BAD_COUNTRIES),
    )


def _event_to_json(event: tuple) -> str:
    return message(
        **dict(zip(("device_id", "event_time", "temperature", "country"), event))
    )


def _generate_messages(rng: random.Random) -> list[tuple[str | bytes | None, datetime]]:
    """Generate (message, arrival time) pairs over four dates; the first has no valid readings."""
    messages: list = [("boot error", at(days=-1)), (None, at(days=-1))]
    messages += [(value, at(30)) for value in EDGE_CASE_TEXTS + EDGE_CASE_BYTES]
    messages += [(message(event_time=text), at(40)) for text in BAD_TIMES]
    messages += [(message(time), at(days=day)) for time in OLD_TIMES for day in (0, 1)]
    messages.append((message(datetime(9999, 1, 1)), at(days=2)))
    for _ in range(500):
        arrived_at = at(10 * rng.randrange(260))
        delay = timedelta(minutes=rng.choice([0, 0, 0, 5, 10, 15, 20, 600, -10, -11]))
        value = _event_to_json(_generate_event(rng, arrived_at - delay))
        messages += [(value, arrived_at)] * rng.choice([1, 1, 1, 2])
    return sorted(messages, key=lambda pair: pair[1])


def _generate_records(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    next_offsets = {0: 0, 1: 2**32 - 50, 7: 2**52}
    rows = []
    for value, arrived_at in messages:
        partition = rng.choice([0, 1, 1, 7])
        key = rng.choice([None, b"", b"\xff", "d1", "d2", " "])
        rows.append(record(next_offsets[partition], value, arrived_at, partition, key))
        next_offsets[partition] += rng.choice([1] * 30 + [2, 5, 2**21, 2**40])
    rng.shuffle(rows)
    return rows
