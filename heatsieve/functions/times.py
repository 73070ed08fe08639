"""Event-time parsing and epoch-aligned arithmetic.

All expressions use UTC regardless of the session time zone and return null for invalid input
instead of failing, even in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def period_end(timestamp: Column | str, period: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned period containing the timestamp."""
    return add_duration(period_start(timestamp, period), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    epoch_days = F.unix_seconds(period_start(timestamp, DAY)) / DAY.total_seconds()
    return F.date_from_unix_date(epoch_days.cast("int"))


class TimeFormat(NamedTuple):
    """A timestamp format: a full-match regex and a parser for matching strings."""

    pattern: str
    read: Callable[[Column], Column]

    def parse(self, text: Column) -> Column:
        """Parse the text, returning null unless it is a valid timestamp in this format."""
        return F.when(text.rlike(rf"\A{self.pattern}\z"), self.read(text))


_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def _parse_utc(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def _parse_iso(text: Column) -> Column:
    return F.when(text.rlike(_ZONE + r"\z"), text.try_cast("timestamp")).otherwise(
        _parse_utc(text)
    )


def _parse_day_first(text: Column) -> Column:
    return _parse_utc(F.regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$2-$1"))


TIME_FORMATS = {
    "standard": TimeFormat(rf"{_DATE}T{_TIME_OF_DAY}\.\d{{1,6}}", _parse_utc),
    "iso": TimeFormat(
        rf"{_DATE}[T ]{_TIME_OF_DAY}(?:\.\d{{1,9}})?{_ZONE}?", _parse_iso
    ),
    "day_first": TimeFormat(rf"\d\d/\d\d/{_YEAR} {_TIME_OF_DAY}", _parse_day_first),
    "epoch_seconds": TimeFormat(
        r"\d{10}", lambda text: F.timestamp_seconds(text.try_cast("long"))
    ),
    "epoch_millis": TimeFormat(
        r"\d{13}", lambda text: F.timestamp_millis(text.try_cast("long"))
    ),
}


def parse_time(text: Column, formats: Iterable[str] = ("standard",)) -> Column:
    """Try the named `TIME_FORMATS` in order and return the first parsed timestamp, or null."""
    return F.coalesce(*(TIME_FORMATS[name].parse(text) for name in formats))
