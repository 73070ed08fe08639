"""Validation rules for sensor events."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from heatsieve.functions.times import TIME_FORMATS

VALID = "valid"

# The country allowlist, with spellings preserved exactly as specified.
ALLOWED_COUNTRIES = (
    "FR",
    "USA",
    "France",
    "france",
    "United States",
    "Germany",
    "Germnay",
)


@dataclass(frozen=True)
class Rules:
    """Configuration for the ordered validation checks.

    Attributes:
        min_temperature: minimum valid temperature in degrees Celsius, inclusive.
        max_temperature: maximum valid temperature in degrees Celsius, inclusive.
        sentinel_temperature: the value a device sends when it has no measurement.
        forbidden_country_characters: a country containing any of these characters is rejected.
        allowed_countries: if set, every other country is rejected.
        time_formats: the accepted event time formats, as keys of `TIME_FORMATS`.
        strict: also reject malformed JSON and unusable event times with dedicated reasons, so
            that every record is either a reading or a reject. Otherwise, malformed JSON is
            reported as a missing device, and an event with an unusable time passes validation
            but never becomes a reading.
        max_clock_lead: if set, strict rules reject an event timestamped more than this far after
            its arrival, before it can advance a watermark. Without a broker, the current time is
            used as the arrival time.
    """

    min_temperature: float = -50.0
    max_temperature: float = 60.0
    sentinel_temperature: float = -999.0
    forbidden_country_characters: str = "0123456789@#$%^&*()"
    allowed_countries: tuple[str, ...] | None = None
    time_formats: tuple[str, ...] = ("standard",)
    strict: bool = False
    max_clock_lead: timedelta | None = None

    def __post_init__(self) -> None:
        if self.min_temperature > self.max_temperature:
            raise ValueError("min_temperature must not exceed max_temperature")
        if not self.time_formats or not set(self.time_formats) <= TIME_FORMATS.keys():
            raise ValueError(
                f"time_formats must name one or more of {', '.join(TIME_FORMATS)}"
            )
        if self.max_clock_lead is not None and not self.strict:
            raise ValueError("only strict rules can have a max_clock_lead")
        for name in ("allowed_countries", "time_formats"):
            if not isinstance(getattr(self, name), tuple | None):
                raise TypeError(f"{name} must be a tuple")


BASIC_RULES = Rules()
STRICT_RULES = Rules(strict=True)
