"""Decoding, blank checks and character checks for dirty text."""

from __future__ import annotations

import sys
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


@cache
def unicode_digits() -> str:
    """Return all characters with Unicode numeric type Decimal or Digit, including superscripts."""
    return "".join(filter(str.isdigit, map(chr, range(sys.maxunicode + 1))))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only ASCII spaces; a tab is not blank. Never null."""
    return text.isNull() | (F.trim(text) == "")


def normalize_spelling(text: Column) -> Column:
    """Lowercase text and trim ASCII spaces, preserving accents."""
    return F.lower(F.trim(text))


def digest(data: Column) -> Column:
    """Return a 32-byte SHA-256 digest for comparing messages of any length across a shuffle."""
    return F.unhex(F.sha2(data.cast("binary"), 256))


def contains_any(text: Column, characters: str) -> Column:
    """Check whether the text contains any of the given characters, matched literally."""
    if not characters:
        return F.lit(False)
    ranges = []
    indexed_codes = enumerate(sorted(set(map(ord, characters))))
    for _, consecutive in groupby(indexed_codes, key=lambda pair: pair[1] - pair[0]):
        codes = [code for _, code in consecutive]
        ranges.append(rf"\x{{{codes[0]:x}}}-\x{{{codes[-1]:x}}}")
    return text.rlike(f"[{''.join(ranges)}]")
