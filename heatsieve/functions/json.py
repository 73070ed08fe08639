"""Inspect JSON structure and value types that are lost when parsing with a fixed schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatsieve.functions.columns import first_matching_label

STRING_MARKER = "s"

# Accepted spellings of NaN and infinity, quoted or unquoted.
NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")

_RFC_8259 = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Uses possessive quantifiers and accepts unterminated strings to keep matching linear-time.
_STRING = r"""(?s)(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""

# Matches consecutive leading object members while their values are simple strings or decimals.
_SIMPLE_MEMBER = (
    r'\G([{,] ?"\w++": ?)'
    r'(?:(")[^"\\\x00-\x1f]*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}]))'
)


def to_skeleton(message: Column) -> Column:
    """Replace the message's leading simple values with 0 or "0".

    Names, types and syntax errors are preserved, so a structural check on one skeleton applies to
    all messages that share it.
    """
    return F.regexp_replace(message, _SIMPLE_MEMBER, r"$1$2\0$2")


def mark_strings(message: Column) -> Column:
    """Prefix every string in the message, including member names, with `STRING_MARKER`.

    Spark parses both 21.5 and "21.5" into a string field as 21.5. Marking the strings first
    preserves the JSON type without affecting whether the message parses.
    """
    return F.regexp_replace(message, _STRING, f"$1$3{STRING_MARKER}$2$4")


def marked_json_type(value: Column) -> Column:
    """Return the JSON type of a value parsed as a string from a marked message."""
    return first_matching_label(
        {
            "null": value.isNull(),
            "string": value.startswith(STRING_MARKER),
            "object": value.startswith("{"),
            "array": value.startswith("["),
            "boolean": value.isin("true", "false"),
        },
        otherwise="number",
    )


def unmark_string(value: Column) -> Column:
    """Strip the marker from a marked string value, or return null for any other JSON type."""
    return F.when(
        value.startswith(STRING_MARKER), F.substr(value, F.lit(len(STRING_MARKER) + 1))
    )


def parse_members(message: Column) -> Column:
    """Parse the top-level members of the leading JSON object, preserving order and duplicate keys.

    Returns an array of (name, json_type, text), where text is null for non-string values, or null
    if the message does not start with a complete object. As lenient as the event parser.
    """
    return _describe_members(F.from_json(mark_strings(message), "map<string,string>"))


def parse_members_strict(message: Column) -> Column:
    """Like `parse_members`, but return null unless the message is exactly one RFC 8259 object."""
    # Spark stops parsing after the first value, so wrap the message in an array to force a full
    # parse. The final sentinel element holds the message's hash so trailing text cannot spoof it.
    checksum = F.xxhash64(message).cast("string")
    wrapped = F.concat(
        F.lit("["), mark_strings(message), F.lit(',{"seal":'), checksum, F.lit("}]")
    )

    def describe_single_object(objects: Column) -> Column:
        is_single_object = F.get(objects, 1)["seal"] == checksum
        return F.when(is_single_object, _describe_members(F.get(objects, 0)))

    parsed = F.from_json(wrapped, "array<map<string,string>>", _RFC_8259)
    return F.transform(F.array(parsed), describe_single_object)[0]


def get_last_member(members: Column, name: str) -> Column:
    """Return the last `parse_members` entry with this name, as the event parser does, or null."""
    return F.try_element_at(
        F.filter(members, lambda member: member["name"] == name), F.lit(-1)
    )


def has_unquoted_non_finite(message: Column) -> Column:
    """Check whether an otherwise valid object contains an unquoted NaN or infinity at any depth."""
    has_literal = (
        message.contains("NaN") | message.contains("Infinity") | message.contains("INF")
    )
    return F.when(has_literal, F.json_object_keys(message).isNull()).otherwise(False)


def _describe_members(marked_object: Column) -> Column:
    return F.transform(
        F.map_entries(marked_object),
        lambda entry: F.struct(
            unmark_string(entry["key"]).alias("name"),
            marked_json_type(entry["value"]).alias("json_type"),
            unmark_string(entry["value"]).alias("text"),
        ),
    )
