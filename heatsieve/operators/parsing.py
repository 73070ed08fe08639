"""Parsing of broker records into the four event fields, without failing or dropping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.functions import json
from heatsieve.functions.columns import built_once, with_columns_once
from heatsieve.functions.text import decode_utf8
from heatsieve.schemas import EVENT_SCHEMA


def decode_records(records: DataFrame) -> DataFrame:
    """Add `raw_message`: the record's `msg_value` decoded as UTF-8."""
    return records.withColumn("raw_message", decode_utf8(F.col("msg_value")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the leading JSON object in `raw_message` into event fields, and add `is_malformed`.

    Single quotes, unquoted non-finite numbers and trailing text are tolerated. For duplicate keys,
    the last value is used. A non-numeric temperature nulls only that field. All fields are null if
    there is no complete object. A message is malformed if it has no complete object, or if the
    object contains an unquoted non-finite number.
    """
    event, recheck, fields, malformed = _build_parse_expressions()
    parsed = messages.withColumn("_event", event).withColumn("_recheck", recheck)
    flagged = with_columns_once(parsed, fields).withColumn("is_malformed", malformed)
    return flagged.drop("_event", "_recheck", "_complete")


def parse_records(records: DataFrame) -> DataFrame:
    """Apply `decode_records`, then `parse_messages`."""
    return parse_messages(decode_records(records))


@built_once
def _build_parse_expressions() -> tuple[Column, Column, dict[str, Column], Column]:
    """Build the expressions for `parse_messages`; each depends on the columns of earlier ones.

    Each message is parsed once. Only those flagged as corrupt records are reparsed, because the
    corrupt record column doesn't distinguish an invalid value from a syntax error.
    """
    message = F.col("raw_message")
    event = F.col("_event")
    recheck = F.col("_recheck")
    needs_reparse = event["complaint"].isNotNull() & message.contains("}")
    marked_name = json.STRING_MARKER + "temperature"
    reparsed = F.when(
        needs_reparse, _parse_json(json.mark_strings(message), f"{marked_name} string")
    )

    complete = _parse_succeeded(event) | _parse_succeeded(recheck)
    # If the temperature key is duplicated and its last value is invalid, Spark keeps the earlier one.
    last_is_number = recheck.isNull() | _is_number(recheck[marked_name])
    fields = {
        "device_id": F.when(complete, event["device_id"]),
        "event_time": F.when(complete, event["event_time"]),
        "temperature": F.when(complete & last_is_number, event["temperature"]),
        "country": F.when(complete, event["country"]),
        "_complete": complete,
    }
    malformed = ~F.col("_complete") | json.has_unquoted_non_finite(message)
    return _parse_json(message, EVENT_SCHEMA), reparsed, fields, malformed


def _parse_json(message: Column, schema: str) -> Column:
    options = {"columnNameOfCorruptRecord": "complaint"}
    return F.from_json(message, f"{schema}, complaint string", options)


def _parse_succeeded(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed["complaint"].isNull()


def _is_number(marked_value: Column) -> Column:
    is_quoted_non_finite = json.unmark_string(marked_value).isin(
        *json.NON_FINITE_LITERALS
    )
    return (json.marked_json_type(marked_value) == "number") | is_quoted_non_finite
