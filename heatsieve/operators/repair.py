"""Repair and revalidation of rejected records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.functions import json
from heatsieve.functions.text import decode_utf8, is_blank
from heatsieve.functions.times import TIME_FORMATS
from heatsieve.operators.validation import validate
from heatsieve.rules import STRICT_RULES, Rules

_PLAIN_DECIMAL = r"\A-?\d+(?:\.\d+)?\z"


def repair_rejects(rejects: DataFrame, rules: Rules = STRICT_RULES) -> DataFrame:
    """Apply unambiguous repairs to rejected records and revalidate them.

    A blank device ID falls back to the record key, all known time formats are accepted, and a
    temperature that is a quoted plain decimal is cast to a number. Malformed messages stay
    rejected. The original reason is kept as `old_reason`.
    """
    device = F.col("device_id")
    temperature_text = json.get_last_member(
        json.parse_members(F.col("raw_message")), "temperature"
    )["text"]
    parsed_value = F.regexp_extract(temperature_text, _PLAIN_DECIMAL, 0).try_cast(
        "double"
    )
    repaired = rejects.withColumnRenamed("validation_reason", "old_reason").withColumns(
        {
            "device_id": F.when(
                is_blank(device), decode_utf8(F.col("msg_key"))
            ).otherwise(device),
            "temperature": F.coalesce(
                "temperature", F.when(~F.col("is_malformed"), parsed_value)
            ),
        }
    )
    return validate(
        repaired, replace(rules, strict=True, time_formats=tuple(TIME_FORMATS))
    )
