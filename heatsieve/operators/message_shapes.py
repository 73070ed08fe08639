"""Schema profiling of JSON messages, beyond the four fields that the parser extracts.

All functions take the output of `parsing.decode_records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.functions import json
from heatsieve.functions.columns import with_columns_once
from heatsieve.operators.parsing import parse_messages
from heatsieve.operators.validation import keep_readings
from heatsieve.rules import BASIC_RULES, Rules
from heatsieve.schemas import RECORD_ID

EXPECTED_TYPES = {
    "device_id": "string",
    "event_time": "string",
    "temperature": "number",
    "country": "string",
}

# Four members without escapes, all strings except temperature. These never need lenient parsing.
_ORDINARY_MEMBER = r'(?:"\w++": ?"[^"\\]*+"|"temperature": ?[-.\d]++)'
_ORDINARY_EVENT = rf"\A\{{{_ORDINARY_MEMBER}(?:, ?{_ORDINARY_MEMBER}){{3}}\}}\z"


def find_leniently_parsed_readings(
    decoded: DataFrame, rules: Rules = BASIC_RULES
) -> DataFrame:
    """Return readings accepted only because of lenient parsing, with a flag for each cause."""
    message = F.col("raw_message")
    members = F.col("members")
    candidates = parse_messages(decoded.filter(~message.rlike(_ORDINARY_EVENT)))
    readings = keep_readings(candidates, rules).select(*RECORD_ID, "raw_message")
    parsed = readings.withColumn(
        "strict", json.parse_members_strict(message)
    ).withColumn("members", F.coalesce("strict", json.parse_members(message)))
    device = json.get_last_member(members, "device_id")
    country = json.get_last_member(members, "country")
    flags = {
        "not_strict": F.col("strict").isNull(),
        "coerced_field": (device["json_type"] != "string")
        | (country["json_type"] != "string"),
        "repeated_name": F.size(F.array_distinct(members["name"])) < F.size(members),
    }
    return (
        with_columns_once(parsed, flags)
        .filter(F.greatest(*flags))
        .select(*RECORD_ID, *flags)
    )


def profile_members(decoded: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival time per member name and JSON type.

    Only strictly valid objects are included. Messages are pre-aggregated by skeleton, so only the
    few distinct skeletons are parsed.
    """

    def is_last_occurrence(member: Column, index: Column) -> Column:
        later_names = F.slice("names", index + 2, F.size("names"))
        return ~F.array_contains(later_names, member["name"])

    agg_funcs = {"record_count": F.sum, "first_seen": F.min, "last_seen": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    message = F.col("raw_message")
    arrival = F.col("arrived_at")
    skeletons = (
        decoded.filter(message.contains("}"))
        .withColumns(
            {"record_count": F.lit(1), "first_seen": arrival, "last_seen": arrival}
        )
        .groupBy(json.to_skeleton(message).alias("skeleton"))
        .agg(*agg_exprs)
    )
    parsed = with_columns_once(
        skeletons, {"members": json.parse_members_strict(F.col("skeleton"))}
    )
    has_duplicates = F.size(F.array_distinct("names")) < F.size("names")
    unique_members = F.when(
        has_duplicates, F.filter("members", is_last_occurrence)
    ).otherwise(F.col("members"))
    expected_type = F.create_map(
        *(F.lit(part) for pair in EXPECTED_TYPES.items() for part in pair)
    )
    is_expected = F.try_element_at(expected_type, "member_name").eqNullSafe(
        F.col("json_type")
    )
    return (
        parsed.withColumn("names", F.col("members.name"))
        .select(*agg_funcs, F.inline(unique_members))
        .groupBy(F.col("name").alias("member_name"), "json_type")
        .agg(*agg_exprs)
        .select("member_name", "json_type", is_expected.alias("expected"), *agg_funcs)
    )
