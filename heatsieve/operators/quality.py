"""Data quality metrics: validation failures, their frequency and their senders.

The functions take the output of `parsing.parse_records`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatsieve.functions.columns import first_matching_label
from heatsieve.functions.text import (
    contains_any,
    decode_utf8,
    digest,
    is_blank,
    strip,
    unicode_digits,
)
from heatsieve.functions.times import TIME_FORMATS
from heatsieve.operators.skew import with_salt
from heatsieve.operators.validation import (
    build_rejection_conditions,
    keep_rejects,
    validate,
    with_event_timestamp,
)
from heatsieve.operators.windows import DEFAULT_WINDOWING, Windowing, windowed
from heatsieve.rules import BASIC_RULES, STRICT_RULES, VALID, Rules
from heatsieve.schemas import RECORD_ID
from heatsieve.storage.scratch import materialize

# Maps each field's statuses to the corresponding rejection reasons.
_FIELD_STATUSES = {
    "device_status": {"missing": "missing_device_id"},
    "time_status": {"missing": "missing_event_time", "invalid": "invalid_event_time"},
    "temperature_status": {
        "missing": "missing_temperature",
        "sentinel": "invalid_sentinel_temperature",
        "out_of_range": "temperature_out_of_range",
    },
    "country_status": {
        "missing": "missing_country",
        "invalid": "invalid_country_format",
    },
}


def count_status_combinations(
    events: DataFrame, rules: Rules = BASIC_RULES
) -> DataFrame:
    """Count records per combination of field statuses, validating each field independently."""
    checks = build_rejection_conditions(replace(rules, strict=True))
    statuses = [
        first_matching_label(
            {status: checks[reason] for status, reason in reasons.items()}, "ok"
        ).alias(name)
        for name, reasons in _FIELD_STATUSES.items()
    ]
    timestamped = with_event_timestamp(events, rules)
    return timestamped.groupBy(*statuses).agg(F.count("*").alias("record_count"))


def count_reasons_by_window(
    events: DataFrame,
    rules: Rules = STRICT_RULES,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> DataFrame:
    """Count records per validation reason and arrival window, for batch or streaming input."""
    counts = {"record_count": F.count("*")}
    return windowed(
        validate(events, rules), "validation_reason", counts, windowing, "arrived_at"
    )


def with_reason_shares(windows: DataFrame) -> DataFrame:
    """Add each reason's share of its window to the output of `count_reasons_by_window`."""
    total = F.sum("record_count").over(Window.partitionBy("window_start"))
    return windows.withColumn("record_share", F.col("record_count") / total)


def find_validator_disagreements(
    events: DataFrame, rules: Rules = BASIC_RULES
) -> DataFrame:
    """Return records that a pure-Python version of the same rules would classify differently.

    A row-by-row Python validator treats all Unicode whitespace as blank, recognizes all Unicode
    digits, and accepts NaN because every comparison with it is false.
    """
    stream_checks = build_rejection_conditions(
        replace(rules, strict=False, max_clock_lead=None)
    )
    forbidden_chars = rules.forbidden_country_characters + unicode_digits()
    out_of_range = stream_checks["temperature_out_of_range"] & ~F.isnan("temperature")
    row_checks = stream_checks | {
        "missing_device_id": is_blank(strip(F.col("device_id"))),
        "missing_event_time": is_blank(strip(F.col("event_time"))),
        "temperature_out_of_range": out_of_range,
        "missing_country": is_blank(strip(F.col("country"))),
        "invalid_country_format": contains_any(F.col("country"), forbidden_chars),
    }
    return events.select(
        *RECORD_ID,
        first_matching_label(stream_checks, VALID).alias("stream_reason"),
        first_matching_label(row_checks, VALID).alias("row_reason"),
    ).filter(F.col("stream_reason") != F.col("row_reason"))


def time_formats(events: DataFrame) -> DataFrame:
    """Return the first matching `time_format` and timestamp for each record with an event time."""
    text = F.col("event_time")
    timestamp = F.col("event_timestamp")

    def label_if_unparsed(name: str) -> Column:
        return F.when(timestamp.isNull(), name).otherwise(F.col("time_format"))

    df = events.filter(~is_blank(text)).withColumns(
        {"time_format": F.lit(None), "event_timestamp": F.lit(None)}
    )
    for name, time_format in TIME_FORMATS.items():
        parsed = F.coalesce(timestamp, time_format.parse(text))
        df = df.withColumns(
            {"time_format": label_if_unparsed(name), "event_timestamp": parsed}
        )
    return df.select(
        *RECORD_ID, label_if_unparsed("unparsed").alias("time_format"), timestamp
    )


def score_senders(events: DataFrame, rules: Rules = STRICT_RULES) -> DataFrame:
    """Summarize rejected and duplicate messages per sender, identified by the record key.

    Identical messages have the same validation reason, so three successively coarser aggregations
    produce every metric, and only a digest of each message is shuffled.
    """
    reason = F.col("validation_reason")
    record_count = F.col("records")
    message_counts = (
        validate(events, rules)
        .groupBy(
            F.coalesce(decode_utf8(F.col("msg_key")), F.lit("")).alias("sender"),
            reason,
            digest(F.col("msg_value")).alias("digest"),
        )
        .agg(F.count("*").alias("records"))
    )
    duplicate_count = F.when(F.col("digest").isNotNull(), record_count - 1).otherwise(0)
    reason_counts = message_counts.groupBy("sender", reason).agg(
        F.sum(record_count).alias("records"), F.sum(duplicate_count).alias("repeats")
    )
    invalid_count = F.sum(F.when(reason != VALID, record_count).otherwise(0))
    top_reason = F.min_by(
        reason, F.when(reason != VALID, F.struct(-record_count, reason))
    )
    return reason_counts.groupBy("sender").agg(
        F.sum(record_count).alias("record_count"),
        invalid_count.alias("invalid_count"),
        (invalid_count / F.sum(record_count)).alias("invalid_share"),
        top_reason.alias("top_reason"),
        F.sum("repeats").alias("repeat_count"),
    )


def sample_rejects(
    events: DataFrame, sample_size: int = 50, seed: int = 0, rules: Rules = STRICT_RULES
) -> DataFrame:
    """Return a seeded uniform sample of `sample_size` rejects per reason, independent of row order.

    Records are ranked by a hash of their ID. To limit skew, the top N are selected per salt bucket
    first and then per reason, so each task handles only a fraction of a frequent reason's rows.
    """
    rejects = keep_rejects(events, rules).select(
        "validation_reason", *RECORD_ID, "raw_message"
    )
    rejects = materialize(rejects, "rejects")
    sort_key = F.xxhash64(F.lit(seed), *RECORD_ID)

    def take_top_n(candidates: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy("validation_reason", *extra_keys).orderBy(
            sort_key, *RECORD_ID
        )
        ranked = candidates.withColumn("sample_no", F.row_number().over(window))
        return ranked.filter(F.col("sample_no") <= sample_size)

    counts = rejects.groupBy("validation_reason").agg(
        F.count("*").alias("reason_count")
    )
    return (
        take_top_n(take_top_n(with_salt(rejects), "lane"))
        .join(counts, "validation_reason")
        .select(
            "validation_reason", "sample_no", "reason_count", *RECORD_ID, "raw_message"
        )
    )
