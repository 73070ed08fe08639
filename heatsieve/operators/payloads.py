"""Serialization and deserialization of records for the processed and invalid topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.schemas import (
    INVALID_TOPIC,
    PROCESSED_TOPIC,
    READING_COLUMNS,
    RECORD_ID,
    REJECT_COLUMNS,
)

ROUTED_SCHEMA = "topic string, key binary, value binary, headers array<struct<key: string, value: binary>>"
PAYLOAD_SCHEMA = (
    "device_id string, event_timestamp timestamp, temperature double, country string, "
    "raw_message string, validation_reason string"
)

# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def route_records(
    validated: DataFrame,
    processed_topic: str = PROCESSED_TOPIC,
    invalid_topic: str = INVALID_TOPIC,
) -> DataFrame:
    """Build one output record (`topic`, `key`, `value`, `headers`) per strictly validated record.

    Keys are null, so a high-volume device cannot cause a hot partition. The headers identify the
    source record, which lets consumers deduplicate redelivered messages.
    """
    valid = F.col("is_valid")
    payload = F.when(valid, _to_json_bytes(READING_COLUMNS)).otherwise(
        _to_json_bytes(REJECT_COLUMNS)
    )
    return validated.select(
        F.when(valid, processed_topic).otherwise(invalid_topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        payload.alias("value"),
        _build_headers({name: F.col(name) for name in RECORD_ID}),
    )


def to_topic_records(
    df: DataFrame, topic: str, batch_id: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Serialize a batch as JSON records. With `keys`, a compacted topic keeps the latest per key.

    The `batch_id` header lets consumers order a key's versions and detect a retried batch.
    """
    key = _to_json_bytes(keys) if keys else F.lit(None).cast("binary")
    return df.select(
        F.lit(topic).alias("topic"),
        key.alias("key"),
        _to_json_bytes(df.columns).alias("value"),
        _build_headers({"batch_id": F.lit(batch_id)}),
    )


def header(name: str) -> Column:
    """Return the named header of an output record as a long."""
    return F.map_from_entries("headers")[name].cast("string").cast("long").alias(name)


def decode_routed(records: DataFrame) -> DataFrame:
    """Decode `route_records` output into source record ID, `topic`, `payload` and its fields."""
    payload = F.col("value").cast("string").alias("payload")
    decoded = F.inline(F.array(parse_payload(F.col("value"), PAYLOAD_SCHEMA)))
    return records.select(*map(header, RECORD_ID), "topic", payload, decoded)


def parse_payload(value: Column, schema: str) -> Column:
    """Parse an output record's JSON value into a struct with the given schema."""
    return F.from_json(value.cast("string"), schema)


def _build_headers(values: Mapping[str, Column]) -> Column:
    entries = [
        F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in values.items()
    ]
    return F.array(*entries).alias("headers")


def _to_json_bytes(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), JSON_OPTIONS).cast("binary")
