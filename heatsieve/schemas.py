"""Schemas for broker records, sensor events and readings."""

# The JSON payload of a sensor event. All fields are nullable.
EVENT_SCHEMA = "device_id string, event_time string, temperature double, country string"

# A raw record consumed from the broker.
RECORD_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, topic string, msg_key binary, msg_value binary, "
    "arrived_at timestamp, timestamp_type int"
)

# An event that has passed validation and has a usable timestamp.
READING_SCHEMA = (
    "device_id string, event_timestamp timestamp, temperature double, country string"
)

RECORD_ID = ("msg_partition", "msg_offset")
EVENT_COLUMNS = ("device_id", "event_time", "temperature", "country")
READING_COLUMNS = ("device_id", "event_timestamp", "temperature", "country")
REJECT_COLUMNS = ("raw_message", "validation_reason")

# Default names of the input topic and the two output topics.
RAW_TOPIC = "raw-events"
INVALID_TOPIC = "invalid-events"
PROCESSED_TOPIC = "processed-events"
