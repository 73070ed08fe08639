"""PySpark validation and event-time analytics for dirty temperature-sensor streams."""

from heatsieve.operators.parsing import decode_records, parse_messages, parse_records
from heatsieve.operators.validation import keep_readings, keep_rejects, validate
from heatsieve.operators.windows import (
    Windowing,
    country_windows,
    device_windows,
    windowed,
)
from heatsieve.rules import BASIC_RULES, STRICT_RULES, Rules
from heatsieve.session import build_session
from heatsieve.sources.topics import FolderTopic, KafkaTopic
from heatsieve.storage.tables import AppendTable, KeyedTable, SnapshotTable
from heatsieve.streaming.app import SensorStore, add_sensor_app
from heatsieve.streaming.runner import StreamJob
from heatsieve.streaming.sinks import console_sink, console_view, file_sink, kafka_sink

__all__ = [
    "BASIC_RULES",
    "STRICT_RULES",
    "AppendTable",
    "FolderTopic",
    "KafkaTopic",
    "KeyedTable",
    "Rules",
    "SensorStore",
    "SnapshotTable",
    "StreamJob",
    "Windowing",
    "add_sensor_app",
    "build_session",
    "console_sink",
    "console_view",
    "country_windows",
    "decode_records",
    "device_windows",
    "file_sink",
    "kafka_sink",
    "keep_readings",
    "keep_rejects",
    "parse_messages",
    "parse_records",
    "validate",
    "windowed",
]
