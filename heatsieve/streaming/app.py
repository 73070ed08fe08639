"""The sensor application: turns messages into readings, rejects, and device and country windows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.operators.parsing import parse_messages
from heatsieve.operators.payloads import to_topic_records
from heatsieve.operators.validation import validate, with_event_timestamp
from heatsieve.operators.windows import (
    COUNTRY_WINDOW_KEY,
    DEFAULT_WINDOWING,
    DEVICE_WINDOW_KEY,
    Windowing,
    aggregate_device_and_country_windows,
    extract_windows_from_state,
)
from heatsieve.rules import STRICT_RULES, VALID, Rules
from heatsieve.schemas import (
    INVALID_TOPIC,
    PROCESSED_TOPIC,
    READING_COLUMNS,
    READING_SCHEMA,
    REJECT_COLUMNS,
)
from heatsieve.storage.tables import AppendTable, KeyedTable
from heatsieve.storage.upkeep import open_reading_table
from heatsieve.streaming.database import Database
from heatsieve.streaming.relay import Relay
from heatsieve.streaming.runner import StreamJob
from heatsieve.streaming.sinks import BatchWriter, Branch, NativeSink, fan_out

EVENTS_QUERY = "sensor_events"
WINDOWS_QUERY = "sensor_windows"

VALID_EVENTS = "valid_events"
INVALID_EVENTS = "invalid_events"
DEVICE_WINDOWS = "device_temp_agg"
COUNTRY_WINDOWS = "country_agg"

_WINDOW_BOUNDS_SCHEMA = "window_start timestamp, window_end timestamp"
OUTPUT_SCHEMAS = {
    VALID_EVENTS: READING_SCHEMA,
    INVALID_EVENTS: "raw_message string, validation_reason string",
    DEVICE_WINDOWS: f"{_WINDOW_BOUNDS_SCHEMA}, device_id string, avg_temperature double, event_count bigint",
    COUNTRY_WINDOWS: f"{_WINDOW_BOUNDS_SCHEMA}, country string, event_count bigint, avg_temperature double",
}
OUTPUT_KEYS = {DEVICE_WINDOWS: DEVICE_WINDOW_KEY, COUNTRY_WINDOWS: COUNTRY_WINDOW_KEY}
OUTPUT_TOPICS = {
    VALID_EVENTS: PROCESSED_TOPIC,
    INVALID_EVENTS: INVALID_TOPIC,
    DEVICE_WINDOWS: DEVICE_WINDOWS,
    COUNTRY_WINDOWS: COUNTRY_WINDOWS,
}
OPEN_WINDOW_SCHEMA = (
    f"{_WINDOW_BOUNDS_SCHEMA}, device_id string, country string, avg_temperature double, event_count bigint, "
    "watermark_at timestamp"
)

# Maps an output name to its batch writer. See `SensorStore.writer`, `console_view` and
# `create_topic_destination`.
Destination = Callable[[str], BatchWriter]


class SensorStore:
    """The application's four output tables, stored under a common base folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.tables: dict[str, AppendTable | KeyedTable] = {}
        for name, schema in OUTPUT_SCHEMAS.items():
            if name in OUTPUT_KEYS:
                self.tables[name] = KeyedTable(
                    spark, f"{path}/{name}", OUTPUT_KEYS[name], schema
                )
            elif name == VALID_EVENTS:
                self.tables[name] = open_reading_table(spark, f"{path}/{name}")
            else:
                self.tables[name] = AppendTable(spark, f"{path}/{name}", schema)

    def writer(self, output: str) -> BatchWriter:
        """Return the batch writer for the named output."""
        table = self.tables[output]
        return table.upsert if isinstance(table, KeyedTable) else table.append

    def contents(self) -> DataFrame:
        """Return the union of all outputs, tagged with `output_name`. Missing columns are null."""
        tagged_dfs = [
            table.read().select(F.lit(name).alias("output_name"), "*")
            for name, table in self.tables.items()
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )

    def account(self) -> DataFrame:
        """Return row count, event count and mean temperature per output and validation reason."""
        event_count = F.coalesce("event_count", F.lit(1))
        temperature_sum = F.sum(
            event_count * F.coalesce("temperature", "avg_temperature")
        )
        return (
            self.contents()
            .fillna({"validation_reason": VALID})
            .groupBy("output_name", "validation_reason")
            .agg(
                F.count("*").alias("row_count"),
                F.sum(event_count).alias("event_count"),
                (temperature_sum / F.sum(event_count)).alias("avg_temperature"),
            )
        )


def create_topic_destination(
    broker: NativeSink, topics: Mapping[str, str] = OUTPUT_TOPICS
) -> Destination:
    """Create a destination that publishes each output to its topic as JSON.

    Window records are keyed to support log compaction.
    """

    def create_writer(output: str) -> BatchWriter:
        topic = topics[output]
        keys = OUTPUT_KEYS.get(output, ())
        return lambda df, batch_id: broker.write(
            to_topic_records(df, topic, batch_id, keys)
        )

    return create_writer


def create_database_destination(
    database: Database, tables: Mapping[str, str] | None = None
) -> Destination:
    """Create a destination that appends events and upserts windows to a database.

    `tables` maps output names to table names. Unmapped outputs use their own name.
    """

    def create_writer(output: str) -> BatchWriter:
        table = (tables or {}).get(output, output)
        keys = OUTPUT_KEYS.get(output)
        return database.upserter(table, keys) if keys else database.appender(table)

    return create_writer


def route_by_output_type(events: Destination, windows: Destination) -> Destination:
    """Route readings and rejects to one destination, and window aggregates to another."""
    return lambda output: (windows if output in OUTPUT_KEYS else events)(output)


def add_sensor_app(
    job: StreamJob,
    messages_df: DataFrame,
    destinations: Sequence[Destination],
    *,
    rules: Rules = STRICT_RULES,
    windowing: Windowing = DEFAULT_WINDOWING,
    mode: str = "update",
) -> StreamJob:
    """Add queries that turn a `raw_message` stream into the four outputs at each destination.

    The first query reads and parses messages, appends readings and rejects, and relays the readings
    to the second, so events and aggregates are based on the same records. The second emits device
    and country windows according to `mode`: changed windows in update mode, finalized windows in
    append mode and all windows in complete mode. Only valid readings advance the watermark, and
    late readings are dropped only from the window aggregates.
    """
    if not destinations:
        raise ValueError("the application needs at least one destination")

    def get_writers(output: str) -> list[BatchWriter]:
        return [destination(output) for destination in destinations]

    events_df = validate(parse_messages(messages_df), rules)
    if not rules.strict:
        events_df = with_event_timestamp(events_df, rules)
    readings_df = add_events_query(
        job, events_df, get_writers(VALID_EVENTS), get_writers(INVALID_EVENTS)
    )
    return add_windows_query(
        job, readings_df, destinations, windowing, mode, after=EVENTS_QUERY
    )


def add_windows_query(
    job: StreamJob,
    readings_df: DataFrame,
    destinations: Sequence[Destination],
    windowing: Windowing = DEFAULT_WINDOWING,
    mode: str = "update",
    after: str | None = None,
) -> StreamJob:
    """Add `WINDOWS_QUERY`, which writes device and country windows to each destination."""
    selectors = {
        DEVICE_WINDOWS: _select_device_windows,
        COUNTRY_WINDOWS: _select_country_windows,
    }
    branches = [
        Branch(selector, [destination(output) for destination in destinations])
        for output, selector in selectors.items()
    ]
    windows_df = aggregate_device_and_country_windows(readings_df, windowing)
    return job.add(WINDOWS_QUERY, windows_df, fan_out(branches), mode, after)


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read a stopped application's open windows and the watermark that closed all others.

    Each row has either a `device_id` or a `country`. Only the checkpoint is read, and it is not
    modified. The result is empty if no batch has completed yet.
    """
    job = StreamJob(spark, checkpoint)
    if not job.checkpoint.has(WINDOWS_QUERY):
        raise FileNotFoundError(f"{checkpoint} is not a checkpoint of the application")
    if not (batch_id := job.next_batch_id(WINDOWS_QUERY)):
        return spark.createDataFrame([], OPEN_WINDOW_SCHEMA)
    watermark = F.timestamp_millis(F.lit(job.late_watermark(WINDOWS_QUERY, batch_id)))
    return extract_windows_from_state(job.read_state(WINDOWS_QUERY)).withColumn(
        "watermark_at", watermark
    )


def add_events_query(
    job: StreamJob,
    judged: DataFrame,
    reading_writers: Sequence[BatchWriter],
    reject_writers: Sequence[BatchWriter],
) -> DataFrame:
    """Add `EVENTS_QUERY` to write validated events, and return the readings for `WINDOWS_QUERY`."""
    relay = Relay(job, EVENTS_QUERY, WINDOWS_QUERY, READING_SCHEMA)
    # Each batch is cached while it is written, so keep the raw message only for rejects.
    raw_message = F.when(~F.col("is_valid"), F.col("raw_message")).alias("raw_message")
    projected_df = judged.select(
        "is_valid", *READING_COLUMNS, raw_message, "validation_reason"
    )
    branches = [
        Branch(_readings, [*reading_writers, relay.write]),
        Branch(_select_rejects, reject_writers),
    ]
    job.add(EVENTS_QUERY, projected_df, fan_out(branches))
    return relay.stream()


def _readings(judged: DataFrame) -> DataFrame:
    is_valid_reading = F.col("is_valid") & F.col("event_timestamp").isNotNull()
    return judged.filter(is_valid_reading).select(*READING_COLUMNS)


def _select_rejects(judged: DataFrame) -> DataFrame:
    return judged.filter(~F.col("is_valid")).select(*REJECT_COLUMNS)


def _select_device_windows(windows: DataFrame) -> DataFrame:
    columns = [
        "window_start",
        "window_end",
        "device_id",
        "avg_temperature",
        "event_count",
    ]
    return windows.filter(F.col("device_id").isNotNull()).select(*columns)


def _select_country_windows(windows: DataFrame) -> DataFrame:
    return windows.filter(F.col("country").isNotNull()).drop("device_id")
