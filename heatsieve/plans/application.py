"""End-to-end runs of the sensor application, routing service and feeder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.operators.parsing import decode_records, parse_messages, parse_records
from heatsieve.operators.payloads import (
    PAYLOAD_SCHEMA,
    ROUTED_SCHEMA,
    decode_routed,
    parse_payload,
    header,
)
from heatsieve.operators.validation import keep_rejects, classify_events, validate
from heatsieve.operators.windows import COUNTRY_WINDOW_KEY, country_windows
from heatsieve.plans.replay import Replay
from heatsieve.rules import BASIC_RULES, STRICT_RULES
from heatsieve.schemas import READING_COLUMNS, REJECT_COLUMNS
from heatsieve.sources.dataset import Dataset
from heatsieve.sources.text_files import stream_messages, write_lines
from heatsieve.storage.scratch import resolve_work_folder
from heatsieve.storage.tables import AppendTable, KeyedTable
from heatsieve.streaming.app import (
    COUNTRY_WINDOWS,
    EVENTS_QUERY,
    OPEN_WINDOW_SCHEMA,
    OUTPUT_SCHEMAS,
    WINDOWS_QUERY,
    SensorStore,
    add_sensor_app,
    add_events_query,
    add_windows_query,
    route_by_output_type,
    create_topic_destination,
    read_open_windows,
)
from heatsieve.streaming.feeder import feed_folder
from heatsieve.streaming.progress import ProgressLog
from heatsieve.streaming.routing import add_routing
from heatsieve.streaming.sinks import topic_folders_sink
from heatsieve.streaming.state import aggregate_partition_progress

log = logging.getLogger(__name__)


def stream_sensor_app(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the application on a single backlog with the basic rules and return all four outputs.

    `output_name` distinguishes readings, rejects, device windows and country windows. Only the
    latest version of each window is returned.
    """
    replay = Replay(spark, data_dir, work_dir)
    store = SensorStore(spark, replay.folder / "outputs")
    add_sensor_app(replay.job, replay.messages(), [store.writer], rules=BASIC_RULES)
    replay.run()
    return store.contents()


def stream_sensor_app_durable(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the application with the strict rules and daily restarts, and return counts per output.

    `row_count` counts stored rows and `event_count` their source records. Readings and rejects
    sum to the input count; the windows exclude only readings dropped as late.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    store = SensorStore(spark, replay.folder / "outputs")
    add_sensor_app(replay.job, replay.messages(), [store.writer], rules=STRICT_RULES)
    replay.run()
    return store.account()


def stream_app_to_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the application continuously on daily input, writing two topics and two window tables.

    It starts at the latest offset of an empty topic and never restarts. Readings and rejects are
    decoded from its output, with their topic as `output_name`. Directories simulate the topics.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    topics_dir = replay.folder.subfolder("topics")
    store = SensorStore(spark, replay.folder / "outputs")
    destination = route_by_output_type(
        create_topic_destination(topic_folders_sink(topics_dir)), store.writer
    )
    records = replay.topic.subscribe(spark, replay.job.checkpoint.path, start="latest")
    add_sensor_app(replay.job, decode_records(records), [destination])
    replay.serve()
    payload_fields = F.inline(F.array(parse_payload(F.col("value"), PAYLOAD_SCHEMA)))
    published = spark.read.schema(ROUTED_SCHEMA).parquet(topics_dir)
    decoded = published.select(F.col("topic").alias("output_name"), payload_fields)
    return decoded.unionByName(store.contents(), allowMissingColumns=True)


def stream_windows_to_database(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert device and country windows daily and return one row per window.

    `group_key` is the device or country. File-backed keyed tables simulate the database that
    `create_database_destination` would send the same window updates to.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    store = SensorStore(spark, replay.folder / "outputs")
    add_windows_query(replay.job, replay.readings(), [store.writer])
    replay.run()
    return store.contents().select(
        F.col("output_name").alias("table_name"),
        "window_start",
        "window_end",
        F.coalesce("device_id", "country").alias("group_key"),
        "event_count",
        "avg_temperature",
    )


def inspect_saved_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Snapshot the checkpointed device windows and their running aggregates after each daily run.

    A window appears in every snapshot until the watermark closes it, so the row count per snapshot
    shows whether state stays bounded.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    store = SensorStore(spark, replay.folder / "outputs")
    add_windows_query(replay.job, replay.readings(), [store.writer], mode="append")
    snapshots = AppendTable(
        spark, replay.folder / "stops", f"delivery_date date, {OPEN_WINDOW_SCHEMA}"
    )
    if replay.deliveries.is_resumed:
        replay.job.catch_up()
    while delivery_date := replay.deliveries.deliver_next():
        replay.job.catch_up()
        open_windows = read_open_windows(spark, replay.job.checkpoint.path)
        snapshots.insert(open_windows.withColumn("delivery_date", F.lit(delivery_date)))
    return snapshots.read().filter(F.col("device_id").isNotNull()).drop("country")


def stream_progress_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report input rows, duration, watermark, state size and dropped late rows per micro-batch.

    State that keeps growing across batches indicates that the watermark is not advancing.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True, count_state=True)
    store = SensorStore(spark, replay.folder / "outputs")
    add_sensor_app(replay.job, replay.messages(), [store.writer])
    progress = ProgressLog(spark, replay.folder / "progress")
    replay.run(progress.record)
    return progress.read()


def stream_valid_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append readings to a Parquet directory exactly once across daily restarts."""
    replay = Replay(spark, data_dir, work_dir, daily=True)
    return replay.appended("readings", replay.readings().select(*READING_COLUMNS))


def stream_invalid_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append rejects to a JSON dead-letter directory exactly once across daily restarts."""
    replay = Replay(spark, data_dir, work_dir, daily=True)
    rejects = keep_rejects(replay.events()).select(*REJECT_COLUMNS)
    return replay.appended("dead_letters", rejects, "json")


def stream_route_to_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route records to the processed and invalid topics and return one row per input record.

    Each row contains the published `payload` and its decoded fields. Directories simulate the two
    topics.
    """
    replay = Replay(spark, data_dir, work_dir)
    topics_dir = replay.folder.subfolder("topics")
    add_routing(
        replay.job, replay.topic, topic_folders_sink(topics_dir), start="earliest"
    )
    replay.run()
    return decode_routed(spark.read.schema(ROUTED_SCHEMA).parquet(topics_dir))


def stream_windows_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish country window updates daily as keyed JSON and return the latest value per key."""
    replay = Replay(spark, data_dir, work_dir, daily=True)
    topics_dir = replay.folder.subfolder("topics")
    sink = create_topic_destination(topic_folders_sink(topics_dir))(COUNTRY_WINDOWS)
    replay.job.add(
        "country_windows", country_windows(replay.readings()), sink, "update"
    )
    replay.run()
    window = parse_payload(F.col("value"), OUTPUT_SCHEMAS[COUNTRY_WINDOWS]).alias(
        "window"
    )
    published = spark.read.schema(ROUTED_SCHEMA).parquet(topics_dir)
    versions = published.select("key", window, header("batch_id"))
    latest = F.max_by("window", "batch_id").alias("window")
    return versions.groupBy("key").agg(latest).select("window.*")


def stream_start_from_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report per-partition progress for a consumer that starts after day one and restarts daily.

    It skips the initial backlog but processes all records that arrive while it is stopped.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    replay.deliveries.deliver_next()
    records = replay.topic.subscribe(spark, replay.job.checkpoint.path, start="latest")
    progress = aggregate_partition_progress(validate(parse_records(records)))
    return replay.upserted("partition_progress", progress, ["msg_partition"])


def replay_files_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the event files to the topic with the feeder and read the messages back.

    Lines are stripped and blank ones skipped; `send_order` numbers the rest within each file.
    This is not idempotent: rerunning it publishes the messages again.
    """
    topic = AppendTable(spark, resolve_work_folder(spark, work_dir) / "topic")
    report = feed_folder(Dataset(spark, data_dir).table("event_file_lines"), topic)
    log.info("sent %d messages, %d failed", report.sent, report.failed)
    message = F.col("msg_value").cast("string").alias("message")
    return topic.read().select("file_id", "line_no", "send_order", "topic", message)


def stream_files_to_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream text files directly into country windows, quarantining rejected lines."""
    replay = Replay(spark, data_dir, work_dir)
    if not replay.folder.has("files"):
        staging_dir = replay.folder.draft()
        write_lines(replay.data.table("event_file_lines"), staging_dir.path)
        staging_dir.publish("files")
    classified = classify_events(
        parse_messages(stream_messages(spark, replay.folder / "files"))
    )
    rejects_table = AppendTable(spark, replay.folder / "rejected_lines")
    windows = country_windows(
        add_events_query(replay.job, classified, [], [rejects_table.append])
    )
    table = KeyedTable(
        spark, replay.folder / "windows", COUNTRY_WINDOW_KEY, windows.schema
    )
    replay.job.add(WINDOWS_QUERY, windows, table.upsert, "update", after=EVENTS_QUERY)
    replay.run()
    return table.read()
