"""The command line: the streaming services, the jobs around them, and the ready-made queries."""

from __future__ import annotations

import inspect
import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatsieve.functions.times import TIME_FORMATS
from heatsieve.operators.parsing import decode_records
from heatsieve.operators.windows import (
    TRIGGER_INTERVAL,
    WATERMARK_DELAY,
    WINDOW_SIZE,
    Windowing,
)
from heatsieve.plans.catalog import QUERIES, requires_work_dir
from heatsieve.rules import STRICT_RULES, Rules
from heatsieve.schemas import RAW_TOPIC
from heatsieve.session import build_session
from heatsieve.sources.text_files import read_lines, stream_messages
from heatsieve.sources.topics import FolderTopic, KafkaTopic, StartPosition, Topic
from heatsieve.storage import upkeep
from heatsieve.storage.tables import AppendTable, SnapshotTable, Table
from heatsieve.streaming import sinks
from heatsieve.streaming.app import (
    INVALID_EVENTS,
    OUTPUT_TOPICS,
    VALID_EVENTS,
    Destination,
    SensorStore,
    add_sensor_app,
    create_database_destination,
    create_topic_destination,
    read_open_windows,
)
from heatsieve.streaming.database import Database
from heatsieve.streaming.feeder import TOPIC_PARTITIONS, feed_broker, feed_folder
from heatsieve.streaming.progress import ProgressLog
from heatsieve.streaming.routing import add_routing
from heatsieve.streaming.runner import StreamJob

_MODES = ("update", "append", "complete")
_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out the command that the arguments, or else those of the process, name."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("heatsieve").setLevel(logging.INFO)
    options = build_parser().parse_args(arguments)
    options.command(options)


def run(options: Namespace) -> None:
    """Turn sensor messages into readings, rejects, device windows and country windows."""
    if not (
        options.output or options.console or options.publish_to or options.jdbc_url
    ):
        raise SystemExit(
            "name at least one of --output, --console, --publish-to and --jdbc-url"
        )
    spark = build_session(kafka=bool(options.brokers or options.publish_to))
    job = StreamJob(spark, options.checkpoint, count_state=bool(options.progress_log))
    if options.files:
        limits = options.max_files_per_batch, options.max_file_age
        messages = stream_messages(spark, options.files, *limits)
    else:
        records = _build_topic(options).subscribe(
            spark, options.checkpoint, options.start
        )
        messages = decode_records(records)
    add_sensor_app(
        job,
        messages,
        list(_build_destinations(spark, options)),
        rules=_build_rules(options),
        windowing=Windowing(options.window, options.slide, options.watermark),
        mode=options.mode,
    )
    _run_streaming_job(job, options)


def route(options: Namespace) -> None:
    """Pass each record of the input topic on to the processed or the invalid topic."""
    if not (options.brokers or options.output):
        raise SystemExit(
            "without --brokers, name a folder for the two topics with --output"
        )
    job = StreamJob(build_session(kafka=bool(options.brokers)), options.checkpoint)
    if options.output:
        broker = sinks.topic_folders_sink(options.output)
    else:
        broker = sinks.kafka_sink(options.brokers, dict(options.kafka_option))
    names = itemgetter(VALID_EVENTS, INVALID_EVENTS)(_resolve_output_topics(options))
    add_routing(
        job, _build_topic(options), broker, options.start, _build_rules(options), *names
    )
    _run_streaming_job(job, options)


def feed(options: Namespace) -> None:
    """Publish every non-blank line of JSON-lines files to the input topic, broken or not."""
    spark = build_session(kafka=bool(options.brokers))
    lines = read_lines(spark, options.files)
    if options.brokers:
        broker = sinks.kafka_sink(options.brokers, dict(options.kafka_option))
        report = feed_broker(lines, broker.write, options.topic, options.partitions)
    else:
        folder = AppendTable(spark, options.topic_folder)
        report = feed_folder(lines, folder, options.topic, options.partitions)
    print(f"sent {report.sent} messages, {report.failed} failed")


def backfill(options: Namespace) -> None:
    """Add to stored readings those of JSON-lines files that they lack."""
    spark = build_session()
    readings = upkeep.open_reading_table(spark, options.readings)
    rejected = SnapshotTable(spark, options.rejected)
    lines = read_lines(spark, options.files)
    inserted = upkeep.backfill(lines, readings, rejected, _build_rules(options))
    print(
        f"inserted {inserted.count()} readings, rejected {rejected.read().count()} lines"
    )


def compact(options: Namespace) -> None:
    """Fold the small batches of the application's readings and rejects into few files, in place."""
    store = SensorStore(build_session(), options.output)
    for name, table in store.tables.items():
        if isinstance(table, AppendTable):
            before = len(table.read().inputFiles())
            table.compact()
            print(f"{name}: {before} files are now {len(table.read().inputFiles())}")


def superseded(options: Namespace) -> None:
    """Print the folders of tables that are no longer read, and that their owner may remove."""
    spark = build_session()
    for path in options.tables:
        for folder in Table(spark, path).superseded():
            print(folder)


def state(options: Namespace) -> None:
    """Print or store the open windows that a stopped application has saved, changing nothing."""
    _show_or_write(
        read_open_windows(build_session(), options.checkpoint), options.output
    )


def query(options: Namespace) -> None:
    """Run a ready-made query on a dataset, and print or store its result."""
    chosen = QUERIES[options.name]
    folders = (
        [options.data, options.work] if requires_work_dir(chosen) else [options.data]
    )
    _show_or_write(chosen(build_session(), *folders), options.output)


def queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name:31}{inspect.getdoc(function).splitlines()[0]}")


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    whole = ArgumentParser(
        prog="heatsieve", description="Clean and analyse sensor streams."
    )
    commands = whole.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable[[Namespace], None]) -> ArgumentParser:
        purpose = function.__doc__
        one = commands.add_parser(function.__name__, help=purpose, description=purpose)
        one.set_defaults(command=function)
        return one

    add = _add_streaming_options(command(run), text_files=True).add_argument
    add(
        "--output",
        metavar="DIR",
        help="store the four outputs as tables in this folder",
    )
    add("--console", action="store_true", help="print the first 50 rows of each batch")
    add(
        "--publish-to",
        metavar="HOSTS",
        help="publish each output to its topic on these brokers",
    )
    add(
        "--jdbc-url",
        metavar="URL",
        help="keep each output in its table in this database",
    )
    add(
        "--jdbc-option", type=setting, action="append", default=[], metavar="NAME=VALUE"
    )
    add(
        "--output-table",
        type=output_name,
        action="append",
        default=[],
        metavar="OUTPUT=TABLE",
    )
    add(
        "--mode",
        choices=_MODES,
        default="update",
        help="emit changed, closed or all windows",
    )
    add(
        "--window",
        type=duration,
        default=WINDOW_SIZE,
        help="length of a window (default 5m)",
    )
    add(
        "--slide",
        type=duration,
        help="distance between sliding windows (default: they tumble)",
    )
    add(
        "--watermark",
        type=duration,
        default=WATERMARK_DELAY,
        help="allowed delay (default 10m)",
    )

    add = _add_streaming_options(command(route)).add_argument
    add(
        "--output",
        metavar="DIR",
        help="write the two topics to this folder instead of a broker",
    )

    add = _add_topic_options(command(feed)).add_argument
    add(
        "--files", metavar="PATH", required=True, help="a text file or a folder of them"
    )
    add(
        "--partitions",
        type=int,
        default=TOPIC_PARTITIONS,
        help="of the topic (default 3)",
    )

    add = _add_rule_options(command(backfill)).add_argument
    add(
        "--files", metavar="PATH", required=True, help="a text file or a folder of them"
    )
    add("--readings", metavar="DIR", required=True, help="a table such as valid_events")
    add(
        "--rejected",
        metavar="DIR",
        required=True,
        help="the table for lines without a reading",
    )

    add = command(compact).add_argument
    add(
        "--output",
        metavar="DIR",
        required=True,
        help="the folder that 'run' stores outputs in",
    )

    command(superseded).add_argument(
        "tables", nargs="+", metavar="DIR", help="a stored table"
    )

    add = command(state).add_argument
    add(
        "--checkpoint",
        metavar="DIR",
        required=True,
        help="the folder that 'run' was given",
    )
    add("--output", metavar="DIR", help="write all windows to this new Parquet folder")

    add = command(query).add_argument
    add(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="as listed by the command 'queries'",
    )
    add(
        "--data",
        metavar="DIR",
        required=True,
        help="the folder of the dataset's tables",
    )
    add(
        "--work",
        metavar="DIR",
        help="keep the query's tables and checkpoints here, and resume",
    )
    add("--output", metavar="DIR", help="write the result to this new Parquet folder")

    command(queries)
    return whole


def duration(text: str) -> timedelta:
    """A number followed by s, m, h or d."""
    if text[-1:] not in _UNITS:
        raise ValueError(text)
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def position(text: str) -> StartPosition:
    """The word latest or earliest, or pairs such as 0:120,1:98 of partition and first offset."""
    if text in ("latest", "earliest"):
        return text
    return dict(map(int, pair.split(":")) for pair in text.split(","))


def setting(text: str) -> tuple[str, str]:
    """A name and its value, with = between them."""
    name, value = text.split("=", 1)
    return name, value


def output_name(text: str) -> tuple[str, str]:
    """One of the four outputs and its topic or table, with = between them."""
    output, name = setting(text)
    if output not in OUTPUT_TOPICS:
        raise ValueError(text)
    return output, name


def _add_topic_options(
    command: ArgumentParser, text_files: bool = False
) -> ArgumentParser:
    one_of = command.add_mutually_exclusive_group(required=True).add_argument
    one_of(
        "--brokers", metavar="HOSTS", help="the input topic lies on these Kafka brokers"
    )
    one_of(
        "--topic-folder",
        metavar="DIR",
        help="the input topic is this folder of records",
    )
    if text_files:
        one_of(
            "--files",
            metavar="DIR",
            help="read a folder of JSON-lines files, not a topic",
        )
    add = command.add_argument
    add(
        "--topic",
        default=RAW_TOPIC,
        help="name of the input topic (default %(default)s)",
    )
    add(
        "--kafka-option",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return command


def _add_streaming_options(
    command: ArgumentParser, text_files: bool = False
) -> ArgumentParser:
    add = (
        _add_topic_options(command, text_files)
        .add_argument_group("progress")
        .add_argument
    )
    add(
        "--checkpoint",
        metavar="DIR",
        required=True,
        help="where progress and state are saved",
    )
    add(
        "--start",
        type=position,
        default="latest",
        help="latest (default), earliest or 0:12,1:9",
    )
    add(
        "--trigger",
        type=duration,
        default=TRIGGER_INTERVAL,
        help="batch interval (default 15s)",
    )
    add("--once", action="store_true", help="process what is there now, then stop")
    add(
        "--progress-log",
        metavar="DIR",
        help="record the figures of each batch in this table",
    )
    add(
        "--max-records-per-batch",
        type=int,
        metavar="N",
        help="when reading from brokers",
    )
    add(
        "--max-files-per-batch",
        type=int,
        metavar="N",
        help="when reading from a folder",
    )
    add(
        "--max-file-age",
        type=duration,
        help="forget and skip files so much older than the newest",
    )
    add(
        "--skip-lost-offsets",
        action="store_true",
        help="go on if records have expired unread",
    )
    command.add_argument(
        "--output-topic",
        type=output_name,
        action="append",
        default=[],
        metavar="OUTPUT=TOPIC",
        help=f"by default {', '.join(map('='.join, OUTPUT_TOPICS.items()))}",
    )
    return _add_rule_options(command)


def _add_rule_options(command: ArgumentParser) -> ArgumentParser:
    add = command.add_argument_group("validation").add_argument
    add(
        "--basic-rules",
        action="store_true",
        help="don't name broken JSON and unusable times",
    )
    add(
        "--min-temperature",
        type=float,
        default=STRICT_RULES.min_temperature,
        metavar="DEGREES",
    )
    add(
        "--max-temperature",
        type=float,
        default=STRICT_RULES.max_temperature,
        metavar="DEGREES",
    )
    add(
        "--sentinel",
        type=float,
        default=STRICT_RULES.sentinel_temperature,
        metavar="DEGREES",
    )
    add(
        "--forbidden",
        default=STRICT_RULES.forbidden_country_characters,
        metavar="CHARACTERS",
    )
    add("--countries", nargs="+", metavar="COUNTRY", help="reject all other countries")
    add(
        "--time-formats",
        nargs="+",
        choices=TIME_FORMATS,
        default=STRICT_RULES.time_formats,
    )
    add(
        "--max-clock-lead",
        type=duration,
        help="reject events timed further ahead, such as 10m",
    )
    return command


def _build_rules(options: Namespace) -> Rules:
    return Rules(
        min_temperature=options.min_temperature,
        max_temperature=options.max_temperature,
        sentinel_temperature=options.sentinel,
        forbidden_country_characters=options.forbidden,
        allowed_countries=options.countries and tuple(options.countries),
        time_formats=tuple(options.time_formats),
        strict=not options.basic_rules,
        max_clock_lead=options.max_clock_lead,
    )


def _build_topic(options: Namespace) -> Topic:
    if options.topic_folder:
        return FolderTopic(
            options.topic_folder,
            options.max_files_per_batch,
            max_file_age=options.max_file_age,
        )
    return KafkaTopic(
        options.brokers,
        options.topic,
        fail_on_data_loss=not options.skip_lost_offsets,
        max_records_per_batch=options.max_records_per_batch,
        extra_options=dict(options.kafka_option),
    )


def _resolve_output_topics(options: Namespace) -> dict[str, str]:
    return OUTPUT_TOPICS | dict(options.output_topic)


def _build_destinations(
    spark: SparkSession, options: Namespace
) -> Iterator[Destination]:
    if options.output:
        yield SensorStore(spark, options.output).writer
    if options.publish_to:
        broker = sinks.kafka_sink(options.publish_to, dict(options.kafka_option))
        yield create_topic_destination(broker, _resolve_output_topics(options))
    if options.jdbc_url:
        database = Database(options.jdbc_url, dict(options.jdbc_option))
        yield create_database_destination(database, dict(options.output_table))
    if options.console:
        yield sinks.console_view


def _show_or_write(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(sinks.CONSOLE_ROWS, truncate=False)


def _run_streaming_job(job: StreamJob, options: Namespace) -> None:
    progress = (
        ProgressLog(job.spark, options.progress_log) if options.progress_log else None
    )
    with _graceful_shutdown_event() as stop:

        def watch(running: Mapping[str, StreamingQuery]) -> bool:
            if progress:
                progress.record(running)
            return stop.is_set()

        if options.once:
            job.catch_up(watch)
        else:
            job.serve(options.trigger, watch)


@contextmanager
def _graceful_shutdown_event() -> Iterator[threading.Event]:
    """An event that Ctrl-C and a termination signal set, instead of breaking into a Spark call."""
    stop = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    handlers = {
        number: signal.signal(number, lambda *_: stop.set()) for number in signals
    }
    try:
        yield stop
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)
