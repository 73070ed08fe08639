from __future__ import annotations

import os
import re
from datetime import timedelta

import pytest

from heatsieve import AppendTable, KafkaTopic, kafka_sink
from heatsieve.schemas import RECORD_SCHEMA
from heatsieve.sources.deliveries import DailyReplayTopic
from heatsieve.sources.text_files import read_lines, stream_messages, write_lines
from heatsieve.sources.topics import from_kafka_columns
from heatsieve.streaming.database import Database
from heatsieve.streaming.sinks import NativeSink
from tests.support.builders import at, make_dataframe, record
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plans import settings


@pytest.mark.parametrize(
    ("start", "consumed"),
    [("latest", [2, 3]), ("earliest", [0, 1, 2, 3]), ({0: 1}, [1, 2, 3])],
)
def test_starting_offsets_apply_only_to_first_run(
    spark, topic, new_job, output, start, consumed
):
    table = AppendTable(spark, output)
    for values, position in ((["a", "b"], start), (["c", "d"], "latest")):
        topic.send(*values)
        job = new_job()
        job.add(
            "copy",
            topic.topic.subscribe(spark, job.checkpoint.path, position),
            table.append,
        )
        job.catch_up()
    assert [
        offset for (offset,) in collect_tuples(table.read(), "msg_offset")
    ] == consumed


def test_starting_offset_filter_is_pushed_down_to_file_scan(spark, topic, job, capsys):
    topic.send("a", "b")
    job.add(
        "copy", topic.topic.subscribe(spark, job.checkpoint.path), NativeSink("noop")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job.catch_up(lambda queries: queries["copy"].explain())
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\], ReadSchema", capsys.readouterr().out
    )[1]
    assert (
        "GreaterThanOrEqual(msg_offset,2)" in pushed_filters
        and "GreaterThan(arrived_at" in pushed_filters
    )


def test_resumed_replay_delivers_only_missing_records(spark, output):
    def replay_and_collect_offsets(days: list[int], steps: int) -> list[list[int]]:
        records = [
            record(offset, None, at(days=day)) for offset, day in enumerate(days)
        ]
        replay = DailyReplayTopic(make_dataframe(spark, records, RECORD_SCHEMA), output)
        return [
            [
                offset
                for (offset,) in collect_tuples(replay.topic.read(spark), "msg_offset")
            ]
            for _ in range(steps)
            if replay.deliver_next()
        ]

    assert replay_and_collect_offsets([9, 0], steps=1) == [[1]]
    assert replay_and_collect_offsets([9, 0, 0], steps=5) == [[1, 2], [0, 1, 2]]


def test_kafka_source_defaults_to_latest_offsets_and_fail_on_data_loss():
    assert KafkaTopic("broker.invalid:9092").options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "raw-events",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
    }


def test_kafka_settings_map_to_connector_options():
    topic = KafkaTopic(
        "b", "t", fail_on_data_loss=False, max_records_per_batch=9, min_partitions=4
    )
    assert topic.options({0: 5, 1: 7}) == {
        "kafka.bootstrap.servers": "b",
        "subscribe": "t",
        "startingOffsets": '{"t": {"0": 5, "1": 7}}',
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
        "minPartitions": "4",
    }
    with pytest.raises(ValueError):
        topic.options("yesterday")


def test_kafka_sink_defaults_to_acks_all_retries_and_ordered_delivery():
    assert kafka_sink("b").options == {
        "kafka.bootstrap.servers": "b",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.max.in.flight.requests.per.connection": "1",
    }


def test_jdbc_append_adds_batch_id_and_limits_connections(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(NativeSink, "write", lambda sink, df: writes.append((sink, df)))
    Database("jdbc:made-up", {"batchsize": "500"}).appender("events")(spark.range(1), 7)
    [(sink, df)] = writes
    options = {"url": "jdbc:made-up", "dbtable": "events", "numPartitions": "32"}
    assert (sink.format, sink.options) == ("jdbc", options | {"batchsize": "500"})
    assert collect_tuples(df, "id", "batch_id") == [(0, 7)]


def test_jdbc_upsert_loads_merges_and_drops_staging_table(spark, monkeypatch):
    def record_write(sink: NativeSink, df) -> None:
        steps.append(f"{df.count()} rows to {sink.options['dbtable']}")

    steps = []
    monkeypatch.setattr(NativeSink, "write", record_write)
    monkeypatch.setattr(Database, "execute", lambda *args: steps.append(args[-1]))
    df = make_dataframe(spark, [(1, "a", 2.0)], "w int, k string, v double")
    Database("jdbc:made-up").upserter("windows", ["w", "k"])(df, 7)
    assert [re.sub("windows_[0-9a-f]+", "new", step) for step in steps] == [
        "0 rows to windows",
        "1 rows to new",
        'MERGE INTO windows t USING new s ON (t."w" = s."w" AND t."k" = s."k") '
        'WHEN MATCHED THEN UPDATE SET "v" = s."v" '
        'WHEN NOT MATCHED THEN INSERT ("w", "k", "v") VALUES (s."w", s."k", s."v")',
        "DROP TABLE new",
    ]


def test_kafka_source_rows_are_converted_to_record_schema(spark):
    source_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    row = (b"k", b"v", "raw-events", 2, 9, at(), 1)
    actual_df = from_kafka_columns(make_dataframe(spark, [row], source_schema))
    expected_df = make_dataframe(
        spark, [record(9, "v", partition=2, key="k")], RECORD_SCHEMA
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("age", "old"), [(None, [("three",)]), (timedelta(days=7), [])]
)
def test_text_files_within_max_file_age_are_read_once(
    spark, job, output, tmp_path, age, old
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    table = AppendTable(spark, output)
    job.add(
        "lines", stream_messages(spark, str(input_dir), max_file_age=age), table.append
    )
    (input_dir / "new.json").write_bytes(" one\u3000\r\n\n\t\ntwo".encode() + b"\xff")
    job.catch_up()
    (input_dir / "old.json").write_text("three\n")
    os.utime(input_dir / "old.json", (1e9, 1e9))
    job.catch_up()
    assert collect_tuples(table.read()) == [("one",), *old, ("two\ufffd",)]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name, count in (("long", 500), ("short", 3)):
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\n" for n in range(1, count + 1))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = collect_tuples(read_lines(spark, str(tmp_path)))
    assert len(lines) == 503
    assert all(
        text == f"{os.path.basename(file)} {line_no}" for file, line_no, text in lines
    )


def test_byte_order_mark_in_first_message_survives_round_trip(
    spark, job, output, tmp_path
):
    write_lines(
        make_dataframe(spark, [("\ufeff{}",)], "line_text string"),
        str(tmp_path / "files"),
    )
    table = AppendTable(spark, output)
    job.add(
        "lines", stream_messages(spark, str(tmp_path / "files")), table.append
    ).catch_up()
    assert collect_tuples(table.read()) == [("\ufeff{}",)]
