from __future__ import annotations

import json
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from heatsieve import SensorStore, StreamJob, add_sensor_app, console_sink, file_sink
from heatsieve.plans.replay import Replay
from heatsieve.streaming.app import (
    COUNTRY_WINDOWS,
    INVALID_EVENTS,
    OUTPUT_SCHEMAS,
    create_topic_destination,
)
from heatsieve.streaming.progress import ProgressLog
from heatsieve.streaming.sinks import console_view, topic_folders_sink, with_batch_ids
from tests.support.builders import at, message, record, write_dataset
from tests.support.compare import collect_tuples
from tests.support.plans import count_spark_jobs

SECOND = timedelta(seconds=1)


class SimulatedOutageError(RuntimeError):
    pass


def fail(*_arguments):
    raise SimulatedOutageError("the destination is down")


@pytest.mark.parametrize("failing_output", [INVALID_EVENTS, COUNTRY_WINDOWS])
def test_recovers_from_crash_between_outputs_without_loss_or_duplicates(
    spark, topic, new_job, output, failing_output
):
    def make_failing_writer(name: str):
        return (
            fail if name == failing_output else SensorStore(spark, output).writer(name)
        )

    topic.send(message(temperature=10), message(temperature=20), "broken")
    with pytest.raises(StreamingQueryException, match="destination is down"):
        add_sensor_app(new_job(), topic.messages(), [make_failing_writer]).catch_up()

    topic.send(message(at(1), temperature=60))
    store = SensorStore(spark, output)
    add_sensor_app(new_job(), topic.messages(), [store.writer]).catch_up()
    assert collect_tuples(store.account()) == [
        ("country_agg", "valid", 1, 3, 30.0),
        ("device_temp_agg", "valid", 1, 3, 30.0),
        ("invalid_events", "malformed_json", 1, 1, None),
        ("valid_events", "valid", 3, 3, 30.0),
    ]


@pytest.mark.parametrize(
    "run", [StreamJob.catch_up, partial(StreamJob.serve, trigger=SECOND)]
)
def test_batch_evicted_from_cache_is_recomputed_without_double_counting(
    spark, topic, job, output, run
):
    store = SensorStore(spark, output)

    def make_cache_clearing_writer(_name: str):
        return lambda _df, _batch_id: spark.catalog.clearCache()

    def both_queries_received_input(queries) -> bool:
        return len(queries) == 2 and all(
            any(progress.numInputRows for progress in query.recentProgress)
            for query in queries.values()
        )

    add_sensor_app(job, topic.messages(), [store.writer, make_cache_clearing_writer])
    for temperature in (10, 20, 60):
        topic.send(
            *(message(device_id=f"d{n}", temperature=temperature) for n in range(20))
        )
        run(job, watch=both_queries_received_input)
    assert collect_tuples(store.account()) == [
        ("country_agg", "valid", 1, 60, 30.0),
        ("device_temp_agg", "valid", 20, 60, 30.0),
        ("valid_events", "valid", 60, 60, 30.0),
    ]


def test_messages_are_read_once_and_relay_files_are_deleted(spark, topic, job, output):
    topic.send(message(), message(), "broken")
    progress = ProgressLog(spark, f"{output}/progress")
    add_sensor_app(job, topic.messages(), [SensorStore(spark, output).writer])
    job.catch_up(progress.record)
    input_counts = collect_tuples(
        progress.read().groupBy("query_name").sum("input_rows")
    )
    assert input_counts == [("sensor_events", 3), ("sensor_windows", 2)]
    assert not list(Path(job.checkpoint.path).rglob("*.parquet"))


def test_multi_file_batch_triggers_only_three_write_jobs(spark, topic, job, output):
    store, queries = SensorStore(spark, output), {}
    for _ in range(3):
        topic.send(message())
    add_sensor_app(job, topic.messages(), [store.writer]).catch_up(queries.update)
    assert count_spark_jobs(spark, queries["sensor_events"]) == 3
    assert collect_tuples(store.tables[COUNTRY_WINDOWS].read(), "event_count") == [(3,)]


def test_batch_is_relayed_only_if_it_contains_valid_readings(spark, topic, job, output):
    store = SensorStore(spark, output)
    add_sensor_app(job, topic.messages(), [store.writer])
    for last_message, expected_counts in [("{", []), (message(), [(1,)])]:
        # Send deliberately invalid synthetic messages, then last_message, one per file.
        for value in (None, "", message(device_id=None), last_message):
            topic.send(value)
        job.catch_up()
        assert (
            collect_tuples(store.tables[COUNTRY_WINDOWS].read(), "event_count")
            == expected_counts
        )
        assert bool(job.next_batch_id("sensor_windows")) == bool(expected_counts)
        assert not list(Path(job.checkpoint.path).rglob("*.parquet"))
    assert store.tables[INVALID_EVENTS].read().count() == 7


def test_replay_disables_state_row_count_tracking(spark, tmp_path, output):
    data_dir = write_dataset(tmp_path / "data", {"raw_events": [record(0, message())]})
    replay = Replay(spark, data_dir, None, daily=True)
    store = SensorStore(spark, output)
    queries = {}
    replay.job.watchers.append(queries.update)
    add_sensor_app(replay.job, replay.messages(), [store.writer])
    replay.serve()
    assert queries["sensor_windows"].lastProgress.stateOperators[0].numRowsTotal == 0
    assert replay.job.read_state("sensor_windows").count() == 2


def test_enabling_state_row_count_on_restart_includes_existing_rows(
    spark, topic, job, output
):
    queries = {}
    for device, count_state in (("d1", False), ("d2", True)):
        topic.send(message(device_id=device))
        job = StreamJob(spark, job.checkpoint.path, count_state=count_state)
        add_sensor_app(job, topic.messages(), [SensorStore(spark, output).writer])
        job.catch_up(queries.update)
    assert queries["sensor_windows"].lastProgress.stateOperators[0].numRowsTotal == 3


def test_reusing_output_with_new_checkpoint_raises(spark, topic, job, tmp_path):
    destinations = [SensorStore(spark, str(tmp_path / "output")).writer]
    topic.send(message())
    add_sensor_app(job, topic.messages(), destinations).catch_up()
    other_job = StreamJob(spark, str(tmp_path / "other-checkpoint"))
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        add_sensor_app(other_job, topic.messages(), destinations).catch_up()


@pytest.mark.parametrize(
    ("mode", "counts"), [("update", [1, 1]), ("append", [1]), ("complete", [2, 1])]
)
def test_open_windows_and_late_readings_per_output_mode(
    spark, topic, job, output, mode, counts
):
    store = SensorStore(spark, output)
    add_sensor_app(job, topic.messages(), [store.writer], mode=mode)
    for event_times in ([at(0), at(30)], [at(1)]):
        topic.send(*map(message, event_times))
        job.catch_up()
    windows = collect_tuples(
        store.tables[COUNTRY_WINDOWS].read(), "window_start", "event_count"
    )
    assert [count for _, count in windows] == counts


def test_console_view_shows_up_to_fifty_untruncated_rows_per_output(topic, job, capsys):
    long_text = "x" * 300
    topic.send(long_text, *(message(device_id=f"d{n}") for n in range(60)))
    add_sensor_app(job, topic.messages(), [console_view]).catch_up()
    stdout = capsys.readouterr().out
    assert all(f"{name}, batch 0" in stdout for name in OUTPUT_SCHEMAS)
    assert stdout.count("only showing top 50 rows") == 2
    assert long_text in stdout


def test_outputs_fan_out_to_topic_and_batch_only_sinks(spark, topic, job, output):
    def make_table_writer(name: str):
        return with_batch_ids(file_sink(f"{output}/{name}"))

    def make_topic_writer(name: str):
        return create_topic_destination(topic_folders_sink(f"{output}/topics/{name}"))(
            name
        )

    topic.send(message(at(microseconds=7)), "broken")
    add_sensor_app(
        job, topic.messages(), [make_topic_writer, make_table_writer]
    ).catch_up()
    [(key, value)] = collect_tuples(
        spark.read.parquet(f"{output}/topics/valid_events"), "key", "value"
    )
    assert (key, json.loads(value)["event_timestamp"]) == (
        None,
        "2024-01-01T10:00:00.000007Z",
    )
    [(key,)] = collect_tuples(spark.read.parquet(f"{output}/topics/country_agg"), "key")
    assert json.loads(key) == {
        "window_start": "2024-01-01T10:00:00.000000Z",
        "country": "France",
    }
    rejects = collect_tuples(spark.read.parquet(f"{output}/invalid_events"))
    assert rejects == [("broken", "malformed_json", 0)]


def test_query_failure_stops_all_queries(spark, topic, job):
    topic.send(message())
    job.add("healthy", topic.messages(), console_sink()).add(
        "failing", topic.messages(), fail
    )
    with pytest.raises(StreamingQueryException, match="destination is down"):
        job.serve(SECOND)
    assert spark.streams.active == []


def test_interrupt_stops_all_queries_and_preserves_session_config(spark, topic, job):
    def interrupt(_queries):
        raise KeyboardInterrupt

    conf_before = spark.conf.getAll
    job.add("one", topic.messages(), console_sink()).add(
        "other", topic.messages(), console_sink()
    )
    with pytest.raises(KeyboardInterrupt):
        job.serve(watch=interrupt)
    assert spark.streams.active == []
    assert spark.conf.getAll == conf_before
