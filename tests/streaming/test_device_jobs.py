"""Tests for stateful streaming jobs across micro-batches and restarts."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

from heatsieve import AppendTable, KeyedTable
from heatsieve.streaming.heat import detect_heat_alarms
from heatsieve.streaming.sessions import DeviceSessions
from heatsieve.streaming.silence import InactivityMonitor
from heatsieve.streaming.state import (
    LatestReadingsTable,
    add_deduplication,
    aggregate_device_state,
)
from tests.support.brute_force import group_by
from tests.support.builders import GrowingTopic, at, message, readings
from tests.support.compare import collect_tuples
from tests.support.plans import unreadable


def test_state_is_restored_and_only_changed_devices_are_emitted(
    spark, topic, new_job, output
):
    emitted = AppendTable(spark, output)
    for values in (
        [message(at(9), temperature=10), message(device_id="d2")],
        [message(at(-999))],
    ):
        topic.send(*values)
        new_job().add(
            "state", aggregate_device_state(topic.readings()), emitted.append, "update"
        ).catch_up()
    assert collect_tuples(emitted.read()) == [
        ("d1", 1, at(9), 10.0),
        ("d1", 2, at(9), 15.0),
        ("d2", 1, at(), 20.0),
    ]


def test_catch_up_and_serve_can_alternate_on_same_checkpoint(spark, topic, job, output):
    table = KeyedTable(spark, output, ["device_id"])
    job.add("state", aggregate_device_state(topic.readings()), table.upsert, "update")
    for run in (job.catch_up, job.serve) * 2:
        topic.send(message())
        run(watch=lambda queries: queries["state"].lastProgress is not None)
    assert collect_tuples(table.read(), "event_count") == [(4,)]


def test_deduplicates_across_batches_and_evicts_expired_state(
    spark, topic, job, output
):
    deduplicated_table = AppendTable(spark, output)
    add_deduplication(job, topic.readings(), deduplicated_table)
    topic.send(message(temperature=0.0), message(temperature=0, battery=5))
    job.catch_up()
    topic.send(message(temperature=-0.0), message(temperature=1), message(at(60)))
    job.catch_up()
    actual = collect_tuples(deduplicated_table.read(), "event_timestamp", "temperature")
    assert actual == [(at(), 0.0), (at(), 1.0), (at(60), 20.0)]
    assert job.read_state("distinct_readings").count() == 1


def test_session_extends_across_batches_until_gap_exceeds_ten_minutes(
    topic, job, output
):
    sessions = DeviceSessions(job, topic.readings(), output)
    for times in ([at(0), at(10)], [at(20), at(30, microseconds=1), at(45)]):
        topic.send(*map(message, times))
        job.catch_up()
    columns = ("first_at", "last_at", "event_count")
    assert collect_tuples(sessions.closed(), *columns) == [(at(0), at(20), 3)]
    assert [count for *_, count in collect_tuples(sessions.all(), *columns)] == [
        3,
        1,
        1,
    ]


def test_inactivity_alert_opens_on_timeout_and_closes_when_device_resumes(
    topic, new_job, output
):
    def send_and_get_alerts(device: str, minutes: float) -> list[tuple]:
        topic.send(
            message(device_id=device), message(temperature=99), arrived_at=at(minutes)
        )
        job = new_job()
        monitor = InactivityMonitor(job, topic.readings(), output)
        job.catch_up()
        return collect_tuples(monitor.alerts())

    assert send_and_get_alerts("d1", 0) == send_and_get_alerts("d2", 60) == []
    assert send_and_get_alerts("d2", 61) == [("d1", at(0), None)]
    assert send_and_get_alerts("d1", 90) == [("d1", at(0), at(90))]


def test_record_from_lagging_partition_retracts_alert_without_reading_output(
    topic, job, output
):
    monitor = InactivityMonitor(job, topic.readings(), output)
    for minutes in (0, 100):
        topic.send(message(), arrived_at=at(minutes))
    job.catch_up()
    assert collect_tuples(monitor.alerts()) == [("d1", at(0), at(100))]
    topic.send(message(), arrived_at=at(50))
    with unreadable(Path(output).rglob("*.parquet")):
        job.catch_up()
    assert collect_tuples(monitor.alerts()) == []


def test_inactivity_alerts_are_independent_of_batch_order(spark, tmp_path, job, output):
    rng = random.Random(5)
    topic = GrowingTopic(spark, tmp_path / "topic", max_files_per_batch=1)
    batches = {
        minute: rng.sample(range(30), 12) for minute in (200, 0, 320, 61, 130, 260, 70)
    }
    for minute, devices in batches.items():
        topic.send(
            *(message(device_id=f"d{n}") for n in devices), arrived_at=at(minute)
        )
    monitor = InactivityMonitor(job, topic.readings(), output)
    job.catch_up()

    arrivals = [
        (f"d{n}", minute) for minute in sorted(batches) for n in batches[minute]
    ]
    expected = []
    for device, minutes in group_by(
        arrivals, lambda row: row[0], lambda row: row[1]
    ).items():
        expected += [
            (device, at(start), at(end))
            for start, end in pairwise(minutes)
            if end - start > 60
        ]
        expected += [(device, at(minutes[-1]), None)] * (
            max(batches) - minutes[-1] > 60
        )
    assert collect_tuples(monitor.alerts()) == sorted(expected)


def test_inactivity_monitor_uses_far_fewer_state_keys_than_devices(topic, job, output):
    devices = [f"d{n}" for n in range(5000)]
    topic.send(*(message(device_id=device) for device in devices))
    topic.send(message(device_id="other"), arrived_at=at(61))
    monitor = InactivityMonitor(job, topic.readings(), output)
    job.catch_up()
    assert collect_tuples(monitor.alerts()) == sorted(
        (device, at(), None) for device in devices
    )
    assert job.read_state("silences").count() < len(devices) / 4


def test_devices_in_same_shard_are_tracked_independently(topic, new_job, output):
    def send_and_get_alerts(
        device: str, minutes: float, shards: int = 7
    ) -> list[tuple]:
        topic.send(message(device_id=device), arrived_at=at(minutes))
        job = new_job()
        monitor = InactivityMonitor(job, topic.readings(), output, shards=shards)
        job.catch_up()
        return collect_tuples(monitor.alerts())

    assert send_and_get_alerts("d1", 0, shards=1) == send_and_get_alerts("d2", 30) == []
    assert send_and_get_alerts("d3", 61) == [("d1", at(0), None)]
    assert send_and_get_alerts("d1", 100) == [
        ("d1", at(0), at(100)),
        ("d2", at(30), None),
    ]
    assert send_and_get_alerts("d1", 50) == [("d2", at(30), None)]
    assert new_job().read_state("silences").count() == 1


def test_only_strictly_newer_reading_replaces_stored_reading(
    spark, topic, new_job, output
):
    latest = LatestReadingsTable(KeyedTable(spark, output, ["device_id"]))
    latest.seed(
        readings(spark, [(name, at(), 20.0) for name in ("same", "late", "warmer")]),
        "old",
    )
    job = latest.follow(new_job(), topic.readings(), "new")
    topic.send(
        message(device_id="same"),
        message(at(-1), device_id="late", temperature=50),
        message(device_id="warmer", temperature=21),
        message(at(-1), device_id="unknown"),
    )
    job.catch_up()
    origins = dict(collect_tuples(latest.table.read(), "device_id", "origin"))
    assert origins == {"same": "old", "late": "old", "warmer": "new", "unknown": "new"}

    topic.send(
        message(device_id="warmer", temperature=21), message(at(1), device_id="late")
    )
    with unreadable(Path(output).rglob("*.parquet")):
        latest.follow(new_job(), topic.readings(), "new").catch_up()
    assert collect_tuples(
        spark.read.parquet(f"{output}/batch=2-to-2"), "device_id"
    ) == [("late",)]


def test_hourly_window_accepts_readings_until_ten_minutes_after_its_end(
    spark, topic, job, output
):
    alarms = AppendTable(spark, output)
    job.add("alarms", detect_heat_alarms(topic.readings()), alarms.append)
    topic.send(message(at(5), temperature=45), message(at(69)))
    job.catch_up()
    assert collect_tuples(alarms.read()) == []
    topic.send(message(at(6), temperature=35), message(at(71)))
    job.catch_up()
    assert collect_tuples(alarms.read()) == [("France", at(60), "raised", 2, 40.0)]


def test_alarm_survives_restarts_and_clears_only_at_lower_threshold(
    spark, topic, job, output
):
    alarms = AppendTable(spark, output)
    job.add("alarms", detect_heat_alarms(topic.readings()), alarms.append)
    for batch in ({0: 29, 1: 20}, {1: 40, 2: 26, 3: 35, 4: 25, 5: 29}, {1: -50}):
        topic.send(
            *(
                message(at(hours=hour), temperature=value)
                for hour, value in batch.items()
            )
        )
        job.catch_up()
    assert collect_tuples(alarms.read()) == [("France", at(hours=2), "raised", 2, 30.0)]

    topic.send(message(at(hours=9), country="Peru"))
    job.catch_up()
    assert collect_tuples(alarms.read())[1:] == [
        ("France", at(hours=5), "cleared", 1, 25.0)
    ]
    assert collect_tuples(job.read_state("alarms"), "key.country") == [("Peru",)]
