from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest

from heatsieve import AppendTable, KeyedTable, Windowing, device_windows, file_sink
from heatsieve.functions.times import MINUTE
from heatsieve.operators.windows import DEVICE_WINDOW_KEY
from heatsieve.plans.stream_windows import stream_late_side_output
from heatsieve.storage.scratch import cached
from heatsieve.streaming.late_data import (
    LateCorrectedWindows,
    quarantine_future_readings,
)
from tests.support.builders import (
    GrowingTopic,
    at,
    message,
    readings,
    record,
    write_dataset,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plans import count_spark_jobs


def test_late_readings_update_open_windows_or_go_to_side_output(
    spark, topic, new_job, output
):
    closed_windows = AppendTable(spark, f"{output}/closed")

    def send_and_process(*values: str) -> tuple[list, list]:
        topic.send(*values)
        job = new_job().add(
            "windows", device_windows(topic.readings()), closed_windows.append
        )
        late_table = LateCorrectedWindows(job, topic.readings(), f"{output}/whole").late
        job.catch_up()
        windows = collect_tuples(closed_windows.read(), "window_start", "event_count")
        return windows, collect_tuples(
            late_table.read(), "event_timestamp", "watermark_at"
        )

    invalid_future_message = message(at(days=9), temperature=99)
    assert send_and_process(
        message(at(0)), message(at(21)), invalid_future_message
    ) == ([(at(0), 1)], [])

    open_window_ts = at(10, seconds=30)
    closed_window_ts = at(10, microseconds=-1)
    windows, late_rows = send_and_process(
        *map(message, [at(1), open_window_ts, closed_window_ts, at(50)])
    )
    assert windows == [(at(0), 1), (at(10), 1), (at(20), 1)]
    assert late_rows == [(at(1), at(11)), (closed_window_ts, at(11))]
    assert new_job().read_state("windows").count() == 1


def test_window_and_late_counts_reconcile_across_consecutive_batches(
    spark, tmp_path, job, output
):
    topic = GrowingTopic(spark, tmp_path / "topic", max_files_per_batch=1)
    # Spark filters late rows by the previous batch's watermark, so it keeps minute 1 but drops minute 2.
    for minutes in ([0], [20], [1, 21], [2], [9, 10, 50], [-1e8, 12]):
        topic.send(*(message(at(minute)) for minute in minutes))
    windows = LateCorrectedWindows(job, topic.readings(), output)
    job.catch_up()
    assert collect_tuples(windows.late.read(), "event_timestamp") == [
        (at(-1e8),),
        (at(2),),
        (at(9),),
    ]
    assert collect_tuples(
        windows.read(), "window_start", "event_count", "late_count"
    ) == [
        (at(-1e8), 1, 1),
        (at(0), 3, 1),
        (at(5), 1, 1),
        (at(10), 2, 0),
        (at(20), 2, 0),
        (at(50), 1, 0),
    ]


def test_side_output_excludes_readings_accepted_by_their_window(
    spark, tmp_path, job, output
):
    topic = GrowingTopic(spark, tmp_path / "topic", max_files_per_batch=1)
    for minute in (30, 1, 40, 2):
        topic.send(message(at(minute)))
    windows = LateCorrectedWindows(job, topic.readings(), output)
    job.catch_up()
    on_time = collect_tuples(windows.on_time.read(), "window_start", "event_count")
    assert on_time == [(at(0), 1), (at(30), 1), (at(40), 1)]
    assert collect_tuples(windows.late.read(), "msg_offset", "watermark_at") == [
        (3, at(20))
    ]


def test_batch_caches_only_output_rows_and_runs_one_job_per_output(
    spark, topic, job, output, monkeypatch
):
    cached_counts, queries = [], {}

    @contextmanager
    def cache_and_count(df):
        with cached(df):
            yield df
            cached_counts.append(df.count())

    LateCorrectedWindows(job, topic.readings(), output)
    topic.send(message(at(30)))
    job.catch_up(queries.update)
    assert count_spark_jobs(spark, queries["whole_windows"]) == 2 * job.next_batch_id(
        "whole_windows"
    )

    monkeypatch.setattr("heatsieve.streaming.late_data.cached", cache_and_count)
    topic.send(message(at(0)), *[message(at(30))] * 50)
    job.catch_up()
    assert cached_counts == [2]


def test_side_output_keeps_late_duplicates_and_excludes_invalid_records(
    spark, tmp_path
):
    # Synthetic records, most of them intentionally invalid.
    invalid_values = [None, "", "{", message(device_id=None), message(country=None)]
    late_record = record(1, message(), at(days=1))
    rows = [record(0, message(at(15))), late_record, late_record]
    rows += [
        record(2 + n, value, at(days=1 + n % 2))
        for n, value in enumerate(invalid_values)
    ]
    dataset_dir = write_dataset(tmp_path / "data", {"raw_events": rows})
    late_rows = collect_tuples(stream_late_side_output(spark, str(dataset_dir)))
    assert late_rows == [(0, 1, "d1", at(0), 20.0, "France", at(5), at(5))] * 2


def test_pre_epoch_reading_goes_to_side_output_only_when_dropped_by_window(
    topic, job, output
):
    epoch = datetime(1970, 1, 1)
    pre_epoch = epoch - 60 * MINUTE
    windows = LateCorrectedWindows(job, topic.readings(), output)
    for minute in (14, 15, 15):
        topic.send(message(pre_epoch), message(epoch + minute * MINUTE))
        job.catch_up()
    assert collect_tuples(windows.late.read(), "msg_offset", "watermark_at") == [
        (4, epoch + 5 * MINUTE)
    ]
    assert collect_tuples(windows.read(), "window_start", "event_count", "late_count")[
        0
    ] == (pre_epoch, 3, 1)


def test_future_readings_are_quarantined_without_closing_windows(
    spark, topic, job, output
):
    closed_windows = AppendTable(spark, f"{output}/closed")
    valid_df = quarantine_future_readings(
        job, topic.readings(), file_sink(f"{output}/future")
    )
    job.add("windows", device_windows(valid_df), closed_windows.append)
    times = [at(0), at(20), at(30), at(30, microseconds=1), at(days=4000)]
    topic.send(*map(message, times), arrived_at=at(20))
    job.catch_up()
    assert collect_tuples(closed_windows.read(), "window_start") == [(at(0),)]
    quarantined = collect_tuples(
        spark.read.parquet(f"{output}/future"), "event_timestamp"
    )
    assert quarantined == [(time,) for time in times[3:]]


@pytest.mark.parametrize(("size", "slide"), [(5, 5), (15, 5), (7, 3)])
def test_streaming_windows_match_batch_for_backlog_around_epoch(
    spark, topic, job, output, size, slide
):
    windowing = Windowing(size * MINUTE, slide * MINUTE)
    times = [datetime(1970, 1, 1) + timedelta(minutes=n) for n in range(-40, 20)]
    table = KeyedTable(spark, output, DEVICE_WINDOW_KEY)
    topic.send(*map(message, times))
    job.add(
        "windows", device_windows(topic.readings(), windowing), table.upsert, "update"
    )
    job.catch_up()
    expected_df = device_windows(
        readings(spark, [("d1", time, 20.0) for time in times]), windowing
    )
    assert_same_rows(table.read(), expected_df)


@pytest.mark.parametrize("settings", [{"size": timedelta(0)}, {"slide": 6 * MINUTE}])
def test_rejects_invalid_window_settings(settings):
    with pytest.raises(ValueError):
        Windowing(**settings)
