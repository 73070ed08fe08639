from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from heatsieve import STRICT_RULES, keep_rejects, parse_records
from heatsieve.plans.application import stream_files_to_windows
from heatsieve.plans.maintenance import backfill_from_files
from heatsieve.schemas import EVENT_SCHEMA
from heatsieve.sources.dataset import TABLE_SCHEMAS
from heatsieve.storage import upkeep
from heatsieve.storage.tables import AppendTable, SnapshotTable
from tests.support.builders import (
    at,
    make_dataframe,
    message,
    readings,
    make_records,
    write_dataset,
)
from tests.support.compare import collect_tuples
from tests.support.plans import unreadable


def test_rebuild_splits_archive_into_valid_and_quarantined_rows(spark, tmp_path):
    valid = ("a", "2024-01-01T23:59:59.9", 1.0, "FR")
    invalid = ("a", "noon", 1.0, "FR")
    events_df = make_dataframe(
        spark, [valid, valid, invalid, (None, None, None, None)], EVENT_SCHEMA
    )
    upkeep.CleanArchive(SnapshotTable(spark, str(tmp_path))).rebuild(events_df)
    reopened = upkeep.CleanArchive(SnapshotTable(spark, str(tmp_path)))
    assert collect_tuples(reopened.readings(), "event_date") == [(at().date(),)] * 2
    assert collect_tuples(reopened.quarantine()) == [
        (None, None, None, None, "missing_device_id"),
        (*invalid, "invalid_event_time"),
    ]
    assert list(tmp_path.glob("*/verdict=kept/event_date=2024-01-01/*.parquet"))


def test_incremental_window_merge_is_idempotent(spark, tmp_path):
    increments = [
        [("a", at(0), 10.0), ("a", at(1), 20.0), ("b", at(0), 5.0)],
        [("a", at(2), 60.0)],
        [("a", at(3), 10.0), ("a", at(5), 1.0)],
    ]
    table = upkeep.open_window_table(spark, str(tmp_path))
    for increment_id in (0, 1, 1, 2, 0):
        upkeep.merge_into_windows(
            readings(spark, increments[increment_id]), table, increment_id
        )
    columns = ("device_id", "window_start", "avg_temperature", "event_count")
    assert collect_tuples(
        table.read(), *columns, "first_increment", "last_increment"
    ) == [
        ("a", at(0), 25.0, 4, 0, 2),
        ("a", at(5), 1.0, 1, 2, 2),
        ("b", at(0), 5.0, 1, 0, 0),
    ]


def test_backfill_deduplicates_readings_and_quarantines_invalid_lines(spark, tmp_path):
    reading_table = upkeep.open_reading_table(spark, str(tmp_path / "events"))
    reject_table = SnapshotTable(spark, str(tmp_path / "rejected"))
    reading_table.insert(readings(spark, [("d1", at(), 20.0)] * 2))
    lines = [
        (2, 1, message(at(1))),
        (1, 9, message(at(1))),
        (1, 1, message()),
        (1, 2, " broken"),
    ]
    lines_df = make_dataframe(spark, lines, TABLE_SCHEMAS["event_file_lines"])
    inserted_df = upkeep.backfill(lines_df, reading_table, reject_table)
    assert collect_tuples(inserted_df, "file_id", "line_no") == [(1, 9)]
    assert collect_tuples(reading_table.read(), "event_timestamp") == [
        (at(),),
        (at(),),
        (at(1),),
    ]
    assert collect_tuples(reject_table.read()) == [(1, 2, "broken", "malformed_json")]


@pytest.mark.parametrize("query", [backfill_from_files, stream_files_to_windows])
def test_every_nonblank_line_is_ingested_or_rejected(spark, tmp_path, query):
    texts = [
        message(battery=math.nan),
        message(event_time="noon"),
        message(temperature=math.nan),
    ]
    lines = [(1, line_no, text) for line_no, text in enumerate([*texts, " "], start=1)]
    data_dir = write_dataset(tmp_path / "data", {"event_file_lines": lines})
    assert query(spark, str(data_dir), str(tmp_path / "work")).count() == 1
    rejected_df = spark.read.parquet(str(tmp_path / "work" / "rejected_lines"))
    assert collect_tuples(rejected_df, "validation_reason", "raw_message") == [
        ("invalid_event_time", texts[1]),
        ("malformed_json", texts[2]),
    ]


def test_incremental_load_reads_only_affected_date_partitions(spark, tmp_path):
    window_table = upkeep.open_window_table(spark, str(tmp_path / "windows"))
    reading_table = upkeep.open_reading_table(spark, str(tmp_path / "events"))
    history_df = readings(
        spark, [(name, at(days=n), 10.0) for n in (-9000, 0, 1) for name in "ab"]
    )
    upkeep.merge_into_windows(history_df, window_table, 0)
    reading_table.insert(history_df)

    increment_df = readings(
        spark, [("a", at(days=-9000), 10.0), ("a", at(days=1), 20.0)]
    )
    with unreadable(tmp_path.glob("*/*/event_date=2024-01-01/*.parquet")):
        upkeep.merge_into_windows(increment_df, window_table, 1)
        assert reading_table.read_for(increment_df, increment_df.columns).count() == 1
        inserted_df = reading_table.insert_missing(increment_df, increment_df.columns)
    assert collect_tuples(inserted_df, "temperature") == [(20.0,)]
    assert collect_tuples(window_table.read(), "event_count") == [(1,)] * 4 + [(2,)] * 2


def test_unrecoverable_rejects_keep_raw_message_and_get_new_reason(spark, tmp_path):
    unrecoverable_message = message(temperature="99")
    events_df = parse_records(
        make_records(spark, [message(temperature="9"), unrecoverable_message])
    )
    recovered_table = AppendTable(spark, str(tmp_path / "recovered"))
    quarantine_table = SnapshotTable(spark, str(tmp_path / "quarantine"))
    upkeep.reprocess_rejects(
        keep_rejects(events_df, STRICT_RULES), recovered_table, quarantine_table
    )
    assert collect_tuples(recovered_table.read(), "msg_offset", "temperature") == [
        (0, 9.0)
    ]
    assert collect_tuples(quarantine_table.read(), "new_reason", "raw_message") == [
        ("temperature_out_of_range", unrecoverable_message)
    ]


def test_compaction_does_not_commit_if_source_changes(spark, tmp_path):
    target = SnapshotTable(spark, str(tmp_path))
    source_df = spark.range(40, numPartitions=8).select(
        (F.col("id") % 2).alias("part"), "id"
    )
    upkeep.compact(source_df, target, ["part"])
    assert len(target.read().inputFiles()) == 2
    nondeterministic_df = source_df.withColumn(
        "id", F.unix_micros(F.current_timestamp())
    )
    with pytest.raises(upkeep.ContentMismatchError):
        upkeep.compact(nondeterministic_df, target, ["part"])
    assert collect_tuples(target.read(), "part", "id") == collect_tuples(source_df)
