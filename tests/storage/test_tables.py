from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from heatsieve import AppendTable, KeyedTable, SnapshotTable
from heatsieve.storage.scratch import materialize
from tests.support.builders import at, make_dataframe
from tests.support.compare import collect_tuples
from tests.support.plans import get_physical_plan

SCHEMA = "key string, value int"


def test_append_is_idempotent_and_insert_does_not_consume_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(make_dataframe(spark, [("a", 0)], SCHEMA), 0)
    table.insert(make_dataframe(spark, [("inserted", 9)], SCHEMA))
    for batch_id in (0, 1, 1):
        AppendTable(spark, str(tmp_path)).append(
            make_dataframe(spark, [("a", batch_id)], SCHEMA), batch_id
        )
    assert collect_tuples(table.read()) == [("a", 0), ("a", 1), ("inserted", 9)]
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_only_missing_rows_are_inserted(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.insert(make_dataframe(spark, [("a", 1), ("a", 1)], SCHEMA))
    incoming_df = make_dataframe(spark, [("a", 2), ("b", 2)], SCHEMA)
    assert collect_tuples(table.insert_missing(incoming_df, ["key"])) == [("b", 2)]
    assert collect_tuples(table.insert_missing(incoming_df, ["key"])) == []
    assert collect_tuples(table.read()) == [("a", 1), ("a", 1), ("b", 2)]


def test_appended_batches_are_compacted_in_place_only_once(spark, tmp_path):
    def append_batches(batch_ids: range) -> AppendTable:
        table = AppendTable(spark, str(tmp_path), dated_by="time", fold_at=3)
        for batch_id in batch_ids:
            rows = [(at(days=day), batch_id) for day in (0, 1)]
            table.append(
                make_dataframe(spark, rows, "time timestamp, value int"), batch_id
            )
        return table

    def list_batch_ranges() -> list[str]:
        return sorted(entry.name.removeprefix("batch=") for entry in tmp_path.iterdir())

    append_batches(range(4))
    assert list_batch_ranges() == ["0-to-2", "3-to-3"]
    reopened = append_batches(range(5))
    reopened.compact()
    assert list_batch_ranges() == ["0-to-2", "3-to-3", "3-to-4"]
    assert reopened.superseded() == [f"{tmp_path}/batch=3-to-3"]
    assert collect_tuples(reopened.read()) == [
        (at(days=d), n) for d in (0, 1) for n in range(5)
    ]
    assert len(reopened.read().inputFiles()) == 4


def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path):
    rng, expected = random.Random(11), {}
    table = KeyedTable(spark, str(tmp_path), ["key"], fold_at=3)
    for batch_id in range(14):
        changes = dict.fromkeys(rng.sample([None, *"abcdefg"], batch_id % 4), batch_id)
        table.upsert(make_dataframe(spark, changes.items(), SCHEMA), batch_id)
        table.upsert(make_dataframe(spark, [("retried", -1)], SCHEMA), batch_id)
        expected |= changes
        stored = collect_tuples(KeyedTable(spark, str(tmp_path), ["key"]).read())
        assert (dict(stored), len(stored)) == (expected, len(expected))
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 4


def test_similar_sized_parts_are_scanned_and_shuffled_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "up-to-date"), ["key"])
    batches = [
        [(None, 0), ("", 0), ("a", 0)],
        [(None, 1), ("a", 1)],
        [],
        [("a", None), ("b", 3)],
    ]
    for batch_id, rows in enumerate(batches, start=8):
        table.upsert(make_dataframe(spark, rows, SCHEMA), batch_id)
    stored = collect_tuples(table.read())
    assert (dict(stored), len(stored)) == ({None: 1, "": 0, "a": None, "b": 3}, 4)
    plan = get_physical_plan(table.read())
    assert [plan.count(operator) for operator in ("FileScan", "Exchange", "Sort ")] == [
        1,
        1,
        1,
    ]


def test_read_uses_broadcast_join_when_oldest_part_is_large(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for batch_id, count in enumerate([5000, 2, 1]):
        table.upsert(spark.range(count).withColumn("value", F.lit(batch_id)), batch_id)
    assert collect_tuples(table.read().groupBy("value").count()) == [
        (0, 4998),
        (1, 1),
        (2, 1),
    ]
    assert "BroadcastHashJoin" in get_physical_plan(table.read())


def test_failed_replace_preserves_snapshot_and_leaves_no_orphan_files(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(make_dataframe(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("key", F.raise_error("disk full").cast("string"))
        )
    assert collect_tuples(table.read()) == [("a", 1)]
    assert len(list(tmp_path.iterdir())) == 1


def test_replace_deletes_only_old_snapshots_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    SnapshotTable(spark, str(tmp_path)).replace(
        make_dataframe(spark, [("a", 0)], SCHEMA)
    )
    table = SnapshotTable(spark, str(tmp_path))
    for value in range(1, 5):
        table.replace(make_dataframe(spark, [("a", value)], SCHEMA))
    assert collect_tuples(table.read()) == [("a", 4)]
    remaining = sorted(entry.name for entry in tmp_path.iterdir())
    assert remaining == ["batch=0-to-0", "batch=0-to-3", "batch=0-to-4", "notes.txt"]
    assert table.superseded() == [f"{tmp_path}/{name}" for name in remaining[:2]]


def test_unwritten_table_reads_as_empty_only_with_explicit_schema(spark, tmp_path):
    assert AppendTable(spark, str(tmp_path), SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        AppendTable(spark, str(tmp_path)).read()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
