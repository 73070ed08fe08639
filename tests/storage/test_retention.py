from __future__ import annotations

from pathlib import Path

import pytest

from heatsieve.storage.retention import ReadingRetentionStore
from heatsieve.storage.tables import AppendTable, KeyedTable
from tests.support.builders import at, readings
from tests.support.compare import collect_tuples

MEASURES = (
    "device_id",
    "event_count",
    "min_temperature",
    "max_temperature",
    "avg_temperature",
)
CUTOFF = at(days=1).date()


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_expire_deletes_only_old_partitions_and_summarizes_late_readings(
    spark, tmp_path
):
    store = ReadingRetentionStore(spark, str(tmp_path))
    rows = [
        ("d1", at(), 10.0),
        ("d1", at(), 10.0),
        ("d2", at(), 5.0),
        ("d1", at(days=1), 1.0),
    ]
    store.append(readings(spark, rows), 0)
    retained_files = {
        file for file in list_parquet_files(tmp_path) if str(CUTOFF) in file.parent.name
    }
    assert store.expire(CUTOFF) == []
    assert list_parquet_files(tmp_path / "readings") == retained_files

    store.append(readings(spark, [("d1", at(1), 40.0)]), 1)
    assert collect_tuples(store.readings(), "temperature") == [(1.0,), (40.0,)]
    store.expire(at(days=-5).date())
    assert list_parquet_files(tmp_path / "readings") == retained_files
    assert collect_tuples(store.readings(), "temperature") == [(1.0,)]
    summaries = [("d1", 3, 10.0, 40.0, 20.0), ("d2", 1, 5.0, 5.0, 5.0)]
    assert collect_tuples(store.summaries(), *MEASURES) == summaries

    files_before = list_parquet_files(tmp_path)
    store.expire(CUTOFF)
    assert list_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize("step", [(KeyedTable, "upsert"), (AppendTable, "free")])
def test_interrupted_expiry_recovers_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch, step
):
    def fail(*_arguments):
        raise OSError("the storage is down")

    first_batch_df = readings(spark, [("d1", at(), 10.0), ("d1", at(days=1), 1.0)])
    store = ReadingRetentionStore(spark, str(tmp_path))
    store.append(first_batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(*step, fail)
        store.expire(CUTOFF)

    store = ReadingRetentionStore(spark, str(tmp_path))
    assert store.readings().count() + store.summaries().count() == 2
    store.append(first_batch_df, 0)
    store.append(readings(spark, [("d1", at(1), 30.0)]), 1)
    (previous_run_path,) = store.expire(CUTOFF)
    assert list_parquet_files(Path(previous_run_path))
    assert collect_tuples(store.summaries(), *MEASURES) == [("d1", 2, 10.0, 30.0, 20.0)]
    assert collect_tuples(store.readings(), "temperature") == [(1.0,)]
