from __future__ import annotations

from pathlib import Path

import pytest

from heatsieve import SensorStore, add_sensor_app
from heatsieve.streaming.app import read_open_windows
from tests.support.builders import at, message
from tests.support.compare import collect_tuples


def test_reading_open_windows_leaves_checkpoint_unchanged_and_resumable(
    spark, topic, job, output
):
    def snapshot_checkpoint() -> dict[Path, bytes]:
        files = filter(Path.is_file, Path(job.checkpoint.path).rglob("*"))
        return {file: file.read_bytes() for file in files}

    add_sensor_app(job, topic.messages(), [SensorStore(spark, output).writer])
    topic.send(message(at(1)), message(at(31), temperature=10))
    job.catch_up()
    before = snapshot_checkpoint()
    assert collect_tuples(read_open_windows(spark, job.checkpoint.path)) == [
        (at(30), at(35), None, "France", 10.0, 1, at(21)),
        (at(30), at(35), "d1", None, 10.0, 1, at(21)),
    ]
    assert snapshot_checkpoint() == before

    topic.send(message(at(32), temperature=30))
    job.catch_up()
    device_windows_df = read_open_windows(spark, job.checkpoint.path).filter(
        "device_id is not null"
    )
    assert collect_tuples(device_windows_df) == [
        (at(30), at(35), "d1", None, 20.0, 2, at(22))
    ]


def test_read_open_windows_rejects_non_checkpoint_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not a checkpoint"):
        read_open_windows(spark, str(tmp_path))
