"""Streaming jobs that track individual devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatsieve.operators.baselines import find_outliers, compute_baselines
from heatsieve.plans.replay import Replay
from heatsieve.schemas import READING_SCHEMA
from heatsieve.storage.scratch import materialize
from heatsieve.storage.tables import AppendTable, KeyedTable
from heatsieve.streaming.sessions import DeviceSessions
from heatsieve.streaming.silence import InactivityMonitor
from heatsieve.streaming.state import (
    LatestReadingsTable,
    add_deduplication,
    aggregate_device_state,
)


def stream_device_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track each device's count, last event time and running mean across daily restarts."""
    replay = Replay(spark, data_dir, work_dir, daily=True)
    return replay.upserted(
        "device_state", aggregate_device_state(replay.readings()), ["device_id"]
    )


def stream_dedup_readings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove duplicate readings caused by retries and repeated replays.

    The deduplication key is device, time, temperature and country, regardless of JSON formatting.
    """
    replay = Replay(spark, data_dir, work_dir)
    deduplicated_table = AppendTable(
        spark, replay.folder / "distinct_readings", READING_SCHEMA
    )
    add_deduplication(replay.job, replay.readings(), deduplicated_table)
    replay.run()
    return deduplicated_table.read()


def stream_device_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each device's readings, ending a session after a gap of more than 10 minutes.

    Open sessions are included in their current state.
    """
    replay = Replay(spark, data_dir, work_dir)
    sessions = DeviceSessions(replay.job, replay.readings(), replay.folder / "sessions")
    replay.run()
    return sessions.all()


def stream_silent_devices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report every gap of over an hour in a device's readings, and when the device resumed.

    Gaps are measured in arrival time. `resumed_at` is null for a device that is still inactive.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    monitor = InactivityMonitor(replay.job, replay.readings(), replay.folder / "pauses")
    replay.run()
    return monitor.alerts()


def stream_baseline_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return streamed readings over three standard deviations from their device's archived mean.

    This detects anomalies that fixed thresholds miss, such as a thawing freezer. A device needs 30
    archived readings to have a baseline.
    """
    replay = Replay(spark, data_dir, work_dir)
    baselines = materialize(
        compute_baselines(replay.data.archived_readings()), "baselines"
    )
    return replay.appended("alerts", find_outliers(replay.readings(), baselines))


def stream_latest_reading_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each device's latest reading daily into a serving table seeded from the archive.

    Late and duplicate readings have no effect. `origin` shows whether a row came from the archive
    or the topic.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    latest_readings = LatestReadingsTable(
        KeyedTable(spark, replay.folder / "newest_readings", ["device_id"])
    )
    latest_readings.seed(replay.data.archived_readings(), origin="archive")
    latest_readings.follow(replay.job, replay.readings(), origin="topic")
    replay.run()
    return latest_readings.table.read()
