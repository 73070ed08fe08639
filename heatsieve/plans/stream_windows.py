"""Windowed streaming aggregations in each output mode, and late data handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.functions.times import HOUR, MINUTE, utc_date
from heatsieve.operators import windows
from heatsieve.operators.countries import UNKNOWN_COUNTRY, with_country_code
from heatsieve.operators.quality import count_reasons_by_window, with_reason_shares
from heatsieve.operators.windows import COUNTRY_WINDOW_KEY, DEVICE_WINDOW_KEY, Windowing
from heatsieve.plans.replay import Replay
from heatsieve.schemas import READING_COLUMNS
from heatsieve.storage.tables import AppendTable
from heatsieve.storage.upkeep import merge_into_windows, open_window_table
from heatsieve.streaming.heat import detect_heat_alarms
from heatsieve.streaming.late_data import (
    LateCorrectedWindows,
    quarantine_future_readings,
)
from heatsieve.streaming.sinks import file_sink


def stream_device_temp_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of device windows, upserting only the windows that change."""
    replay = Replay(spark, data_dir, work_dir)
    updates = windows.device_windows(replay.readings())
    return replay.upserted("device_windows", updates, DEVICE_WINDOW_KEY)


def stream_country_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of country windows, upserting only the windows that change."""
    replay = Replay(spark, data_dir, work_dir)
    updates = windows.country_windows(replay.readings())
    return replay.upserted("country_windows", updates, COUNTRY_WINDOW_KEY)


def stream_device_temp_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation per device and window."""
    replay = Replay(spark, data_dir, work_dir)
    updates = windows.compute_device_window_stats(replay.readings())
    return replay.upserted("device_window_stats", updates, DEVICE_WINDOW_KEY)


def stream_device_temp_sliding(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each device's moving average over a 10-minute window that slides every 5 minutes."""
    replay = Replay(spark, data_dir, work_dir)
    sliding_window = Windowing(size=10 * MINUTE, slide=5 * MINUTE)
    updates = windows.device_windows(replay.readings(), sliding_window)
    return replay.upserted("moving_averages", updates, DEVICE_WINDOW_KEY)


def stream_country_normalized(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate windows by country code, normalizing all known spellings of a country.

    Matching ignores case and padding. Countries missing from the lookup table count as "unknown".
    """
    replay = Replay(spark, data_dir, work_dir)
    normalized = with_country_code(
        replay.readings(), replay.data.table("country_spellings")
    )
    normalized = normalized.fillna({"country_code": UNKNOWN_COUNTRY})
    updates = windows.country_windows(normalized, country="country_code")
    return replay.upserted("code_windows", updates, ["window_start", "country_code"])


def approx_active_devices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active devices per country and hour using bounded state."""
    replay = Replay(spark, data_dir, work_dir)
    hourly_counts = windows.estimate_active_devices(
        replay.readings(), Windowing(size=HOUR)
    )
    updates = hourly_counts.drop("window_end").withColumnRenamed(
        "window_start", "hour_start"
    )
    return replay.upserted("active_devices", updates, ["hour_start", "country"])


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the count and share of each validation reason per 5-minute window.

    Windows use arrival time because a rejected record may have no event time. Validation uses the
    strict rules.
    """
    replay = Replay(spark, data_dir, work_dir)
    keys = ["window_start", "validation_reason"]
    return with_reason_shares(
        replay.upserted("reasons", count_reasons_by_window(replay.events()), keys)
    )


def stream_device_temp_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each device window once to a Parquet sink after the watermark finalizes it.

    Open windows remain in the state store and are excluded from the result.
    """
    replay = Replay(spark, data_dir, work_dir)
    return replay.appended("closed_windows", windows.device_windows(replay.readings()))


def stream_country_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each country window once to a JSON sink after the watermark finalizes it."""
    replay = Replay(spark, data_dir, work_dir)
    return replay.appended(
        "closed_windows", windows.country_windows(replay.readings()), "json"
    )


def stream_hourly_from_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll up device windows into finalized hourly rows, including the highest window mean."""
    replay = Replay(spark, data_dir, work_dir)
    return replay.appended(
        "finished_hours", windows.rollup_device_windows_hourly(replay.readings())
    )


def stream_future_guard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit finalized country windows without letting future-dated readings advance the watermark.

    A reading timestamped over 10 minutes after its arrival is quarantined, so that one device's
    clock skew cannot finalize the windows of all other devices early.
    """
    replay = Replay(spark, data_dir, work_dir)
    quarantine_sink = file_sink(replay.folder / "future_readings")
    accepted_readings = quarantine_future_readings(
        replay.job, replay.readings(), quarantine_sink
    )
    return replay.appended("closed_windows", windows.country_windows(accepted_readings))


def stream_country_complete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite all country windows after each daily delivery, without dropping late readings.

    The trade-off is that state is never evicted.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    totals = windows.country_windows(replay.readings(), Windowing(delay=None))
    return replay.republished("country_windows", totals)


def stream_device_temp_complete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update device window totals after each daily delivery, without dropping late readings.

    There are too many windows to keep in state, so each batch is merged into the stored table.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    table = open_window_table(spark, replay.folder / "device_windows")

    def merge_batch(readings: DataFrame, batch_id: int) -> None:
        merge_into_windows(readings, table, batch_id)

    replay.job.add(
        "device_windows", replay.readings().select(*READING_COLUMNS), merge_batch
    )
    replay.run()
    return table.read().drop("first_increment", "last_increment")


def stream_country_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a changelog of country windows, tagging each version with its delivery date.

    Each row holds the window's running totals. Readings behind the watermark are dropped.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    aggs = windows.build_count_and_mean_aggs()
    aggs_with_date = aggs | {"delivery_date": utc_date(F.max("arrived_at"))}
    changes = windows.windowed(replay.readings(), "country", aggs_with_date).select(
        "delivery_date", "window_start", "window_end", "country", *aggs
    )
    change_log = AppendTable(spark, replay.folder / "changes", changes.schema)
    replay.job.add("changes", changes, change_log.append, "update")
    replay.run()
    return change_log.read()


def stream_late_drop_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit finalized device windows across daily restarts, dropping late readings.

    A reading is late if its window ended at least 10 minutes before the latest reading of
    earlier deliveries. A finalized window is written once and never reopened.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    return replay.appended("closed_windows", windows.device_windows(replay.readings()))


def stream_late_side_output(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Capture late readings dropped by daily runs in a side output for inspection and merging.

    Each row includes its `window_end` and `watermark_at`, the watermark that had passed it.
    """
    replay = Replay(spark, data_dir, work_dir, daily=True)
    corrected_windows = LateCorrectedWindows(
        replay.job, replay.readings(), replay.folder / "device_windows"
    )
    replay.run()
    return corrected_windows.late.read()


def stream_late_corrected_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute device windows with bounded state, then merge in the captured late readings."""
    replay = Replay(spark, data_dir, work_dir, daily=True)
    corrected_windows = LateCorrectedWindows(
        replay.job, replay.readings(), replay.folder / "device_windows"
    )
    replay.run()
    return corrected_windows.read()


def stream_country_heat_alarms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the hours in which a country's mean reaches 30 degrees or later falls back to 25.

    Each hour is evaluated 10 minutes after it ends. A reading timestamped over 10 minutes after
    its arrival is quarantined, so that it cannot finalize every country's hourly windows early.
    """
    replay = Replay(spark, data_dir, work_dir)
    quarantine_sink = file_sink(replay.folder / "future_readings")
    accepted_readings = quarantine_future_readings(
        replay.job, replay.readings(), quarantine_sink
    )
    return replay.appended("heat_alarms", detect_heat_alarms(accepted_readings))
