"""Device inactivity alerts using arbitrary stateful processing with event-time timeouts."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatsieve.functions.times import DAY, HOUR, to_micros, period_start
from heatsieve.storage.tables import KeyedTable
from heatsieve.streaming.custom_state import preaggregate_within_partitions
from heatsieve.streaming.runner import StreamJob

NUM_SHARDS = 1024

_SHARDS_FILE = "silence_shards.txt"
_NO_DEVICE = -1

# For each device in a shard: its packed activity spans and its deadline (null once inactive).
_STATE_SCHEMA = "devices array<string>, spans array<binary>, due_ms array<bigint>"
_SPAN_STRUCT_FORMAT = "<qq"
_CHANGE_SCHEMA = "device_id string, since bigint, until bigint, is_alert boolean"


class InactivityMonitor:
    """Maintains a table of the gaps in each device's readings that are longer than `max_gap`.

    Each batch writes only the output of `detect_inactivity_changes` for devices that sent data or
    timed out, and never reads the table. The number of `shards` is fixed by the job's first run.
    """

    def __init__(
        self,
        job: StreamJob,
        readings: DataFrame,
        path: str,
        max_gap: timedelta = HOUR,
        shards: int = NUM_SHARDS,
    ) -> None:
        if is_resumed := job.checkpoint.has(_SHARDS_FILE):
            shards = int(job.checkpoint.read_text(_SHARDS_FILE))
        changes = detect_inactivity_changes(readings, max_gap, shards=shards)
        if not is_resumed:
            job.checkpoint.write_text(_SHARDS_FILE, str(shards))
        self._pauses = KeyedTable(
            job.spark, path, ["device_id", "silent_since"], changes.schema
        )
        job.add("silences", changes, self._pauses.upsert, "update")

    def alerts(self) -> DataFrame:
        """Return each alert's `device_id`, `silent_since` and `resumed_at` (null while ongoing)."""
        return self._pauses.read().where("is_alert").drop("is_alert")


def detect_inactivity_changes(
    readings: DataFrame,
    max_gap: timedelta = HOUR,
    retention: timedelta = 30 * DAY,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Return the inactivity gaps that start, end or are retracted, in update mode.

    Gaps are measured in arrival time, since device clocks may be wrong. A gap triggers an alert as
    soon as arrivals from any device show that `max_gap` has elapsed. A lagging partition may
    deliver an arrival inside a reported gap, which is then shortened, split or retracted with
    `is_alert` set to false. To support this, state holds each device's activity spans going back
    `retention` from its last arrival. Older gaps are final.

    Spark takes milliseconds to transfer a key's state to Python, far longer than a device update,
    so devices are hashed into `shards` keys. A batch rewrites every shard it touches, so aim for
    a few thousand devices per shard. The shard count must not change for an existing checkpoint.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    max_gap_us = to_micros(max_gap)
    retention_us = to_micros(retention)

    def find_gaps(spans: list, is_inactive: bool) -> dict[int, int | None]:
        closed_gaps = {earlier[1]: later[0] for earlier, later in pairwise(spans)}
        return closed_gaps | {spans[-1][1]: None} if is_inactive else closed_gaps

    def merge_spans(spans: list) -> list:
        merged = []
        for start, end in sorted(spans):
            if merged and start - merged[-1][1] <= max_gap_us:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        return merged

    def update_shard_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        if key == (_NO_DEVICE,):
            return
        watermark = state.getCurrentWatermarkMs()
        devices, *columns = state.get if state.exists else ([], [], [])
        packed, deadlines = (dict(zip(devices, column)) for column in columns)
        timed_out = [
            device
            for device, ms in deadlines.items()
            if ms is not None and ms < watermark
        ]
        new_spans_by_device = defaultdict(list, {device: [] for device in timed_out})
        for pdf in pdf_iter:
            new_spans = zip(pdf["first"].tolist(), pdf["last"].tolist())
            for device, new_span in zip(pdf["device_id"].tolist(), new_spans):
                new_spans_by_device[device].append(new_span)

        changes = []
        for device, new_spans in new_spans_by_device.items():
            stored_spans = list(
                struct.iter_unpack(_SPAN_STRUCT_FORMAT, packed.get(device, b""))
            )
            spans = merge_spans(stored_spans + new_spans)
            deadline_ms = (spans[-1][1] + max_gap_us) // 1000
            was_inactive = bool(stored_spans) and deadlines[device] is None
            is_inactive = deadline_ms < watermark
            old_gaps, new_gaps = find_gaps(stored_spans, was_inactive), find_gaps(
                spans, is_inactive
            )
            changes += [
                (device, *gap, True) for gap in new_gaps.items() - old_gaps.items()
            ]
            changes += [
                (device, since, None, False)
                for since in old_gaps.keys() - new_gaps.keys()
            ]

            while len(spans) > 1 and spans[1][0] < spans[-1][1] - retention_us:
                spans[:2] = [[spans[0][0], spans[1][1]]]
            packed[device] = b"".join(
                struct.pack(_SPAN_STRUCT_FORMAT, *span) for span in spans
            )
            deadlines[device] = None if is_inactive else deadline_ms

        state.update((list(packed), list(packed.values()), list(deadlines.values())))
        if pending_deadlines := [ms for ms in deadlines.values() if ms is not None]:
            state.setTimeoutTimestamp(max(min(pending_deadlines), 1))
        if changes:
            yield pd.DataFrame(
                changes, None, ["device_id", "since", "until", "is_alert"], object
            )

    # No gap within a period can exceed `max_gap`, so only its first and last arrivals are needed.
    arrival = F.unix_micros("arrived_at")
    period = F.unix_micros(period_start("arrived_at", max_gap)).alias("period")
    arrivals = readings.select(
        "device_id", period, arrival.alias("first"), arrival.alias("last"), "arrived_at"
    )
    shard = F.when(F.isnull("device_id"), _NO_DEVICE).otherwise(
        F.pmod(F.xxhash64("device_id"), shards)
    )
    return (
        preaggregate_within_partitions(
            arrivals, {"first": "min", "last": "max"}, "arrived_at", timedelta(0)
        )
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandasWithState(
            update_shard_state,
            _CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            "device_id",
            F.timestamp_micros("since").alias("silent_since"),
            F.timestamp_micros("until").alias("resumed_at"),
            "is_alert",
        )
    )
