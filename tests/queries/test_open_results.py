"""Test queries with no SQL equivalent using brute force, round trips, error bounds and accuracy."""

from __future__ import annotations

import json
import math
from collections import Counter
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest

from tests.support import brute_force
from tests.support.brute_force import group_by, truncate_to_hour, temperatures_by_device
from tests.support.compare import assert_same_rows, collect_rows, run_reference_sql

pytestmark = pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])


def parametrize_query(query: str):
    return pytest.mark.parametrize("query", [query])


def drop_columns(rows: list[dict], *names: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in names}
        for row in rows
    ]


def assert_quantiles(
    row: dict, ranks: dict[str, float], values: list, error: float
) -> None:
    assert row["event_count"] == len(values)
    assert [row[name] for name in ranks] == sorted(row[name] for name in ranks)
    for name, rank in ranks.items():
        assert row[name] in values
        assert sum(value < row[name] for value in values) <= (rank + error) * len(
            values
        )
        assert sum(value <= row[name] for value in values) >= (rank - error) * len(
            values
        )


@parametrize_query("stream_route_to_topics")
def test_routed_payloads_decode_to_original_values(rows, folder):
    assert_same_rows(
        drop_columns(rows, "payload"), run_reference_sql("routed_records", folder)
    )
    for row in rows:
        payload = json.loads(row["payload"], parse_constant=pytest.fail)
        for name in (
            "device_id",
            "temperature",
            "country",
            "raw_message",
            "validation_reason",
        ):
            assert payload.get(name) == row[name]


@parametrize_query("stream_progress_log")
def test_progress_log_counts_all_input_rows_and_shows_bounded_state(rows, folder):
    record_count = len(run_reference_sql("decoded_records", folder))
    rejects = run_reference_sql("invalid_events_documented", folder)
    batches_by_query = group_by(rows, lambda row: row["query_name"], lambda row: row)
    assert len(batches_by_query) == (2 if record_count else 0)
    input_counts = {
        "sensor_events": record_count,
        "sensor_windows": record_count - len(rejects),
    }
    for name, batches in batches_by_query.items():
        assert sorted(row["batch_id"] for row in batches) == list(range(len(batches)))
        assert sum(row["input_rows"] for row in batches) == input_counts[name]
    if record_count:
        window_batches = batches_by_query["sensor_windows"]
        last_batch = max(window_batches, key=lambda row: row["batch_id"])
        assert last_batch["state_rows"] < sum(
            row["state_rows_removed"] for row in window_batches
        )
        assert any(row["late_rows_dropped"] for row in window_batches)


@parametrize_query("compact_event_folder")
def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    rows, folder
):
    daily_stats = run_reference_sql("readings_by_date", folder)
    assert_same_rows(rows, [stats | {"file_count": 1} for stats in daily_stats])


@parametrize_query("approx_active_devices")
def test_approx_device_counts_are_exact_for_small_groups(rows, folder):
    groups = group_by(
        run_reference_sql("readings", folder),
        lambda row: (truncate_to_hour(row["event_timestamp"]), row["country"]),
        lambda row: row["device_id"],
    )
    columns = ("hour_start", "country", "event_count", "approx_devices")
    expected = [
        (*key, len(devices), len(set(devices))) for key, devices in groups.items()
    ]
    assert_same_rows(rows, [dict(zip(columns, row)) for row in expected])


@parametrize_query("approx_arrival_delay")
def test_delay_quantiles_are_within_rank_error_bound(rows, folder):
    delays = group_by(
        run_reference_sql("readings", folder),
        lambda row: truncate_to_hour(row["arrived_at"]),
        lambda row: (row["arrived_at"] - row["event_timestamp"])
        // row["arrived_at"].resolution,
    )
    assert sorted(row["arrival_hour"] for row in rows) == sorted(delays)
    ranks = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
    for row in rows:
        assert_quantiles(row, ranks, delays[row["arrival_hour"]], error=0.002)


@parametrize_query("approx_temperature_quantiles")
def test_temperature_quantiles_are_within_rank_error_bound(rows, folder):
    temperatures = group_by(
        run_reference_sql("archived_readings", folder),
        lambda row: (row["event_timestamp"].date(), row["country"]),
        lambda row: row["temperature"],
    )
    assert sorted((row["event_date"], row["country"]) for row in rows) == sorted(
        temperatures
    )
    ranks = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    for row in rows:
        assert_quantiles(
            row, ranks, temperatures[row["event_date"], row["country"]], error=0.01
        )


@parametrize_query("approx_frequent_bad_values")
def test_frequent_bad_values_are_included_and_rare_values_excluded(rows, folder):
    reason_columns = {
        "malformed_json": "raw_message",
        "invalid_event_time": "event_time",
        "invalid_country_format": "country",
    }
    values = [
        (reason, row[reason_columns[reason]])
        for row in run_reference_sql("judged_records", folder)
        if (reason := row["strict_reason"]) in reason_columns
        and row[reason_columns[reason]] is not None
    ]
    counts = Counter(values)
    totals = Counter(reason for reason, _ in values)
    actual = {(row["validation_reason"], row["bad_value"]): row for row in rows}
    assert len(actual) == len(rows)
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= totals[key[0]] / 100
    }
    for (reason, value), row in actual.items():
        assert row["reason_count"] == totals[reason]
        assert counts[reason, value] >= totals[reason] / 200
        assert abs(row["approx_count"] - counts[reason, value]) <= totals[reason] / 400


@parametrize_query("quarantine_sample")
def test_sample_contains_up_to_fifty_distinct_rejects_per_reason(rows, folder):
    def group_by_reason(rejects: list[dict]) -> dict[str, list[dict]]:
        return group_by(rejects, lambda row: row["validation_reason"], lambda row: row)

    rejects = group_by_reason(run_reference_sql("invalid_events_documented", folder))
    samples = group_by_reason(rows)
    assert samples.keys() == rejects.keys()
    assert len({(row["msg_partition"], row["msg_offset"]) for row in rows}) == len(rows)
    for reason, sample in samples.items():
        total = len(rejects[reason])
        assert sorted(row["sample_no"] for row in sample) == list(
            range(1, min(50, total) + 1)
        )
        assert {row["reason_count"] for row in sample} == {total}
        assert all(
            row in rejects[reason]
            for row in drop_columns(sample, "sample_no", "reason_count")
        )


@parametrize_query("country_spelling_clusters")
def test_spelling_clusters_match_brute_force(rows, folder):
    assert_same_rows(
        rows, brute_force.find_spelling_clusters(run_reference_sql("readings", folder))
    )


@parametrize_query("device_clipped_baseline")
def test_clipped_baselines_match_brute_force(rows, folder):
    assert_same_rows(
        rows,
        brute_force.clipped_baselines(run_reference_sql("archived_readings", folder)),
    )


@parametrize_query("device_bias_calibration")
def test_device_biases_match_brute_force(rows, folder):
    assert_same_rows(
        rows,
        brute_force.compute_device_biases(
            run_reference_sql("archived_readings", folder)
        ),
    )


@parametrize_query("device_profile_clusters")
def test_profile_clusters_explain_most_of_the_variance(rows, folder, dataset):
    expected = [
        {
            "device_id": device,
            "avg_temperature": fmean(temps),
            "stddev_temperature": pstdev(temps),
        }
        for device, temps in temperatures_by_device(
            run_reference_sql("archived_readings", folder)
        ).items()
        if len(temps) >= 10
    ]
    assert_same_rows(drop_columns(rows, "cluster_id"), expected)
    assert {row["cluster_id"] for row in rows} <= {0, 1, 2, 3}

    def unexplained_variance_ratio(feature: str) -> float:
        clusters = group_by(
            rows, lambda row: row["cluster_id"], lambda row: row[feature]
        )
        within_cluster_sse = sum(
            len(values) * pstdev(values) ** 2 for values in clusters.values()
        )
        return (
            within_cluster_sse / len(rows) / pstdev([row[feature] for row in rows]) ** 2
        )

    if dataset == "sample":
        assert (
            fmean(
                map(
                    unexplained_variance_ratio,
                    ["avg_temperature", "stddev_temperature"],
                )
            )
            <= 0.4
        )


@parametrize_query("window_temperature_forecast")
def test_forecast_outperforms_device_mean_on_unseen_windows(rows, folder, dataset):
    windows = drop_columns(
        run_reference_sql("device_temp_5m", folder), "window_end", "event_count"
    )
    assert_same_rows(drop_columns(rows, "predicted_temperature"), windows)
    assert all(math.isfinite(row["predicted_temperature"]) for row in rows)
    if dataset == "sample":
        history = run_reference_sql("archived_readings", folder)
        global_mean = fmean(row["temperature"] for row in history)
        device_means = {
            device: fmean(temps)
            for device, temps in temperatures_by_device(history).items()
        }
        model_errors = [
            row["avg_temperature"] - row["predicted_temperature"] for row in rows
        ]
        baseline_errors = [
            row["avg_temperature"] - device_means.get(row["device_id"], global_mean)
            for row in rows
        ]
        assert fmean(map(abs, model_errors)) <= 0.7 * fmean(map(abs, baseline_errors))


@parametrize_query("faulty_device_classifier")
def test_fault_scores_meet_auc_threshold_on_held_out_devices(rows, folder, dataset):
    inspections = collect_rows(pq.read_table(folder / "device_inspections.parquet"))
    inspections.sort(key=lambda row: (row["inspected_at"], row["inspection_id"]))
    labels = {
        row["device_id"]: row["faulty"]
        for row in inspections
        if row["faulty"] is not None
    }
    devices = set(
        pq.read_table(folder / "archived_events.parquet")["device_id"].to_pylist()
    )
    valid_devices = [device for device in devices if device and device.strip(" ")]
    expected = [
        {"device_id": device, "faulty": labels.get(device)} for device in valid_devices
    ]
    assert_same_rows(drop_columns(rows, "fault_score"), expected)
    assert all(0 <= row["fault_score"] <= 1 for row in rows)
    if dataset == "sample":
        assert brute_force.area_under_curve(rows) >= 0.75
