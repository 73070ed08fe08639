from __future__ import annotations

from pyspark.sql import functions as F

from heatsieve import device_windows
from heatsieve.operators import countries, lateness, series
from heatsieve.operators.skew import HOT_KEY_THRESHOLD
from heatsieve.schemas import EVENT_SCHEMA
from tests.support.builders import at, make_dataframe, readings
from tests.support.compare import collect_tuples


def test_stuck_run_requires_six_distinct_timestamps_regardless_of_spacing(spark):
    stuck_rows = [("a", at(days=day), 5.0) for day in range(6)] + [("a", at(), 4.0)]
    duplicate_rows = [("b", at(minute), 5.0) for minute in range(5)] * 2
    stuck_runs_df = series.find_stuck_runs(readings(spark, stuck_rows + duplicate_rows))
    assert collect_tuples(stuck_runs_df) == [("a", at(), at(days=5), 5.0, 6)]


def test_jump_requires_change_over_ten_degrees_within_five_minutes(spark):
    points = [
        (at(0), 10.1),
        (at(1), 20.1),
        (at(6), 10.0),
        (at(11, microseconds=1), 50.0),
    ]
    jumps_df = series.find_jumps(readings(spark, [("a", *point) for point in points]))
    assert collect_tuples(jumps_df) == [("a", at(6), 10.0, at(1), 20.1)]


def test_missing_temperatures_are_imputed_only_from_last_measured_value(spark):
    points = [
        (0, 1.0),
        (0, 2.0),
        (0, None),
        (5, 99.0),
        (10, -999.0),
        (10, None),
        (11, None),
    ]
    rows = [
        ("a", f"2024-01-01T10:{minute:02}:00.0", temperature, "FR")
        for minute, temperature in points
    ]
    imputed_df = series.impute_temperatures(make_dataframe(spark, rows, EVENT_SCHEMA))
    assert collect_tuples(
        imputed_df, "event_timestamp", "filled_temperature", "donor_at"
    ) == [
        (at(0), 2.0, at(0)),
        (at(10), 2.0, at(0)),
        (at(10), 2.0, at(0)),
        (at(11), None, None),
    ]


def test_gaps_of_up_to_an_hour_are_interpolated(spark):
    readings_df = readings(
        spark, [("a", at(0), 0.0), ("a", at(60), 12.0), ("a", at(125), 9.0)]
    )
    interpolated_df = series.fill_gaps(device_windows(readings_df))
    expected = [(at(5 * n), n, 0 < n < 12) for n in range(13)] + [(at(125), 9.0, False)]
    assert (
        collect_tuples(interpolated_df, "window_start", "avg_temperature", "filled")
        == expected
    )


def test_country_history_ignores_spelling_changes(spark):
    spellings = [
        ("France", "FR"),
        ("Frankreich", "FR"),
        ("spain", "ES"),
        ("Mars", None),
    ]
    reported_countries = [
        "France",
        " FRANKREICH",
        "Mars",
        "Atlantis",
        "France",
        "Spain",
        "france",
    ]
    history_df = countries.build_country_history(
        readings(
            spark,
            [
                ("a", at(n), 1.0, country)
                for n, country in enumerate(reported_countries)
            ],
        ),
        make_dataframe(spark, spellings, "spelling string, country_code string"),
    )
    assert collect_tuples(history_df, "valid_from", "country_code", "valid_to") == [
        (at(0), "FR", at(5)),
        (at(5), "ES", at(6)),
        (at(6), "FR", None),
    ]


def test_delay_stats_for_hot_key_spanning_multiple_slices(spark):
    num_rows = 3 * HOT_KEY_THRESHOLD
    row_id = F.col("id")
    delay = F.when(row_id == num_rows // 2, -(10**12)).otherwise(row_id % 1000)
    events_df = spark.range(num_rows).select(
        F.lit("busy").alias("device_id"),
        F.timestamp_seconds(row_id).alias("arrived_at"),
        F.timestamp_micros(row_id * 10**6 - delay).alias("event_timestamp"),
    )
    expected_out_of_order_count = num_rows // 2 - 1
    assert collect_tuples(lateness.compute_device_delay_stats(events_df)) == [
        ("busy", num_rows, -(10**12), 499, 999, expected_out_of_order_count)
    ]


def test_delay_stats_count_all_duplicates_of_a_hot_key(spark):
    duplicates_df = spark.range(3 * HOT_KEY_THRESHOLD).select(
        F.lit("stuck").alias("device_id"),
        F.timestamp_seconds(F.least("id", F.lit(1))).alias("arrived_at"),
        F.timestamp_seconds(-F.least("id", F.lit(1))).alias("event_timestamp"),
    )
    assert collect_tuples(lateness.compute_device_delay_stats(duplicates_df)) == [
        (
            "stuck",
            3 * HOT_KEY_THRESHOLD,
            0,
            2_000_000,
            2_000_000,
            3 * HOT_KEY_THRESHOLD - 1,
        )
    ]
