from __future__ import annotations

import random

from heatsieve.operators import baselines
from tests.support import brute_force
from tests.support.builders import at, readings
from tests.support.compare import assert_same_rows, collect_rows, collect_tuples


def test_clipping_iterates_until_each_device_converges(spark):
    rng = random.Random(8)
    temperatures = {
        "spiky": [round(rng.gauss(4, 0.2), 2) for _ in range(200)]
        + [5, 7, 12, 20, 58, -45],
        "stuck": [21.3] * 50 + [21.4],
        "constant": [0.1] * 30,
        "single": [-50.0],
    }
    rows = [
        (device, at(), float(value))
        for device, values in temperatures.items()
        for value in values
    ]
    readings_df = readings(spark, rows)
    expected = brute_force.clipped_baselines(collect_rows(readings_df))
    assert max(row["clip_rounds"] for row in expected) > 2
    assert_same_rows(baselines.compute_clipped_baselines(readings_df), expected)


def test_bias_is_measured_against_devices_that_share_a_country_and_hour(spark):
    same_country_rows = [
        ("warm", at(0), 22.0),
        ("cold", at(59), 18.0),
        ("warm", at(60), 7.0),
    ]
    biases_df = baselines.estimate_device_biases(
        readings(spark, [*same_country_rows, ("alone", at(), 50.0, "Peru")]), 1
    )
    assert collect_tuples(biases_df) == [
        ("alone", 1, 0.0),
        ("cold", 1, -2.0),
        ("warm", 2, 1.0),
    ]
