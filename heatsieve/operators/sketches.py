"""Single-pass approximate aggregations with bounded memory and shuffle size per group.

Each input task builds one sketch per group. Sketches are merged in two stages, first per salt
bucket and then per group, so no single task has to merge the sketches of all input tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import HOUR, micros_between, period_start, utc_date
from heatsieve.operators.skew import with_salt
from heatsieve.operators.validation import validate
from heatsieve.rules import STRICT_RULES, Rules

# Maps a validation reason to the column holding the invalid value.
_OFFENDING_COLUMNS = {
    "malformed_json": "raw_message",
    "invalid_event_time": "event_time",
    "invalid_country_format": "country",
}


def approx_quantiles(
    df: DataFrame,
    keys: Mapping[str, Column],
    value: Column,
    probabilities: Mapping[str, float],
    k: int,
) -> DataFrame:
    """Compute the exact `event_count` and named quantiles of a bigint or double value per group.

    Each quantile is a value that occurs in the group. Results are exact for groups of up to `k`
    rows. Larger groups have a rank error of at most about 2.5 / `k`, which may vary between runs.
    """
    salted_df = with_salt(
        df.withColumns({**keys, "value": value}).select(*keys, "value")
    )
    value_type = salted_df.schema["value"].dataType.simpleString()
    sketches_df = salted_df.groupBy(*keys, "lane").agg(
        F.count("*").alias("event_count"),
        F.call_function(f"kll_sketch_agg_{value_type}", F.col("value"), F.lit(k)).alias(
            "sketch"
        ),
    )
    merged_sketch = F.call_function(
        f"kll_merge_agg_{value_type}", F.col("sketch"), F.lit(k)
    )
    quantiles = F.call_function(
        f"kll_sketch_get_quantile_{value_type}",
        merged_sketch,
        F.lit(list(probabilities.values())),
    )
    quantiles_df = sketches_df.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"), quantiles.alias("at")
    )
    quantile_columns = [
        F.col("at")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return quantiles_df.select(*keys, "event_count", *quantile_columns)


def daily_temperature_quantiles(readings_df: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 temperature per UTC date and country (rank error <= 0.01)."""
    keys = {"event_date": utc_date("event_timestamp"), "country": F.col("country")}
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return approx_quantiles(
        readings_df, keys, F.col("temperature"), probabilities, k=1024
    )


def hourly_delay_quantiles(readings_df: DataFrame) -> DataFrame:
    """Estimate event-to-arrival delay quantiles per arrival hour (rank error <= 0.002)."""
    keys = {"arrival_hour": period_start("arrived_at", HOUR)}
    probabilities = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
    return approx_quantiles(
        readings_df,
        keys,
        micros_between("event_timestamp", "arrived_at"),
        probabilities,
        k=4096,
    )


def frequent_bad_values(
    events_df: DataFrame, min_share: float = 0.01, rules: Rules = STRICT_RULES
) -> DataFrame:
    """Find frequent malformed messages, invalid event times and invalid countries among rejects.

    Includes every value that accounts for at least `min_share` of its validation reason's records,
    and none below half that share. The count error is under `min_share` / 4 of those records.
    """
    reason = F.col("validation_reason")
    offending_values = [
        F.when(reason == name, F.col(column))
        for name, column in _OFFENDING_COLUMNS.items()
    ]
    values_df = validate(events_df, rules).select(
        reason, F.coalesce(*offending_values).alias("bad_value")
    )
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketches_df = (
        with_salt(values_df.filter(F.col("bad_value").isNotNull()))
        .groupBy(reason, "lane")
        .agg(
            F.count("*").alias("records"),
            F.call_function(
                "approx_top_k_accumulate", F.col("bad_value"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_values = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        sketches_df.groupBy(reason)
        .agg(F.sum("records").alias("reason_count"), top_values.alias("top"))
        .select(
            reason, F.inline("top").alias("bad_value", "approx_count"), "reason_count"
        )
        .filter(F.col("approx_count") >= 0.75 * min_share * F.col("reason_count"))
    )
