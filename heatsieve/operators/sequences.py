"""Order-dependent operations on sequences too large for a single task.

A window partitioned by key sorts all of that key's rows in one task. This module splits long
sequences into consecutive slices that are processed in parallel, carrying only one or two rows per
slice across slice boundaries.

A `sliced_df` argument has a `slice` column, which is null for keys that need no splitting. It is
scanned twice, so it should be cheap to read, like the materialized output of `with_time_slices`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heatsieve.functions.times import period_start, add_duration
from heatsieve.operators.skew import (
    HOT_KEY_THRESHOLD,
    broadcast_if_small,
    lookup_join,
    probes,
)
from heatsieve.storage.scratch import materialize

_LOOKBACKS_PER_SLICE = 32

# Slice widths are 2**bits microseconds, from 4 microseconds to longer than any date range.
# 2**20 microseconds is about one second.
_SECOND_BITS, _WIDENING_BITS = 20, 3
_CANDIDATE_SLICE_BITS = list(range(5, 60, _WIDENING_BITS))

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_time_slices(
    df: DataFrame, key: str, time_col: str, max_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Materialize `df` and add `slice`, the start of a period with up to about `max_rows` per key.

    Each hot key gets the widest period, down to one second, that keeps all its slices within the
    limit. Seconds that still exceed it are subdivided individually, so a single burst does not
    force tiny slices on the rest of the key.
    """

    def slice_start(bits: Column) -> Column:
        period_index = F.call_function("shiftright", F.unix_micros(time_col), bits)
        return F.call_function("shiftleft", period_index, bits)

    materialized_df = materialize(df, "sequences").withColumn(
        "second", slice_start(F.lit(_SECOND_BITS))
    )
    bits, second = F.col("bits"), F.col("second")
    widths_df = broadcast_if_small(
        probes(materialized_df.select(key, time_col, second), max_rows)
        .withColumn("bits", F.explode(F.lit(_CANDIDATE_SLICE_BITS)))
        .groupBy(
            key,
            F.when(bits <= _SECOND_BITS, second).alias("second"),
            bits,
            slice_start(bits),
        )
        .agg(F.sum("weight").alias("rows"))
        .filter(F.col("rows") > max_rows)
        .groupBy(key, second)
        .agg((F.min(bits) - _WIDENING_BITS).alias("bits"))
    )
    key_widths_df = widths_df.filter(second.isNull()).drop("second")
    second_widths_df = widths_df.filter(second.isNotNull()).withColumnRenamed(
        "bits", "finer_bits"
    )
    joined_df = lookup_join(
        lookup_join(materialized_df, key_widths_df, [key], "left"),
        second_widths_df,
        [key, "second"],
        "left",
    )
    return joined_df.select(
        *df.columns, slice_start(F.coalesce("finer_bits", bits)).alias("slice")
    )


def with_previous(
    sliced_df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `previous_at` and `previous_value` from the key's previous row with a non-null value.

    Timestamps must be unique per key.
    """
    non_null_time = F.when(F.col(value_col).isNotNull(), F.col(time_col))
    preceding_window = (
        Window.partitionBy(key, "slice")
        .orderBy(time_col)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    window_columns = {
        "_at": F.max(non_null_time).over(preceding_window),
        "_value": F.last(value_col, ignorenulls=True).over(preceding_window),
    }
    last_point = F.struct(
        F.max(non_null_time).alias("at"),
        F.max_by(value_col, non_null_time).alias("value"),
    )
    return _with_carry_over(sliced_df, [key], window_columns, last_point, F.max).select(
        *sliced_df.columns,
        F.coalesce("_at", "_carried.at").alias("previous_at"),
        F.coalesce("_value", "_carried.value").alias("previous_value"),
    )


def with_max_before(
    sliced_df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Add the maximum `value` over the key's strictly earlier rows, or null if there are none."""
    preceding_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(F.unix_micros(time_col))
        .rangeBetween(*_PRECEDING_FRAME)
    )
    joined_df = _with_carry_over(
        sliced_df,
        keys,
        {"_inside": F.max(value).over(preceding_window)},
        F.max(value),
        F.max,
    )
    return joined_df.select(
        *sliced_df.columns, F.greatest("_inside", "_carried").alias(output_col)
    )


def with_sum_before(
    sliced_df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of `value` over the key's earlier rows. `order_cols` must not tie in a slice."""
    preceding_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_cols)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    joined_df = _with_carry_over(
        sliced_df,
        keys,
        {"_inside": F.sum(value).over(preceding_window)},
        F.sum(value),
        F.sum,
    )
    total = F.zeroifnull("_inside") + F.zeroifnull("_carried")
    return joined_df.select(*sliced_df.columns, total.alias(output_col))


def with_history(
    sliced_df: DataFrame, key: str, time_col: str, value_col: str, depth: int
) -> DataFrame:
    """Add the mean of the key's earlier rows (`mean_before`) and the last `depth` rows (`latest`).

    `latest` is an array of (`at`, `value`) structs, newest first, excluding the current row.
    Timestamps must be unique per key.
    """

    def collect_lags(column: Column, window: WindowSpec) -> Column:
        lags = (F.lag(column, offset).over(window) for offset in range(1, depth + 1))
        return F.array_compact(F.array(*lags))

    def build_history(
        total: Column, count: Column, latest: Column, window: WindowSpec
    ) -> Column:
        preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
        return F.struct(
            F.sum(total).over(preceding_window).alias("total"),
            F.sum(count).over(preceding_window).alias("rows"),
            F.flatten(collect_lags(latest, window)).alias("latest"),
        )

    point = F.struct(F.col(time_col).alias("at"), F.col(value_col).alias("value"))
    slice_latest = F.slice(F.sort_array(F.collect_list(point), asc=False), 1, depth)
    key_window = Window.partitionBy(key).orderBy("slice")
    carried_history = build_history(
        F.col("total"), F.col("rows"), F.col("latest"), key_window
    )
    carry_over_df = (
        sliced_df.filter(F.col("slice").isNotNull())
        .groupBy(key, "slice")
        .agg(
            F.sum(value_col).alias("total"),
            F.count("*").alias("rows"),
            slice_latest.alias("latest"),
        )
        .select(key, "slice", carried_history.alias("_carried"))
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(time_col)
    history_df = sliced_df.withColumn(
        "_inside",
        build_history(F.col(value_col), F.lit(1), F.array(point), slice_window),
    )
    total, row_count = (
        F.zeroifnull(f"_inside.{name}") + F.zeroifnull(f"_carried.{name}")
        for name in ("total", "rows")
    )
    latest = F.concat("_inside.latest", F.coalesce("_carried.latest", F.array()))
    return history_df.join(carry_over_df, [key, "slice"], "left").select(
        *sliced_df.columns,
        F.try_divide(total, row_count).alias("mean_before"),
        F.slice(latest, 1, depth).alias("latest"),
    )


def runs(sliced_df: DataFrame, key: str, time_col: str, value_col: str) -> DataFrame:
    """Return each key's maximal runs of consecutive rows with the same non-null value.

    The output has the key, the value, `first_at`, `last_at`, `point_count` and `next_at`, the start
    of the next run. Timestamps must be unique per key. Interior runs are finalized within their
    slice; only the first and last run of each slice are considered for merging across boundaries.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy(time_col)
    numbered_df = sliced_df.withColumns(
        {
            "position": F.row_number().over(slice_window),
            "slice_first_at": F.first(time_col).over(slice_window),
            "next_at": F.lead(time_col).over(slice_window),
            "ends_run": ~F.lead(value_col)
            .over(slice_window)
            .eqNullSafe(F.col(value_col)),
        }
    )
    slice_runs_df = numbered_df.filter("ends_run").select(
        key,
        value_col,
        F.coalesce(F.lag("next_at").over(slice_window), "slice_first_at").alias(
            "first_at"
        ),
        F.col(time_col).alias("last_at"),
        (F.col("position") - F.lag("position", 1, 0).over(slice_window)).alias(
            "point_count"
        ),
        "next_at",
        "slice",
        F.lag("position").over(slice_window).isNull().alias("opens_slice"),
    )
    is_boundary_run = F.col("slice").isNotNull() & (
        F.col("opens_slice") | F.col("next_at").isNull()
    )
    interior_runs_df = slice_runs_df.filter(~is_boundary_run).drop(
        "slice", "opens_slice"
    )
    return _merge_boundary_runs(
        slice_runs_df.filter(is_boundary_run), key, value_col
    ).unionByName(interior_runs_df)


def with_lookback(
    df: DataFrame,
    key: str,
    time_col: str,
    lookback: timedelta,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add columns computed over a per-key window that extends at least `lookback` before each row.

    The window may also include older rows, so the columns must not depend on those.

    Intended for data of bounded density, such as one row per key every 5 minutes. Fixed-width
    slices, each padded with copies of the rows just before it, are then sufficient, and the input
    is scanned only once.
    """
    slice_width = _LOOKBACKS_PER_SLICE * lookback
    own_slice = period_start(time_col, slice_width)
    overlap_slice = period_start(add_duration(time_col, lookback), slice_width)
    slices = F.when(own_slice == overlap_slice, F.array(own_slice)).otherwise(
        F.array(own_slice, overlap_slice)
    )
    return (
        df.withColumn("slice", F.explode(slices))
        .withColumns(build_columns(Window.partitionBy(key, "slice").orderBy(time_col)))
        .filter(F.col("slice") == own_slice)
        .drop("slice")
    )


def compute_lower_medians(
    df: DataFrame, key: str, value_col: str, weight_col: str, bucket_bits: int = 18
) -> DataFrame:
    """Compute the exact lower `median` per key of non-null integers weighted by `weight_col`.

    Sorts three successively finer histograms instead of the rows. Each pass locates the bucket
    containing the median, and the next splits only that bucket into 2**`bucket_bits` sub-buckets,
    until each holds a single value.
    """
    size = F.col("size")
    rank = F.col("rank")
    key_window = Window.partitionBy(key)
    median_rank = F.shiftright(F.sum(size).over(key_window) + 1, 1)
    preceding_count = F.sum(size).over(key_window.orderBy("bucket")) - size

    def find_median_bucket(candidates_df: DataFrame, bits: int) -> DataFrame:
        """Return each key's median bucket and the `rank` of the median within it."""
        return (
            candidates_df.groupBy(
                key, "rank", F.shiftright(value_col, bits).alias("bucket")
            )
            .agg(F.sum(weight_col).alias("size"))
            .withColumn("rank", F.coalesce(rank, median_rank) - preceding_count)
            .filter(rank.between(1, size))
        )

    candidates_df = df.withColumn("rank", F.lit(None).cast("long"))
    for bits in (2 * bucket_bits, bucket_bits):
        bucketed_df = df.select(
            key, value_col, weight_col, F.shiftright(value_col, bits).alias("bucket")
        )
        candidates_df = lookup_join(
            bucketed_df,
            broadcast_if_small(find_median_bucket(candidates_df, bits)),
            [key, "bucket"],
        )
    return find_median_bucket(candidates_df, 0).select(
        key, F.col("bucket").alias("median")
    )


def _with_carry_over(
    sliced_df: DataFrame,
    keys: Sequence[str],
    window_columns: dict[str, Column],
    slice_agg: Column,
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Add per-slice `window_columns` and `_carried`, the merged `slice_agg` of all earlier slices.

    The join does not reshuffle the rows, since the windows have already partitioned them by slice.
    """
    preceding_window = (
        Window.partitionBy(*keys).orderBy("slice").rowsBetween(*_PRECEDING_FRAME)
    )
    carry_over_df = (
        sliced_df.filter(F.col("slice").isNotNull())
        .groupBy(*keys, "slice")
        .agg(slice_agg.alias("summary"))
        .select(
            *keys, "slice", merge_fn("summary").over(preceding_window).alias("_carried")
        )
    )
    return sliced_df.withColumns(window_columns).join(
        carry_over_df, [*keys, "slice"], "left"
    )


def _merge_boundary_runs(
    boundary_runs_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Merge adjacent runs with the same value across slice boundaries."""
    key_window = Window.partitionBy(key).orderBy("first_at")
    continues_run = F.col("opens_slice") & F.lag(value_col).over(key_window).eqNullSafe(
        F.col(value_col)
    )
    flagged_df = boundary_runs_df.withColumns(
        {
            "begins": (~continues_run).cast("int"),
            "next_at": F.coalesce("next_at", F.lead("first_at").over(key_window)),
        }
    )
    return (
        flagged_df.withColumn("run", F.sum("begins").over(key_window))
        .groupBy(key, "run", value_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("point_count").alias("point_count"),
            F.max_by("next_at", "last_at").alias("next_at"),
        )
        .drop("run")
    )
