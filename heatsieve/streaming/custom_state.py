"""Stream preparation for arbitrary stateful processing in Python."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.times import to_interval

_CLOCK_COLUMN = "clock"


def preaggregate_within_partitions(
    df: DataFrame,
    measures: Mapping[str, str],
    time_col: str,
    watermark_delay: timedelta,
) -> DataFrame:
    """Pre-aggregate each partition, grouping by all columns except `measures` and `time_col`.

    `measures` maps column names to "sum", "min" or "max". Spark does not allow an aggregation
    before a custom stateful operator, so this runs map-side. It prevents a hot key from
    overloading the task that holds its state.

    The watermark trails the maximum `time_col` by `watermark_delay`. That timestamp is carried
    only by one extra row per partition, whose other columns are all null. Spark therefore drops no
    rows as late, leaving late data handling to the state function, which must ignore the null key.
    """
    input_df = df.withColumn(_CLOCK_COLUMN, F.unix_micros(time_col)).drop(time_col)
    columns = [name for name in input_df.columns if name != _CLOCK_COLUMN]
    keys = [name for name in columns if name not in measures]
    aggregates = [*measures.items(), (_CLOCK_COLUMN, "max")]
    rename_map = {f"{name}_{agg_func}": name for name, agg_func in aggregates}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def aggregate_table(table: pa.Table) -> pa.Table:
            grouped = table.group_by(keys, use_threads=False).aggregate(aggregates)
            return grouped.rename_columns(rename_map).select(table.column_names)

        if partial_aggs := [
            aggregate_table(pa.Table.from_batches([batch])) for batch in batches
        ]:
            merged = aggregate_table(pa.concat_tables(partial_aggs))
            time_row = pa.table({_CLOCK_COLUMN: [pc.max(merged[_CLOCK_COLUMN])]})
            result = pa.concat_tables(
                [merged.select(columns), time_row], promote_options="default"
            )
            yield from result.to_batches()

    aggregated_df = input_df.mapInArrow(
        aggregate_partition, input_df.schema.toNullable()
    )
    timestamped_df = aggregated_df.withColumn(
        _CLOCK_COLUMN, F.timestamp_micros(_CLOCK_COLUMN)
    )
    return timestamped_df.withWatermark(_CLOCK_COLUMN, to_interval(watermark_delay))
