"""Topic completeness checks and partition load metrics."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heatsieve.functions.text import digest, strip
from heatsieve.functions.times import HOUR, period_start
from heatsieve.operators.skew import find_hot_keys, salted_left_join
from heatsieve.operators.windows import TRIGGER_INTERVAL


def find_offset_gaps(records_df: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find all missing offset ranges between consecutive records of each topic partition.

    Each partition is split into blocks of 2**`block_bits` offsets that are searched in parallel.
    Each block is then reduced to the span from its first to its last record, and the search repeats
    on those spans, so even the largest partition leaves few spans for the final pass.
    """
    spans_df = records_df.select(
        "msg_partition",
        F.col("msg_offset").alias("first"),
        F.col("msg_offset").alias("last"),
        F.col("arrived_at").alias("first_at"),
        F.col("arrived_at").alias("last_at"),
    )
    gap_dfs = []
    for bits in (block_bits, 2 * block_bits):
        block_keys = ["msg_partition", F.shiftright("first", bits)]
        gap_dfs.append(
            _find_gaps_between_spans(spans_df, Window.partitionBy(*block_keys))
        )
        spans_df = spans_df.groupBy(*block_keys).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min_by("first_at", "first").alias("first_at"),
            F.max_by("last_at", "last").alias("last_at"),
        )
    gap_dfs.append(
        _find_gaps_between_spans(spans_df, Window.partitionBy("msg_partition"))
    )
    return reduce(DataFrame.unionByName, gap_dfs)


def compute_partition_load(
    records_df: DataFrame, trigger: timedelta = TRIGGER_INTERVAL
) -> DataFrame:
    """Compute volume, peak records per trigger and traffic share by partition and arrival hour."""
    size_bytes = F.zeroifnull(F.octet_length("msg_value")).cast("long")
    trigger_load_df = records_df.groupBy(
        "msg_partition", period_start("arrived_at", trigger).alias("slot")
    ).agg(
        F.count("*").alias("records"),
        F.sum(size_bytes).alias("bytes"),
        F.max(size_bytes).alias("largest"),
    )
    hourly_load_df = trigger_load_df.groupBy(
        "msg_partition", period_start("slot", HOUR).alias("arrival_hour")
    ).agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("byte_count"),
        F.max("largest").alias("max_bytes"),
        F.max("records").alias("peak_records"),
    )
    hourly_total = F.sum("record_count").over(Window.partitionBy("arrival_hour"))
    return hourly_load_df.withColumn("hour_share", F.col("record_count") / hourly_total)


def reconcile_files(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count the lines in each file that are blank, found on the topic, or missing from it."""
    message = F.col("message")
    source_df = lines_df.withColumn("message", strip(F.col("line_text"))).select(
        "file_id",
        "line_no",
        (message == "").alias("blank"),
        digest(message).alias("digest"),
    )
    topic_digests_df = records_df.filter(F.length("msg_value") > 0).select(
        digest(F.col("msg_value")).alias("digest")
    )
    lookup_df = topic_digests_df.distinct().withColumn("found", F.lit(True))
    joined_df = salted_left_join(
        source_df, lookup_df, ["digest"], find_hot_keys(source_df, ["digest"])
    )
    is_missing = ~F.col("blank") & F.col("found").isNull()
    return joined_df.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.count_if("blank").alias("blank_count"),
        F.count("found").alias("found_count"),
        F.count_if(is_missing).alias("missing_count"),
        F.min(F.when(is_missing, F.col("line_no"))).alias("first_missing_line"),
    )


def _find_gaps_between_spans(spans_df: DataFrame, window: WindowSpec) -> DataFrame:
    ordered_window = window.orderBy("first")
    previous_offset = F.lag("last").over(ordered_window)
    return spans_df.select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (F.col("first") - 1).alias("last_missing"),
        (F.col("first") - previous_offset - 1).alias("missing_count"),
        F.lag("last_at").over(ordered_window).alias("before_at"),
        F.col("first_at").alias("after_at"),
    ).filter(F.col("missing_count") > 0)
