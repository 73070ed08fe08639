"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from heatsieve import FolderTopic, device_windows, keep_readings, parse_records
from heatsieve.operators import summaries
from heatsieve.operators.countries import with_country_code
from heatsieve.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    salted_left_join,
)
from tests.support.builders import make_dataframe
from tests.support.compare import collect_tuples
from tests.support.plans import get_physical_plan, settings


@pytest.fixture
def topic_readings(spark, datasets):
    topic = FolderTopic(str(datasets / "sf0.001" / "raw_events.parquet"))
    return keep_readings(parse_records(topic.read(spark)))


def test_windows_read_one_column_parse_once_and_shuffle_partial_aggregates_once(
    spark, topic_readings
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(device_windows(topic_readings))
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert plan.count("from_json(StructField(device_id") == 1
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_avg")
    assert "Python" not in plan


def test_device_ranking_applies_partial_top_k_before_shuffle(topic_readings):
    assert "3, Partial" in get_physical_plan(
        summaries.rank_hottest_devices_by_day(topic_readings)
    )


def test_aqe_splits_skewed_partition_when_lookup_is_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    )
    skewed_df = spark.range(150_000, numPartitions=8).select(
        join_key, F.sha1(F.hex("id")).alias("load")
    )
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").agg(F.max("load"), F.max("count"))
        aggregated_df.collect()
        assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize("only_hot_keys", [True, False])
def test_salting_spreads_duplicate_rows_across_partitions_without_aqe(
    spark, only_hot_keys
):
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=16).select(join_key)
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    with settings(spark, no_aqe_conf):
        hot_keys = (
            find_hot_keys(skewed_df, ["key"], hot_rows=1000) if only_hot_keys else None
        )
        joined_df = salted_left_join(skewed_df, lookup_df, ["key"], hot_keys)
        by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy(
            "task"
        )
        _, partition_sizes, match_counts = zip(
            *collect_tuples(by_partition.agg(F.count("*"), F.count("found")))
        )
    assert (sum(partition_sizes), sum(match_counts)) == (30_000, 10_000 + 66)
    assert max(partition_sizes) < 3000


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_respects_row_limit_without_dropping_rows(spark, size, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(
            spark.range(99), broadcast_if_small(spark.range(size), max_rows=10), ["id"]
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(joined_df),
            joined_df.count(),
        ) == (is_broadcast, size)


def test_few_rows_with_large_payloads_are_not_broadcast(spark):
    large_payload_df = spark.range(40).withColumn("load", F.repeat(F.hex("id"), 10**6))
    assert "FileScan" in get_physical_plan(broadcast_if_small(large_payload_df))


def test_country_spellings_are_broadcast_without_explode(spark, topic_readings):
    spellings_df = make_dataframe(
        spark, [("France", "FR")], "spelling string, country_code string"
    )
    plan = get_physical_plan(with_country_code(topic_readings, spellings_df))
    assert "BroadcastExchange" in plan and "explode" not in plan
