"""Helpers for joins and aggregations on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.storage.scratch import materialize

SALT_BUCKETS = 256

# A group with more rows than this is worth splitting over several tasks.
HOT_KEY_THRESHOLD = 50_000

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20

_SAMPLES_PER_HOT_KEY = 50


def with_salt(df: DataFrame) -> DataFrame:
    """Add the salt column `lane`, constant per partition to keep map-side aggregation effective."""
    return df.withColumn("lane", F.spark_partition_id() % SALT_BUCKETS)


def probes(df: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Sample just enough rows to detect hot keys, each representing `weight` input rows.

    As in Spark's range partitioning, the sample only determines how work is distributed. Every row
    is still processed, and results do not depend on the sample.
    """
    weight = max(1, hot_rows // _SAMPLES_PER_HOT_KEY)
    return df.filter(F.rand(seed=0) * weight < 1).withColumn("weight", F.lit(weight))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the keys whose estimated row count exceeds `hot_rows`."""
    counts_df = probes(df, hot_rows).groupBy(*keys).agg(F.sum("weight").alias("rows"))
    return broadcast_if_small(counts_df.filter(F.col("rows") > hot_rows).drop("rows"))


def is_broadcastable(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether a materialized or cached DataFrame fits the broadcast row and byte limits."""
    size_bytes = F.zeroifnull(F.sum(F.octet_length(F.struct("*").cast("string"))))
    return df.agg(
        (F.count("*") <= max_rows) & (size_bytes <= MAX_BROADCAST_BYTES)
    ).first()[0]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly materialize `df` and add a broadcast hint if it is small enough."""
    materialized_df = materialize(df, "join-side")
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df, max_rows)
        else materialized_df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with at most one row per key, preserving skew join optimization.

    Spark broadcasts the lookup table if it is small; otherwise adaptive query execution (AQE)
    splits skewed partitions. AQE does not split a join that shares its shuffle with an aggregation
    on the same keys, which typically precedes or follows a lookup join. Also joining on a hash of
    the keys gives the join its own shuffle and a cheap leading sort key.
    """
    key_hash = F.xxhash64(*join_keys)
    hashed_df = df.withColumn("_key_hash", key_hash)
    hashed_lookup_df = lookup_df.withColumn("_key_hash", key_hash)
    return hashed_df.join(hashed_lookup_df, ["_key_hash", *join_keys], how).drop(
        "_key_hash"
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Run a left `lookup_join`, salting the keys in `hot_keys_df`, or all keys if it is omitted.

    Use this for skew that AQE would miss: in stateful streams, where AQE is disabled, and from
    duplicate rows, which compress too well to be detected by partition size.
    """

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        if hot_keys_df is None:
            return side_df.withColumn("lanes", F.lit(SALT_BUCKETS))
        return lookup_join(
            side_df,
            hot_keys_df.withColumn("lanes", F.lit(SALT_BUCKETS)),
            join_keys,
            "left",
        ).fillna(1, "lanes")

    salt_count = F.col("lanes")
    salted_df = with_salt(with_salt_count(df)).withColumn(
        "lane", F.col("lane") % salt_count
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return lookup_join(
        salted_df.drop("lanes"),
        replicated_df.drop("lanes"),
        [*join_keys, "lane"],
        "left",
    ).drop("lane")


def join_static_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a batch or stream to a snapshot of `summary_df`: broadcast if small, else salted."""
    snapshot_df = materialize(summary_df, "join-side")
    if is_broadcastable(snapshot_df):
        return lookup_join(df, F.broadcast(snapshot_df), join_keys, "left")
    return salted_left_join(df, snapshot_df, join_keys)
