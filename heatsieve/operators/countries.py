"""Normalization and analysis of the free-text country field sent by devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.functions.text import normalize_spelling
from heatsieve.operators.components import connected_components
from heatsieve.operators.sequences import with_time_slices, runs
from heatsieve.operators.skew import lookup_join, join_static_summary
from heatsieve.operators.typos import find_typo_edges
from heatsieve.rules import ALLOWED_COUNTRIES
from heatsieve.storage.scratch import materialize

UNKNOWN_COUNTRY = "unknown"


def with_allowed_flag(
    readings: DataFrame, allowed: Sequence[str] = ALLOWED_COUNTRIES
) -> DataFrame:
    """Add `allowed`: whether the country exactly matches an allowlist entry."""
    return readings.withColumn("allowed", F.col("country").isin(*allowed))


def with_country_code(readings: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add `country_code` from the spellings lookup table, or null if there is no match.

    Matching ignores case and padding. If a normalized spelling maps to several codes, the smallest
    is used. Streaming readings are supported, but the lookup table is read once, so a stream picks
    up changes to it only after a restart.
    """
    codes = spellings.groupBy(
        normalize_spelling(F.col("spelling")).alias("folded")
    ).agg(F.min("country_code").alias("country_code"))
    normalized = readings.withColumn("folded", normalize_spelling(F.col("country")))
    return join_static_summary(normalized, codes, ["folded"]).drop("folded")


def build_country_history(readings: DataFrame, spellings: DataFrame) -> DataFrame:
    """Build each device's SCD Type 2 country code history; the current row has null `valid_to`."""
    matched = with_country_code(readings, spellings).filter(
        F.col("country_code").isNotNull()
    )
    keys = ("device_id", "event_timestamp")
    points = matched.groupBy(*keys).agg(F.min("country_code").alias("country_code"))
    return runs(with_time_slices(points, *keys), *keys, "country_code").select(
        "device_id",
        "country_code",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
    )


def cluster_spellings(readings: DataFrame, min_length: int = 5) -> DataFrame:
    """Return each normalized spelling with its typo cluster's size and most frequent spelling.

    Spellings shorter than `min_length` remain singletons to avoid false matches such as "iran"
    and "iraq".
    """
    counts = readings.groupBy(
        normalize_spelling(F.col("country")).alias("spelling")
    ).agg(F.count("*").alias("event_count"))
    spellings = materialize(
        counts.withColumn("id", F.monotonically_increasing_id()), "spellings"
    )
    candidates = spellings.filter(F.length("spelling") >= min_length)
    edges = find_typo_edges(candidates.select("id", F.col("spelling").alias("text")))
    roots = connected_components(edges).withColumnRenamed("node", "id")
    members = spellings.join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    clusters = members.groupBy("root").agg(
        F.count("*").alias("cluster_size"),
        F.min_by("spelling", F.struct(-F.col("event_count"), "spelling")).alias(
            "canonical"
        ),
    )
    return lookup_join(members, clusters, ["root"]).select(
        "spelling", "event_count", "cluster_size", "canonical"
    )
