"""Mix sources to target weights using Pareto order sampling. No Python code runs on the executors.

Each source's target is first filled deterministically with full copies of all its documents. The
remainder is sampled as in Rosén, "On sampling with probability proportional to size" (1997):
documents are ranked by their random odds divided by their inclusion odds, and selected in rank
order. The sample size is measured in words, the same unit as the targets.

Documents are never sorted by rank. Instead, a few histogram passes find each source's rank cutoff,
so even a source that holds a third of the corpus does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatsieve.llm.documents import (
    WORD_PATTERN,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from heatsieve.llm.stages import stored
from heatsieve.operators.skew import broadcast_if_small

WeightFunction = Callable[[Column], Column]

_NUM_RANKS = 2**48
_NUM_BINS = 256


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key `None` matches documents with a null source."""

    def get_weight(source: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(weights[name])) for name in weights
        )
        return F.coalesce(*cases, F.lit(float(default)))

    return get_weight


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(
            F.lit([float(weight) for weight in weights]), source_index % len(weights)
        )

    return get_weight


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling configuration for a source mixture.

    `weights` maps the column of distinct sources to their weights; a source with a non-positive
    weight is excluded. The total word budget is `volume` times the corpus word count. Each target is
    capped at `max_copies` times its source's size, and the excess is redistributed by weight. Within
    a source, the probability of an extra copy is proportional to document size to the power
    `size_bias`. If the document at the cutoff leaves the sample off by more than `tolerance` times
    the target, it is replaced by smaller documents later in the ranking, provided that this reduces
    the error.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_copies: int = 3
    size_bias: float = 1.0
    tolerance: float = 0.01
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "volume must not be negative, and max_copies must be at least 1"
            )


def allocate_copies(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies` for each row.

    A source's sampled word count is within half a document of its target. The random draw depends
    only on the seed and the row's id and text, so results are reproducible. Rows with the same rank,
    such as duplicates, are selected or skipped together and count as one document in that bound.

    A null source is treated like any other. Null or empty text has size 0 and gets only its source's
    full copies. Text is never truncated. Empty input returns no rows, and other columns are ignored.
    """
    units = stored(docs.select("doc_id", _lot(config).alias("lot")), "lots")
    unit, quota = F.col("lot"), F.col("quota")
    return units.join(
        _compute_quotas(units, config), unit.stratum == quota.stratum
    ).select(
        "doc_id",
        "lot.stratum.source",
        "lot.size",
        "quota.source_size",
        "quota.target",
        _copy_count(unit, quota).alias("copies"),
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row by its copy count from `allocate_copies`, preserving all columns."""
    unit_col, quota_col, copy_col = (
        unique_column_name(docs, name) for name in ("_lot", "_quota", "_copy")
    )
    quotas = _compute_quotas(
        stored(docs.select(_lot(config).alias("lot")), "lots"), config
    )
    with_units = with_struct_fields(
        docs, F.struct(_lot(config).alias(unit_col)), [unit_col]
    )
    joined = with_units.join(
        quotas.toDF(quota_col), F.col(unit_col).stratum == F.col(quota_col).stratum
    )
    copies = F.array_repeat(F.lit(0), _copy_count(F.col(unit_col), F.col(quota_col)))
    return joined.withColumn(copy_col, F.explode(copies)).drop(
        unit_col, quota_col, copy_col
    )


def _lot(config: MixtureConfig) -> Column:
    """Build a struct of a document's source, size, importance and uniform random draw."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    row_hash = F.xxhash64(F.lit(config.seed), F.col("doc_id").cast("long"), "text")
    return F.struct(
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("stratum"),
        size.alias("size"),
        (F.signum(size) * F.pow(F.greatest(size, F.lit(1)), config.size_bias)).alias(
            "importance"
        ),
        ((F.pmod(row_hash, _NUM_RANKS) + 0.5) / _NUM_RANKS).alias("draw"),
    )


def _sampling_rank(unit: Column, quota: Column) -> Column:
    """Scale `q / (1 + q)` to an integer rank, where `q` is random odds divided by inclusion odds."""
    probability = F.least(
        unit.importance * quota.chance_per_importance, F.lit(1 - 2**-20)
    )
    numerator = unit.draw * (1 - probability)
    denominator = probability * (1 - unit.draw)
    return F.floor(numerator / (numerator + denominator) * _NUM_RANKS)


def _copy_count(unit: Column, quota: Column) -> Column:
    rank = _sampling_rank(unit, quota)
    top_up = quota.top_up
    is_top_up = rank.between(top_up.low, top_up.high) & (unit.size <= top_up.largest)
    return quota.whole_copies + F.when(
        (rank <= quota.last_rank) | is_top_up, 1
    ).otherwise(0)


def _compute_quotas(units: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one `quota` struct per source, used to derive copy counts without a shuffle."""
    quota = F.col("quota")
    cutoff = F.col("cut")
    remaining = F.col("wanted")
    samples = _find_rank_cutoffs(
        units, _compute_remainders(units, config), F.lit(0), largest=quota.source_size
    )
    out_of_tolerance = samples.filter(F.col("miss") > config.tolerance * quota.target)
    top_ups = _find_rank_cutoffs(
        units, out_of_tolerance, cutoff + 1, largest=remaining
    ).select(
        "quota.stratum",
        F.col("miss").alias("new_miss"),
        F.col("last_rank").alias("high"),
    )
    reduces_error = F.col("new_miss") < F.col("miss")
    last_rank = F.when(reduces_error, cutoff - 1).otherwise(F.col("last_rank"))
    top_up = F.when(
        reduces_error,
        F.struct((cutoff + 1).alias("low"), "high", remaining.alias("largest")),
    )
    final_quota = quota.withField("last_rank", last_rank).withField("top_up", top_up)
    joined = samples.join(top_ups, quota.stratum == F.col("stratum"), "left")
    return broadcast_if_small(joined.select(final_quota.alias("quota")))


def _compute_remainders(units: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's `quota` of full copies and the remaining words to sample (`wanted`)."""
    unit = F.col("lot")
    sources = units.groupBy("lot.stratum").agg(
        F.sum(unit.size).alias("source_size"),
        # Sum as decimals so that the result does not depend on aggregation order.
        F.sum((unit.size * unit.importance).cast("decimal(38, 6)"))
        .cast("double")
        .alias("mass"),
    )
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    remainder = F.col("target") - F.floor(ratio) * F.col("source_size")
    quota = F.struct(
        "stratum",
        "source_size",
        "target",
        F.floor(ratio).cast("int").alias("whole_copies"),
        F.coalesce(F.try_divide(remainder, "mass"), F.lit(0)).alias(
            "chance_per_importance"
        ),
    )
    return _with_targets(sources, config).select(
        quota.alias("quota"), remainder.alias("wanted")
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add `target`: the source's weight times a shared water-filling level, capped at its limit.

    Sources reach their limits in order of limit-to-weight ratio. Capping the first k sources and
    distributing the rest by weight never overestimates the level, and is exact for the correct k.
    """
    limit = F.col("source_size").cast("double") * config.max_copies
    weight = F.col("weight")
    weighted = sources.withColumn(
        "weight", F.greatest(config.weights(F.col("stratum.source")), F.lit(0.0))
    )
    window = Window.orderBy(F.try_divide(limit, weight).asc_nulls_last(), "stratum")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    remaining_words = F.sum("source_size").over(
        full_window
    ) * config.volume - sum_preceding(limit)
    remaining_weight = F.sum(weight).over(full_window) - sum_preceding(weight)
    levels = weighted.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    level = F.coalesce(F.max("level").over(full_window), F.lit(0))
    return levels.withColumn("target", F.least(limit, level * weight))


def _find_rank_cutoffs(
    units: DataFrame, remainders: DataFrame, first_rank: Column, largest: Column
) -> DataFrame:
    """Find the rank at which each source's cumulative word count reaches its remainder.

    Only documents of at most `largest` words count. Returns the `quota`, the cutoff rank (`cut`),
    the words still needed just before it (`wanted`), the `last_rank` to include to minimize the
    error, and that error in words (`miss`).
    """
    initial_state = {
        "low": first_rank,
        "high": F.lit(_NUM_RANKS + 2),
        "largest": largest,
        "words": F.lit(0),
    }
    ranges = broadcast_if_small(remainders.withColumns(initial_state))
    while not ranges.filter("low < high").isEmpty():
        ranges = broadcast_if_small(_narrow_rank_ranges(units, ranges))
    cutoff = F.col("low")
    remaining = F.col("wanted")
    surplus = F.abs(F.col("words") - F.col("wanted"))
    return ranges.select(
        "quota",
        cutoff.alias("cut"),
        remaining,
        F.when(surplus < remaining, cutoff).otherwise(cutoff - 1).alias("last_rank"),
        F.least(surplus, remaining).alias("miss"),
    )


def _narrow_rank_ranges(units: DataFrame, ranges: DataFrame) -> DataFrame:
    """Narrow each source's rank range to the bin where the cumulative word count reaches `wanted`."""
    unit = F.col("lot")
    quota = F.col("quota")
    rank = F.col("rank")
    low, high = F.col("low"), F.col("high")
    ranked = units.join(ranges, unit.stratum == quota.stratum).withColumn(
        "rank", _sampling_rank(unit, quota)
    )
    bins = (
        ranked.filter(rank.between(low, high) & (unit.size <= F.col("largest")))
        .withColumn("bin", F.floor((rank - low) * _NUM_BINS / (high - low + 1)))
        .groupBy("quota", "wanted", "largest", "bin")
        .agg(
            F.min(rank).alias("low"),
            F.max(rank).alias("high"),
            F.sum(unit.size).alias("words"),
        )
    )
    bin_window = Window.partitionBy("quota.stratum").orderBy("bin")
    with_remaining = bins.withColumn(
        "left", F.col("wanted") - F.sum("words").over(bin_window)
    )
    is_needed = F.lag("left", default=1).over(bin_window) > 0
    is_filled_or_last = (F.col("left") <= 0) | F.lead("bin").over(bin_window).isNull()
    cutoff_bins = with_remaining.withColumn(
        "last", is_needed & is_filled_or_last
    ).filter("last")
    remaining = (F.col("left") + F.col("words")).alias("wanted")
    return cutoff_bins.select("quota", "low", "high", remaining, "largest", "words")
