"""A rule-based URL filter that falls back to gradient-boosted trees on lexical features.

Feature extraction, training and prediction all run in the JVM, and classification needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.llm.stages import stored
from heatsieve.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_affixes,
    longest_matching_rule,
    extract_host,
    lexical_features,
    extract_path,
)

# Minimum examples per affix, also used as the pseudocount to smooth block rates towards the mean.
_MIN_SUPPORT = 5
_EXAMPLES_PER_TASK = 25_000


@dataclass(frozen=True)
class BoostingConfig:
    """Training parameters. At most `max_examples` distinct URLs are used, sampled by hash."""

    trees: int = 15
    depth: int = 3
    step: float = 0.3
    max_examples: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class UrlClassifier:
    """A trained GBT model and its affix statistics, which have no more rows than the training set."""

    trees: GBTClassificationModel | None
    statistics: DataFrame
    block_rate: float


def label_by_host_words(df: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    """Label each `url` as `blocked` if any word of its host is in the lowercase `blocked_words`.

    These are weak labels for bootstrapping. The words are not model features, so what the model
    learns generalizes to URLs that the word list would miss.
    """
    host_words = F.split(extract_host(F.col("url")), "[^a-z]+")
    return df.select(
        "url", F.arrays_overlap(host_words, F.lit(list(blocked_words))).alias("blocked")
    )


def train_url_classifier(
    labelled_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlClassifier:
    """Train a classifier on the `url` and boolean `blocked` columns; other columns are ignored.

    Rows with a null in either column are dropped. URLs are deduplicated by majority vote, with ties
    labelled as blocked. If there are no training examples, every URL gets probability 0.
    """
    votes = (
        labelled_df.select("url", F.col("blocked").cast("double"))
        .dropna()
        .groupBy("url")
    )
    distinct_urls = stored(
        votes.agg(F.round(F.avg("blocked")).alias("label")), "labelled-urls"
    )
    examples = stored(
        _parse_urls(_sample_urls(distinct_urls, config), "label"), "url-examples"
    )
    num_examples, block_rate = examples.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    statistics = stored(_compute_affix_statistics(examples, block_rate), "affixes")
    if not num_examples:
        return UrlClassifier(None, statistics, block_rate)
    estimator = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.step,
        seed=config.seed,
    )
    repartitioned = examples.repartition(1 + num_examples // _EXAMPLES_PER_TASK)
    features = _with_features(repartitioned, statistics, block_rate).select(
        "features", "label"
    )
    return UrlClassifier(
        estimator.fit(stored(features, "url-features")), statistics, block_rate
    )


def classify_urls(
    df: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` for each row's `url`.

    The longest matching rule sets the verdict, with ties going to the first listed. If no rule
    matches, `rule` is null and the URL is blocked if its probability is strictly above `threshold`.

    URLs that are null, empty or missing `://` get an empty host and path and are classified
    normally. There is no length limit. Duplicate rows get the same result, and empty input returns
    no rows. Existing columns with the same names as the added ones are replaced.
    """
    parsed = _parse_urls(df, F.struct("*").alias("row"))
    if classifier.trees is None:
        scored, probability = parsed, F.lit(0.0)
    else:
        features = _with_features(parsed, classifier.statistics, classifier.block_rate)
        scored = classifier.trees.transform(features)
        probability = vector_to_array(F.col("probability"))[1]
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        rule.verdict, F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": verdict,
        "block_probability": probability,
    }
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in df.drop(*added_cols).columns
    )
    return scored.select(
        *passthrough_cols, *(value.alias(name) for name, value in added_cols.items())
    )


def _parse_urls(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    url_cols = (
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    return df.select(*url_cols, *extra_cols)


def _sample_urls(distinct_urls: DataFrame, config: BoostingConfig) -> DataFrame:
    """Sample the URLs with the lowest hashes. A loose pre-filter keeps the sort small."""
    url_hash = F.xxhash64("url", F.lit(config.seed))
    fraction = (2 * config.max_examples + 100) / max(distinct_urls.count(), 1)
    candidates = distinct_urls.filter(url_hash / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(url_hash, "url").limit(config.max_examples)


def _affix_keys() -> dict[str, Column]:
    affixes = extract_affixes(F.col("host"), F.col("path"))
    return {kind: F.xxhash64(F.lit(kind), affix) for kind, affix in affixes.items()}


def _compute_affix_statistics(examples: DataFrame, block_rate: float) -> DataFrame:
    keys = examples.select(
        F.explode(F.array(*_affix_keys().values())).alias("key"), "label"
    )
    smoothed_rate = (F.sum("label") + _MIN_SUPPORT * block_rate) / (
        F.count("*") + _MIN_SUPPORT
    )
    statistics = keys.groupBy("key").agg(
        F.count("*").alias("urls"), smoothed_rate.alias("rate")
    )
    return statistics.filter(F.col("urls") >= _MIN_SUPPORT)


def _with_features(
    parsed: DataFrame, statistics: DataFrame, block_rate: float
) -> DataFrame:
    feature_cols = list(
        lexical_features(F.col("url"), F.col("host"), F.col("path")).values()
    )
    for kind, key in _affix_keys().items():
        lookup_df = F.broadcast(statistics.toDF(kind, f"{kind}_urls", f"{kind}_rate"))
        parsed = parsed.join(lookup_df, key == F.col(kind), "left")
        feature_cols.append(F.coalesce(f"{kind}_urls", F.lit(0)))
        feature_cols.append(F.coalesce(f"{kind}_rate", F.lit(block_rate)))
    return parsed.withColumn("features", array_to_vector(F.array(*feature_cols)))
