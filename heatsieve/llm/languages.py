"""Language identification by lowest cross-entropy under character models, with outlier rejection.

Every text has a closest language, so its cross-entropy must also be typical of that language. The
typical range is calibrated on labelled texts held out from the calibration models: their mean
cross-entropy, and a standard deviation that decreases with text length. By Cantelli's inequality,
at most `1 / (1 + z * z)` of a language's texts lie `z` standard deviations above the mean,
regardless of their distribution. That bound is the score. It is loose for real texts and would
accept similar languages on its own, so a text is also rejected if it exceeds the empirical upper
quantile of the calibration texts by a margin.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.llm.documents import text_bytes, unique_column_name, with_struct_fields
from heatsieve.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    fit_models,
)
from heatsieve.llm.stages import decode_utf8_texts, stored, limit_arrow_batch_size

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_NUM_FOLDS = 8
_MIN_CALIBRATION_TEXTS = 5

# Minimum per-character standard deviation in bits, and the text length beyond which topic and
# style outweigh sampling noise, so that the standard deviation levels off.
_MIN_STDDEV = 2.0
_STYLE_LENGTH = 500

# Standard deviations allowed above the quantile, which a small calibration set underestimates.
_THRESHOLD_MARGIN = 3.0
_BINS_PER_STDDEV = 16

# Calibration texts this many standard deviations above the median are assumed to mix languages.
_OUTLIER_FENCE = 6.0
_MAD_TO_STDDEV = 1.4826

Histogram = Sequence[tuple[float, int]]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with the mean and standard deviation of bits per character.

    `excesses` holds each language's histogram of calibration z-scores, clipped below at 0.
    """

    order: int
    languages: Sequence[str] = ()
    models: Sequence[CharacterModel] = ()
    means: Sequence[float] = ()
    spreads: Sequence[float] = ()
    excesses: Sequence[Histogram] = ()


def train_language_identifier(
    labelled: DataFrame, order: int = 4, max_grams: int | None = None
) -> LanguageIdentifier:
    """Train an identifier on the full `text` and `lang` of every row, ignoring other columns.

    Rows with a null `lang` or no letters are skipped, and empty input returns an identifier with no
    languages. Models are collected to the driver and later sent to the executors. They keep every
    n-gram by default; set `max_grams` to prune them. A language with too few texts to calibrate
    (fewer than about forty) never rejects a text.
    """
    valid_docs = labelled.filter(F.col("lang").isNotNull())
    distinct_langs = valid_docs.select("lang").distinct().limit(_MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in distinct_langs.collect())
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not languages:
        return LanguageIdentifier(order)

    n = len(languages)
    lang_id = F.array_position(F.lit(languages), F.col("lang")) - 1
    is_holdout = F.pmod(F.xxhash64("text"), _NUM_FOLDS) == 0
    by_fold = valid_docs.select(
        (lang_id + n * is_holdout.cast("int")).alias("model"), text_bytes()
    )
    counts = stored(count_ngrams(by_fold, order), "gram-counts")
    train_counts = counts.filter(F.col("model") < n)
    full_counts = counts.groupBy(F.col("model") % n + n, "gram").agg(F.sum("count"))
    models = fit_models(train_counts.union(full_counts), 2 * n, order, max_grams)

    holdout = valid_docs.filter(is_holdout).select(
        lang_id.cast("int").alias("language"), "text"
    )
    profiles = zip(languages, models[n:], *_calibrate(holdout, models[:n], order))
    trained = [
        profile for profile, model in zip(profiles, models[n:]) if not model.is_uniform
    ]
    return LanguageIdentifier(order, *map(list, zip(*trained)))


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, false_rejection_rate: float = 0.002
) -> DataFrame:
    """Add `lang_pred`, its `cross_entropy` in bits per character, `score` and `rejected`.

    Only `text` is read, and it is never truncated. A text is rejected if its score is below
    `false_rejection_rate`, or if it is more than three standard deviations above the
    `1 - false_rejection_rate` quantile of the calibration texts. Rejected texts still get the
    closest language, with ties broken by name. A text that is null, empty or has no letters is
    labelled `und`, scores 0 and is rejected, as is every text if the identifier has no languages.
    Duplicate rows get the same result, empty input returns no rows, and existing columns with the
    output names are overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    temp_col = unique_column_name(docs, "_measured")
    metrics = F.col(temp_col)
    is_scorable = (metrics.characters > 0) & (F.size(metrics.entropies) > 0)
    entropy = F.when(is_scorable, F.array_min(metrics.entropies))
    best_index = (F.array_position(metrics.entropies, entropy) - 1).cast("int")

    def lookup_best(values: Sequence, element_type: str) -> Column:
        return F.get(F.lit(list(values)).cast(f"array<{element_type}>"), best_index)

    mean = lookup_best(identifier.means, "double")
    stddev = lookup_best(identifier.spreads, "double")
    z_score = _clipped_z_score(
        entropy, mean, stddev, _effective_length(metrics.characters)
    )
    threshold = lookup_best(
        _compute_thresholds(identifier.excesses, false_rejection_rate), "double"
    )
    score = F.when(is_scorable, F.round(1 / (1 + z_score * z_score), 9)).otherwise(0.0)
    output_cols = {
        "lang_pred": F.coalesce(
            lookup_best(identifier.languages, "string"), F.lit(UNDETERMINED)
        ),
        "cross_entropy": entropy,
        "score": score,
        "rejected": ~is_scorable
        | (score < false_rejection_rate)
        | (z_score > threshold),
    }
    metrics_struct = F.struct(
        _score_text(identifier.models, identifier.order).alias(temp_col)
    )
    return (
        with_struct_fields(docs, metrics_struct, [temp_col])
        .withColumns(output_cols)
        .drop(temp_col)
    )


def drop_rejected_languages(
    docs: DataFrame, identifier: LanguageIdentifier, false_rejection_rate: float = 0.002
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, with all their columns unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    accepted = identify_languages(packed, identifier, false_rejection_rate).filter(
        "not rejected"
    )
    return accepted.select("row.*")


def _score_text(models: Sequence[CharacterModel], order: int) -> Column:
    @F.arrow_udf("characters long, entropies array<double>")
    def score_batch(texts: pa.Array) -> pa.Array:
        char_counts, entropies = compute_cross_entropies(
            decode_utf8_texts(texts), models, order
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(models)
        fields = [
            pa.array(char_counts),
            pa.ListArray.from_arrays(offsets, entropies.ravel()),
        ]
        return pa.StructArray.from_arrays(fields, ["characters", "entropies"])

    return score_batch(text_bytes())


def _effective_length(char_count: Column) -> Column:
    """Return a text's effective sample size, in independent characters."""
    return char_count * _STYLE_LENGTH / (char_count + _STYLE_LENGTH)


def _clipped_z_score(
    entropy: Column, mean: Column, stddev: Column, weight: Column
) -> Column:
    """Return the length-adjusted z-score of a text's cross-entropy, clipped below at 0."""
    return F.greatest((entropy - mean) / (stddev / F.sqrt(weight)), F.lit(0))


def _compute_thresholds(
    histograms: Sequence[Histogram], false_rejection_rate: float
) -> list[float]:
    """Compute per-language thresholds, using the pooled threshold as a floor for small samples.

    A rate of 1 in 500 cannot be estimated from a dozen texts. Z-scores are standardized, so they
    can be pooled across languages.
    """
    pooled = _compute_threshold(
        [bucket for hist in histograms for bucket in hist], false_rejection_rate
    )
    thresholds = []
    for hist in histograms:
        is_small_sample = sum(count for _, count in hist) * false_rejection_rate < 1
        thresholds.append(
            max(
                _compute_threshold(hist, false_rejection_rate),
                pooled if is_small_sample else 0,
            )
        )
    return thresholds


def _compute_threshold(histogram: Histogram, false_rejection_rate: float) -> float:
    """Return the `1 - false_rejection_rate` quantile of the calibration z-scores plus a margin."""
    if not histogram or false_rejection_rate <= 0:
        return math.inf
    z_scores, counts = zip(*histogram)
    quantile = np.quantile(
        z_scores, 1 - false_rejection_rate, weights=counts, method="inverted_cdf"
    )
    return float(quantile) + _THRESHOLD_MARGIN


def _drop_outliers(scored: DataFrame) -> DataFrame:
    """Drop high-entropy outliers per language, so one mislabelled text cannot set the threshold."""

    def with_median(df: DataFrame, value: Column, col_name: str) -> DataFrame:
        # Round to limit the number of distinct values the exact median has to count.
        medians = df.groupBy("language").agg(
            F.median(F.round(value, 2)).alias(col_name)
        )
        return df.join(F.broadcast(medians), "language")

    deviation = (F.col("entropy") - F.col("centre")) * F.sqrt("weight")
    stddev = F.greatest(F.col("usual") * _MAD_TO_STDDEV, F.lit(_MIN_STDDEV))
    centred = with_median(scored, F.col("entropy"), "centre")
    return with_median(centred, F.abs(deviation), "usual").filter(
        deviation <= _OUTLIER_FENCE * stddev
    )


def _calibrate(
    holdout: DataFrame, models: Sequence[CharacterModel], order: int
) -> tuple[list[float], list[float], list[Histogram]]:
    """Compute each language's weighted mean entropy, standard deviation and z-score histogram.

    Held-out texts are deduplicated and scored under the model of their own language.
    """
    scored = with_struct_fields(
        holdout, _score_text(models, order), ["characters", "entropies"]
    ).select(
        "language",
        F.xxhash64("text").alias("digest"),
        F.get("entropies", F.col("language")).alias("entropy"),
        _effective_length(F.col("characters")).alias("weight"),
    )
    scored = stored(scored.distinct().drop("digest"), "calibration")
    scored = stored(_drop_outliers(scored.filter("weight > 0")), "ordinary")
    weight = F.col("weight")
    entropy = F.col("entropy")
    mean = F.try_divide(F.sum(weight * entropy), F.sum(weight))
    variance = F.avg(weight * entropy * entropy) - F.avg(weight) * mean * mean
    moments = scored.groupBy("language").agg(mean, variance, F.count_if(weight > 0))
    means = [math.inf] * len(models)
    stddevs = [_MIN_STDDEV] * len(models)
    for lang_id, lang_mean, lang_variance, count in moments.collect():
        if count >= _MIN_CALIBRATION_TEXTS:
            means[lang_id] = lang_mean
            stddevs[lang_id] = math.sqrt(max(lang_variance, _MIN_STDDEV**2))

    lang_stats = (
        F.get(F.lit(values), F.col("language")) for values in (means, stddevs)
    )
    z_bins = (
        F.ceil(_clipped_z_score(entropy, *lang_stats, weight) * _BINS_PER_STDDEV)
        / _BINS_PER_STDDEV
    )
    histograms = [[] for _ in models]
    for lang_id, z_bin, count in sorted(
        scored.groupBy("language", z_bins).count().collect()
    ):
        histograms[lang_id].append((z_bin, count))
    return means, stddevs, histograms
