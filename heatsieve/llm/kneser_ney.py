"""Interpolated Kneser-Ney character models, counted in Spark and stored in sorted hash arrays."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatsieve.llm.char_grams import hash_ngrams, extract_ngrams
from heatsieve.llm.stages import decode_utf8_texts, stored, limit_arrow_batch_size

# Base probability that the model backs off to for an unseen character.
_UNIFORM_PROBABILITY = 2.0**-16


class SortedHashMap:
    """A map from 64-bit hashes to numbers, stored as parallel arrays sorted by hash."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float) -> None:
        order = np.argsort(hashes)
        # Append the maximum hash as a sentinel to avoid a bounds check on lookup.
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], default)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._hashes, hashes)
        return self._values[np.where(self._hashes[indices] == hashes, indices, -1)]


class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each n-gram length."""

    def __init__(self) -> None:
        self._levels: dict[int, tuple[SortedHashMap, SortedHashMap]] = {}

    @property
    def is_uniform(self) -> bool:
        """Whether the model has no fitted levels."""
        return not self._levels

    def add_level(self, ngrams: np.ndarray, probabilities: np.ndarray) -> None:
        """Add all n-grams of one length, given as rows of code points."""
        contexts, context_ids = np.unique(
            hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        backoffs = np.maximum(
            1 - np.bincount(context_ids, probabilities), np.finfo(float).eps
        )
        self._levels[ngrams.shape[1]] = (
            SortedHashMap(hash_ngrams(ngrams), probabilities, default=0.0),
            SortedHashMap(contexts, backoffs, default=1.0),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        prob = np.full(len(ngrams), _UNIFORM_PROBABILITY)
        for length, (discounted, backoffs) in sorted(self._levels.items()):
            suffix = ngrams[:, -length:]
            prob = (
                discounted[hash_ngrams(suffix)]
                + backoffs[hash_ngrams(suffix[:, :-1])] * prob
            )
        return -np.log2(prob)


def compute_cross_entropies(
    texts: Sequence[str], models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's scored character count and its bits per character under each model."""
    char_counts = np.zeros(len(texts), np.int64)
    bits = np.zeros((len(texts), len(models)))
    for ngrams in extract_ngrams(texts, order):
        np.add.at(
            char_counts,
            ngrams.owners,
            np.diff(ngrams.starts, append=len(ngrams.sequence)),
        )
        for model_bits, model in zip(bits.T, models):
            surprisals = model.bits(ngrams.distinct).take(ngrams.sequence)
            np.add.at(
                model_bits, ngrams.owners, np.add.reduceat(surprisals, ngrams.starts)
            )
    return char_counts, bits / np.maximum(char_counts, 1)[:, None]


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return a `count` per `model` and `gram`, given an integer `model` and a binary `text`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_model = defaultdict(list)
            for model_id, text in zip(
                batch["model"].to_pylist(), decode_utf8_texts(batch["text"])
            ):
                texts_by_model[model_id].append(text)
            for model_id, model_texts in texts_by_model.items():
                for ngrams in extract_ngrams(model_texts, order):
                    strings = ngrams.distinct.view(f"<U{order}").ravel()
                    columns = (
                        np.full(len(strings), model_id),
                        strings,
                        np.bincount(ngrams.sequence),
                    )
                    yield pa.record_batch(list(columns), ["model", "gram", "count"])

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(
        count_partition, "model long, gram string, count long"
    )
    return partial_counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def fit_models(
    counts: DataFrame, num_models: int, order: int, max_grams: int | None = None
) -> list[CharacterModel]:
    """Fit the models, indexed from 0, keeping at most `max_grams` n-grams in total if it is set.

    If a model level exceeds its share of that limit, its rarest n-grams are pruned and their
    probability mass goes to the next lower order, so each model still sums to one. A model with no
    counts is uniform.
    """
    levels = [counts]
    while len(levels) < order:
        suffix = F.substring("gram", 2, order).alias("gram")
        levels.append(levels[-1].groupBy("model", suffix).count())
    ngrams = stored(reduce(DataFrame.union, levels), "grams").withColumns(
        {"length": F.length("gram"), "context": F.left("gram", F.length("gram") - 1)}
    )
    totals = ngrams.groupBy("model", "context").agg(F.sum("count").alias("total"))
    max_per_level = math.inf if max_grams is None else max_grams // (num_models * order)
    level_params = F.broadcast(_compute_level_params(ngrams, max_per_level))
    retained = ngrams.join(level_params, ["model", "length"]).where(
        "count >= least_count"
    )
    prob = ((F.col("count") - F.col("discount")) / F.col("total")).alias("probability")
    probs_df = retained.join(totals, ["model", "context"]).select(
        "model", "length", "gram", prob
    )

    models = [CharacterModel() for _ in range(num_models)]
    probs_pdf = probs_df.toArrow().sort_by("gram").to_pandas()
    for (model_id, length), level in probs_pdf.groupby(["model", "length"]):
        code_points = (
            level["gram"].to_numpy(f"<U{length}").view(np.uint32).reshape(-1, length)
        )
        models[model_id].add_level(code_points, level["probability"].to_numpy())
    return models


def _compute_level_params(ngrams: DataFrame, max_per_level: float) -> DataFrame:
    """Compute Ney's `discount` and the pruning threshold `least_count` per model and length."""
    count = F.col("count")
    count_bucket = F.pow(F.lit(2), F.length(F.bin(count)) - 1).alias("octave")
    histogram = ngrams.groupBy("model", "length", count_bucket).agg(
        F.count("*").alias("grams"),
        F.count_if(count == 1).alias("once"),
        F.count_if(count == 2).alias("twice"),
    )
    by_count_desc = Window.partitionBy("model", "length").orderBy(F.desc("octave"))
    flagged = histogram.withColumn(
        "fits", F.sum("grams").over(by_count_desc) <= max_per_level
    )
    singletons = F.sum("once") + 1
    doubletons = F.sum("twice") + 1
    return flagged.groupBy("model", "length").agg(
        (singletons / (singletons + 2 * doubletons)).alias("discount"),
        F.min(F.when(F.col("fits"), F.col("octave"))).alias("least_count"),
    )
