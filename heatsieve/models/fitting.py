"""Shared model fitting utilities."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[int], Result], count: int
) -> list[Result]:
    """Call `fit` with 0 to `count` - 1 concurrently, as one fit's short jobs leave cores idle."""
    with ThreadPoolExecutor(count) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), i) for i in range(count)
        ]
        return [future.result() for future in futures]


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], target: Column, alpha: float = 1e-3
) -> dict[str, float]:
    """Fit a ridge regression without an intercept and return the weight of each feature.

    The normal equations come from a single aggregation, so an expensive input is evaluated only
    once. All weights are zero if the input is empty.
    """
    columns = [*map(F.col, features), target]
    products = [
        F.zeroifnull(F.sum(left * right)) for left in columns[:-1] for right in columns
    ]
    count, *sums = train_df.agg(F.count("*"), *products).first()
    equations = np.reshape(sums, (len(features), len(columns))) / max(count, 1)
    weights = np.linalg.solve(
        equations[:, :-1] + alpha * np.eye(len(features)), equations[:, -1]
    )
    return dict(zip(features, weights.tolist()))
