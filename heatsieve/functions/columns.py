"""General helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per Spark session. Its arguments must be hashable.

    Every operator in an expression requires several JVM calls, so building a large expression can
    take longer than running a small query.
    """

    @lru_cache(maxsize=32)
    def build_cached(spark: SparkSession, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkSession.active(), *args))


def first_matching_label(conditions: Mapping[str, Column], otherwise: str) -> Column:
    """Return the label of the first true condition, or `otherwise`. Never null."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns that are evaluated once per row, however many filters use them.

    Predicate pushdown through a plain projection inlines the projected expression everywhere the
    filter references it. A generator blocks that pushdown, and this one yields exactly one row
    per input row.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))
