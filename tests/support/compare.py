"""Helpers for order-independent row comparison and for running the library's SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from heatsieve.plans.sql import load_statement
from heatsieve.sources.dataset import TABLE_SCHEMAS

Rows = list[dict]


def collect_rows(result: DataFrame | pa.Table) -> Rows:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_type = pa.timestamp("us")
    fields = [
        field.with_type(naive_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_reference_sql(name: str, dataset_dir: Path | str) -> Rows:
    """Run the named SQL statement against a dataset in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{dataset_dir}/{table}.parquet").create_view(table)
        return collect_rows(connection.sql(load_statement(name)).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )

    def row_key(row: dict) -> tuple:
        return _sort_key(
            value for _, value in sorted(row.items(), key=float_columns_last)
        )

    def float_columns_last(item: tuple) -> tuple:
        return item[0] in float_columns, item[0]

    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        if not all(
            _is_close(actual_row[name], value) for name, value in expected_row.items()
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(values: Iterable[float | str | datetime | None]) -> tuple:
    def value_key(value: float | str | datetime | None) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (1, value)

    return tuple(map(value_key, values))
