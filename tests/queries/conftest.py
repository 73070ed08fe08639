"""Fixtures that concurrently run the catalog queries required by the selected tests."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from heatsieve.plans.catalog import QUERIES, requires_work_dir
from tests.support import awkward
from tests.support.builders import write_dataset
from tests.support.compare import Rows, collect_rows

PARALLEL_QUERIES = 4


class QueryRun(NamedTuple):
    """Results of a query and, if a test requests it, of a rerun in the same work directory."""

    rows: Rows
    rows_again: Rows | None


@pytest.fixture(scope="package")
def folders(spark: SparkSession, datasets: Path, tmp_path_factory) -> dict[str, Path]:
    return {
        "sample": datasets / "sf0.01",
        "awkward": write_dataset(tmp_path_factory.mktemp("awkward"), awkward.tables()),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="package")
def runs(
    request, spark, folders, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    def run_query(query: str, dataset: str, rerun: bool, work_dir: Path) -> QueryRun:
        paths = (
            [folders[dataset], work_dir]
            if requires_work_dir(QUERIES[query])
            else [folders[dataset]]
        )
        rows = collect_rows(QUERIES[query](spark, *map(str, paths)))
        return QueryRun(
            rows,
            collect_rows(QUERIES[query](spark, *map(str, paths))) if rerun else None,
        )

    needs_rerun: dict[tuple[str, str], bool] = {}
    for test in request.session.items:
        # Check the directory too: other tests may have a parameter with the same name as this fixture.
        if (
            test.path.parent == Path(__file__).parent
            and request.fixturename in test.fixturenames
        ):
            key = test.callspec.params["query"], test.callspec.params["dataset"]
            needs_rerun[key] = (
                needs_rerun.get(key, False) or "rows_again" in test.fixturenames
            )
    pool = ThreadPoolExecutor(PARALLEL_QUERIES)
    yield {
        key: pool.submit(run_query, *key, rerun, tmp_path_factory.mktemp("work"))
        for key, rerun in needs_rerun.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(runs, query: str, dataset: str) -> QueryRun:
    return runs[query, dataset].result()


@pytest.fixture
def rows(run: QueryRun) -> Rows:
    return run.rows


@pytest.fixture
def rows_again(run: QueryRun) -> Rows:
    return run.rows_again


@pytest.fixture
def folder(folders, dataset: str) -> Path:
    return folders[dataset]
