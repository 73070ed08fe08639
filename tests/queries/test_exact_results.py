"""Compare the results of deterministic queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from heatsieve.plans.catalog import QUERIES, requires_work_dir
from heatsieve.plans.sql import has_statement
from tests.support.compare import assert_same_rows, run_reference_sql

BATCH_EQUIVALENTS = {
    "stream_device_temp_update": "device_temp_5m",
    "stream_device_temp_complete": "device_temp_5m",
    "stream_country_update": "country_5m",
    "stream_country_complete": "country_5m",
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if has_statement(BATCH_EQUIVALENTS.get(name, name))
]
IDEMPOTENT_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if requires_work_dir(QUERIES[name])
    and name not in ("backfill_from_files", "replay_files_to_topic")
]


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(query, rows, folder):
    assert_same_rows(
        rows, run_reference_sql(BATCH_EQUIVALENTS.get(query, query), folder)
    )


@pytest.mark.parametrize("dataset", ["awkward"])
@pytest.mark.parametrize(
    "query", [*IDEMPOTENT_QUERIES, "stream_route_to_topics", "compact_event_folder"]
)
def test_rerun_in_same_work_dir_is_idempotent(rows, rows_again):
    assert rows
    assert_same_rows(rows_again, rows)


@pytest.mark.parametrize(("query", "dataset"), [("backfill_from_files", "awkward")])
def test_second_backfill_inserts_nothing(rows, rows_again):
    assert rows
    assert rows_again == []
