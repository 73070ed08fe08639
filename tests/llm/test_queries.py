"""Tests for the built-in queries and the pipeline, on a sample corpus and on empty tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from heatsieve.llm import queries, statements
from tests.llm import plain
from tests.support.brute_force import group_by
from tests.support.compare import Rows, assert_same_rows, collect_rows

REFERENCE_SQL_BY_QUERY = {
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.exact_duplicate_groups: statements.EXACT_DUPLICATE_GROUPS_SQL,
    queries.passage_removal: statements.PASSAGE_REMOVAL_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.embedding_neighbours,
    queries.url_verdicts,
    queries.secret_spans,
    queries.token_digests,
    queries.line_chunk_removal,
    queries.language_predictions,
    queries.source_mixture,
    corpus_pipeline.run,
]


def parametrize_queries(*query_fns, corpus: str = "sample"):
    return pytest.mark.parametrize(
        ("query", "corpus"), [(query, corpus) for query in query_fns]
    )


@pytest.fixture(scope="module")
def sample(datasets) -> Path:
    return datasets / "sf0.01"


@pytest.fixture(scope="module")
def docs(sample) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in collect_rows(pq.read_table(sample / "documents.parquet"))
    }


@pytest.fixture(scope="module")
def started(request, spark, sample, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Run the selected tests' queries concurrently and yield futures keyed by (query, corpus)."""
    data_dirs = {"sample": sample, "empty": tmp_path_factory.mktemp("empty")}
    for filename in ("documents.parquet", "embeddings.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(sample / filename).empty_table(),
            data_dirs["empty"] / filename,
        )

    def run_query(query, corpus: str) -> Rows:
        return collect_rows(query(spark, str(data_dirs[corpus])))

    test_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    query_keys = [(params["query"], params["corpus"]) for params in test_params]
    pool = ThreadPoolExecutor(4)
    yield {key: pool.submit(run_query, *key) for key in query_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def rows(started, query, corpus) -> Rows:
    return started[query, corpus].result()


@parametrize_queries(*REFERENCE_SQL_BY_QUERY)
def test_result_matches_reference_sql(rows, query, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(str(sample / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_rows(
            rows,
            collect_rows(
                connection.sql(REFERENCE_SQL_BY_QUERY[query]).to_arrow_table()
            ),
        )


@parametrize_queries(queries.embedding_neighbours)
def test_neighbours_meet_recall_target(rows, sample):
    embedding_rows = collect_rows(pq.read_table(sample / "embeddings.parquet"))
    vectors = {row["vec_id"]: row["embedding"] for row in embedding_rows}
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert Counter(row["query_id"] for row in rows) == dict.fromkeys(query_ids, 20)
    assert plain.recall(rows, vectors, query_ids, k=20) >= 0.9


@parametrize_queries(queries.url_verdicts)
def test_url_classifier_flags_exactly_the_blocked_hosts(rows, sample):
    assert len(rows) == pq.read_metadata(sample / "pages.parquet").num_rows
    hosts = {row["host"] for row in rows}
    blocked_hosts = {
        host for host in hosts for word in queries.BLOCKED_HOST_WORDS if word in host
    }
    assert (
        {row["host"] for row in rows if row["block_probability"] > 0.5}
        == blocked_hosts
        != set()
    )


@parametrize_queries(queries.secret_spans)
def test_secret_pattern_matches_are_counted_hashed_and_included_in_spans(rows, docs):
    assert len(rows) == len(docs) and any(row["n_assign"] for row in rows)
    for row in rows:
        matches = plain.find_secret_spans(docs[row["doc_id"]]["text"])
        spans = [":".join(map(str, match)) for match in matches]
        assert row["base_sha256"] == plain.sha256(",".join(spans))
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))


@parametrize_queries(queries.token_digests)
def test_token_digests_match_reference_tokenizer(rows, docs):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    assert len(rows) == len(docs)
    for row in rows:
        ids = reference_tokenizer.encode(
            docs[row["doc_id"]]["text"], add_special_tokens=False
        ).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == plain.sha256(" ".join(map(str, ids)))
        assert row["decoded_sha256"] == plain.sha256(
            reference_tokenizer.decode(ids, False)
        )


@parametrize_queries(queries.line_chunk_removal)
def test_chunk_removal_empties_duplicates_and_leaves_most_documents_unchanged(
    rows, docs
):
    seen_texts = set()
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        text = docs[row["doc_id"]]["text"]
        assert (row["text"] == text) == (row["n_lines_removed"] == 0)
        if text in seen_texts and row["n_lines"] > 1 and "\n\n" not in text:
            assert row["text"] == ""
        seen_texts.add(text)
    assert (
        len(rows) == len(docs)
        and fmean(not row["n_lines_removed"] for row in rows) > 0.7
    )


@parametrize_queries(queries.language_predictions)
def test_predicts_language_of_held_out_documents(rows, docs):
    held_out = [row for row in rows if row["held_out"]]
    expected_ids = {doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 4 == 2}
    assert {row["doc_id"] for row in held_out} == expected_ids
    assert (
        fmean(row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out)
        > 0.98
    )
    assert fmean(row["rejected"] for row in held_out) < 0.01


@parametrize_queries(queries.source_mixture)
def test_each_source_meets_target_within_half_a_document(rows, docs):
    source_groups = group_by(rows, lambda row: row["source"], lambda row: row).values()
    total_words = sum(len(plain.split_words(row["text"])) for row in docs.values())
    assert sum(
        source_rows[0]["target"] for source_rows in source_groups
    ) == pytest.approx(total_words)
    for source_rows in source_groups:
        deviation = sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        assert abs(deviation) <= max(row["size"] for row in source_rows) / 2
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)


@parametrize_queries(*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_SQL, corpus="empty")
def test_returns_no_rows_for_empty_tables(rows):
    assert rows == []
