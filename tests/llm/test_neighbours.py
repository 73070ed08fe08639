from __future__ import annotations

import math

import numpy as np

from heatsieve.llm.neighbours import ForestSearchConfig, find_nearest_neighbours
from heatsieve.llm.prefix_forest import PrefixForest
from tests.llm import plain
from tests.llm.corpora import add_conflicting_columns
from tests.support.builders import make_dataframe
from tests.support.compare import collect_rows, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def test_row_is_a_candidate_exactly_when_enough_leaves_are_probed():
    rng = np.random.default_rng(1)
    forest = PrefixForest(rng.normal(size=(500, 8)), trees=6, seed=0)
    query = rng.normal(size=(1, 8))
    row_ids = np.arange(500)
    required_leaves = forest.leaves_needed(query.repeat(500, axis=0), row_ids)
    assert len(set(required_leaves)) > 8
    for num_leaves in {*required_leaves, *(required_leaves[required_leaves > 1] - 1)}:
        [candidates] = forest.candidates(query, num_leaves, distinct=1)
        assert candidates.tolist() == row_ids[required_leaves <= num_leaves].tolist()


def test_candidates_include_query_cluster_and_few_other_rows():
    """The bottom-up search stops near depth 10, where 16 trees add 16 * 5000 / 2**10 false positives."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = list(
        PrefixForest(vectors, 16, seed=0).candidates(vectors[::50], 500, distinct=21)
    )
    assert all(
        (row_ids // 50 == cluster).sum() >= 48
        for cluster, row_ids in enumerate(candidates)
    )
    assert np.mean([len(row_ids) for row_ids in candidates]) < 50 + 16 * 5000 / 2**10


def test_meets_recall_target_across_shards_and_blocks_for_unnormalized_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.2, 2, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_dataframe(spark, vectors.items(), VECTOR_SCHEMA)
    config = ForestSearchConfig(trees=32, probes=40, shard_rows=1100, block_rows=100)
    hits = collect_rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), config
        )
    )
    query_ids = list(range(0, 3000, 20))
    assert plain.recall(hits, vectors, query_ids, k=20) >= 0.9
    hits.sort(key=lambda hit: (hit["query_id"], -hit["score"], hit["vec_id"]))
    assert [hit["rank"] for hit in hits] == list(range(1, 21)) * len(query_ids)


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [
        (4, [-1e150, 0.0]),
        (None, [7.0, 7.0]),
        (5, [1.0] * 5000),
        (6, [0.5] * 5000),
    ]
    vectors_df = add_conflicting_columns(
        make_dataframe(
            spark, rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA
        ),
        "shard",
        "rank",
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id not in (2, 3, 4)"),
        ForestSearchConfig(trees=4),
    )
    assert collect_tuples(neighbours_df) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e150)],
        *[(5, 1, 6, 2500.0), (6, 1, 5, 2500.0)],
    ]
