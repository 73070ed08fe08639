"""Approximate nearest neighbour search by inner product, using LSH prefix forests.

Vectors are hash-partitioned into bounded shards, each indexed by a forest, and queries are
replicated to every shard in bounded blocks. Each task scores only the candidates returned by its
forest, and the top hits from each shard are merged per query.

The required search breadth depends on the data, so it is calibrated: a few probe queries are
answered by brute force, and the leaf budget is set high enough to retrieve their true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatsieve.llm.prefix_forest import PrefixForest
from heatsieve.llm.stages import get_shuffle_partitions, stored

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_CELL_KEYS = ["dimensions", "shard", "block"]
_QUERIES_PER_BATCH = 1024


@dataclass(frozen=True)
class ForestSearchConfig:
    """Configuration for the nearest neighbour search.

    `recall` is the target fraction of true neighbours to retrieve, measured on at most `probes`
    queries. The probes are only used for tuning; every vector is indexed and every query is
    answered. Each task holds about `shard_rows` vectors and `block_rows` queries.
    """

    neighbours: int = 20
    trees: int = 128
    recall: float = 0.96
    probes: int = 256
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.neighbours,
            self.trees,
            self.probes,
            self.shard_rows,
            self.block_rows,
        )
        if min(sizes) < 1 or not 0 < self.recall <= 1:
            raise ValueError("sizes must be positive, and recall above 0 and at most 1")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return approximate nearest neighbours as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the
    double-precision inner product, with ties broken by the smaller id. A query never matches its own
    id, and returns all other vectors if there are at most `config.neighbours` of them.

    A row is dropped if its id is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors may have any dimension, but are only compared with vectors of the
    same dimension. For duplicate ids, the lexicographically smallest vector is used. If either input
    is empty, no rows are returned.
    """
    vectors = stored(_prepare_vectors(vectors), "vectors")
    queries = stored(_prepare_vectors(queries), "queries")
    probes = queries.orderBy(F.xxhash64("vec_id", F.lit(config.seed))).limit(
        config.probes
    )
    ground_truth = _find_top_hits(
        vectors, probes, config, _probe_shard, f"{_HITS_SCHEMA}, leaves long"
    )
    leaves = ground_truth.agg(F.percentile("leaves", config.recall)).first()[0] or 0
    return _find_top_hits(
        vectors,
        queries,
        config,
        partial(_search_shard, leaves=math.ceil(leaves)),
        _HITS_SCHEMA,
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    by_id = df.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(vector).alias("embedding"))


def _find_top_hits(
    vectors: DataFrame,
    queries: DataFrame,
    config: ForestSearchConfig,
    search_func: Callable,
    schema: str,
) -> DataFrame:
    """Apply `search_func` to every (shard, query block) pair and return the top hits per query."""
    split_counts = {
        "shard": max(1, math.ceil(vectors.count() / config.shard_rows)),
        "block": max(1, math.ceil(queries.count() / config.block_rows)),
    }

    def group_by_cell(df: DataFrame, hash_col: str, explode_col: str):
        cells = df.select(
            "*",
            F.size("embedding").alias("dimensions"),
            F.pmod(F.xxhash64("vec_id"), split_counts[hash_col])
            .cast("int")
            .alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.lit(split_counts[explode_col] - 1))).alias(
                explode_col
            ),
        )
        # Cells are small but compute-heavy, so set the partition count to prevent AQE coalescing.
        return cells.repartition(
            get_shuffle_partitions(df.sparkSession), *_CELL_KEYS
        ).groupBy(*_CELL_KEYS)

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return pa.table({})
        return search_func(_Shard(shard, config), *_to_arrays(block))

    cells = group_by_cell(vectors, "shard", "block").cogroup(
        group_by_cell(queries, "block", "shard")
    )
    hits = cells.applyInArrow(search_cell, schema)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    ranked = hits.select("query_id", rank, *hits.columns[1:])
    return ranked.filter(F.col("rank") <= config.neighbours)


def _to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors as NumPy arrays, sorted by ascending id."""
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, -1
    )


class _Shard:
    """The vectors held by one task, and their forest index."""

    def __init__(self, table: pa.Table, config: ForestSearchConfig) -> None:
        self.ids, self.vectors = _to_arrays(table)
        self.forest = PrefixForest(self.vectors, config.trees, config.seed)
        self.wanted = config.neighbours

    def hits(
        self, ids: np.ndarray, queries: np.ndarray, candidates: Iterator[np.ndarray]
    ) -> pa.Table:
        """Return the top-k hits for each query, given its candidate row indices in ascending order."""
        columns = {"query_id": [], "vec_id": [], "score": []}
        for query_id, query, row_indices in zip(ids, queries, candidates):
            row_indices = row_indices[self.ids[row_indices] != query_id]
            # Unlike matmul, einsum rounds identical vectors the same way regardless of row position.
            scores = np.einsum("ij,j->i", self.vectors[row_indices], query)
            min_score = np.sort(scores)[-self.wanted :].min(initial=math.inf)
            top_k = np.flatnonzero(~(scores < min_score))
            top_k = top_k[np.argsort(-scores[top_k], kind="stable")][: self.wanted]
            columns["query_id"].append(np.full(len(top_k), query_id))
            columns["vec_id"].append(self.ids[row_indices[top_k]])
            columns["score"].append(scores[top_k])
        return pa.table(
            {name: np.concatenate(chunks) for name, chunks in columns.items()}
        )


def _search_shard(
    shard: _Shard, ids: np.ndarray, queries: np.ndarray, leaves: int
) -> pa.Table:
    def iter_candidates() -> Iterator[np.ndarray]:
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            yield from shard.forest.candidates(batch, leaves, distinct=shard.wanted + 1)

    return shard.hits(ids, queries, iter_candidates())


def _probe_shard(shard: _Shard, ids: np.ndarray, queries: np.ndarray) -> pa.Table:
    """Return the shard's exact top-k hits, each with the leaf budget needed to retrieve it."""
    all_indices = np.arange(len(shard.ids))
    hits = shard.hits(ids, queries, (all_indices for _ in ids))
    hit_queries = queries[np.searchsorted(ids, hits["query_id"])]
    hit_indices = np.searchsorted(shard.ids, hits["vec_id"])
    return hits.append_column(
        "leaves", pa.array(shard.forest.leaves_needed(hit_queries, hit_indices))
    )
