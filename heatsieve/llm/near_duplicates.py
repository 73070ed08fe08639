"""Near-duplicate detection using b-bit MinHash, with exact verification on the full shingle sets.

Documents with identical shingle sets collapse into one node, and nodes that match on a MinHash band
share an LSH bucket. The pairs in a bucket are never materialized. Instead there are two passes:

1. Compare each node with the first node of each of its buckets. This connects a duplicate cluster
   of any size in linear time.
2. In buckets that still span multiple components, compare the nodes outside the largest component
   with all other nodes, so that no link that could merge two components is missed.

Comparisons are split into task-sized blocks, each with a bounded in-memory build side and a bounded
streamed probe side. Each block is processed twice: first the packed signatures identify the nodes
with a candidate match, and then only those nodes are joined to their text and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.llm.documents import (
    DOC_KEY_TYPE,
    doc_key,
    join_to_texts,
    select_docs,
    text_bytes,
)
from heatsieve.llm.minhash import MinHash
from heatsieve.llm.stages import (
    map_rows,
    get_shuffle_partitions,
    salted_lookup_join,
    stored,
)
from heatsieve.operators.components import connected_components
from heatsieve.operators.skew import lookup_join

# A node's load is its shingle count plus a fixed overhead for its sketch.
_SKETCH_LOAD = 500
_HOST_LOAD = 200_000
_GUEST_LOAD = 100_000

_SKETCH_SCHEMA = f"doc {DOC_KEY_TYPE}, doc_id long, n_shingles long, set_hash binary, bands array<long>, signature binary"


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Documents are linked when their similarity is at or above the threshold. Each connected component
    is identified by its smallest `doc_id`, and that document is kept; a null id is chosen only if
    there is no other. Text that is null, empty or has no words has no shingles and no links. Text is
    never truncated. Duplicate rows get the same result. Empty input returns no rows, and other
    columns are ignored.
    """
    return _flag_duplicates(docs, minhash).drop("doc")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, deduplicated and with all their columns."""
    return select_docs(docs, _flag_duplicates(docs, minhash).filter("kept"))


def _flag_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_sketches(rows: Iterator) -> Iterator[tuple]:
        return ((row.doc, row.doc_id, *minhash.sketch(row.text)) for row in rows)

    texts = docs.select(doc_key(), F.col("doc_id").cast("long"), text_bytes())
    sketches = stored(map_rows(texts, compute_sketches, _SKETCH_SCHEMA), "sketches")
    nodes = _distinct_shingle_sets(sketches)
    components = nodes.join(
        _find_component_roots(nodes, texts, minhash), "node", "left"
    )
    root = F.coalesce("root", "node").alias("root")
    components = stored(components.select("set_hash", "keeper", root), "components")
    canonical_docs = components.groupBy("root").agg(F.min("keeper").alias("keeper"))
    canonical_by_set = salted_lookup_join(
        components.drop("keeper"), canonical_docs, ["root"]
    )

    # Give documents without words their own join keys, or they would all land in one partition.
    set_hash = F.coalesce("set_hash", F.hex("doc.content").cast("binary")).alias(
        "set_hash"
    )
    rows = sketches.select("doc", "doc_id", "n_shingles", set_hash)
    canonical = F.coalesce("keeper", F.struct("doc", "doc_id"))
    return salted_lookup_join(rows, canonical_by_set, ["set_hash"]).select(
        "doc",
        "doc_id",
        "n_shingles",
        canonical.doc_id.alias("component_id"),
        (canonical.doc == F.col("doc")).alias("kept"),
    )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` id per distinct shingle set, with its sketch and first document."""
    shingle_sets = sketches.filter("n_shingles > 0").groupBy("set_hash", "n_shingles")
    nodes = shingle_sets.agg(
        F.min(F.struct("doc", "doc_id")).alias("keeper"),
        F.first("bands").alias("bands"),
        F.first("signature").alias("signature"),
    )
    return stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Map each non-root `node` to the `root` of its connected component."""
    members = _find_shared_buckets(nodes)
    candidates = nodes.join(members.select("node").distinct(), "node", "semi")
    candidates = candidates.select(
        "keeper.doc", "node", "n_shingles", "bands", "signature"
    )
    with_texts = join_to_texts(texts.select("doc", "text"), candidates, "doc")
    candidates = stored(with_texts.drop("doc").dropDuplicates(["node"]), "candidates")

    leaf_nodes = members.filter("node != first_node")
    star_roots = connected_components(
        _find_confirmed_links(_build_star_groups(leaf_nodes), candidates, minhash)
    )
    cross_links = _find_confirmed_links(
        _build_split_bucket_groups(leaf_nodes, star_roots), candidates, minhash
    )
    return connected_components(star_roots.union(cross_links))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes, each with its bucket's `first_node`."""
    members = nodes.select(
        "node", "n_shingles", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("first_node"), F.count("*").alias("members")
    )
    shared = buckets.filter("members > 1").drop("members")
    return stored(
        salted_lookup_join(members, shared, ["bucket"]).dropna(subset="first_node"),
        "buckets",
    )


def _build_star_groups(leaf_nodes: DataFrame) -> DataFrame:
    """Group each `first_node` (the build side) with the other members of the buckets it is first in."""
    probe_df = leaf_nodes.select(
        F.col("first_node").alias("party"), "node", "n_shingles"
    )
    build_df = probe_df.select(
        "party", F.col("party").alias("node"), F.lit(0).alias("n_shingles")
    )
    extra_cols = {
        "component": F.col("node"),
        "is_host": F.col("node") == F.col("party"),
    }
    return (
        probe_df.union(build_df)
        .distinct()
        .withColumns({"band": F.lit(0), **extra_cols})
    )


def _build_split_bucket_groups(
    leaf_nodes: DataFrame, star_roots: DataFrame
) -> DataFrame:
    """Create comparison groups whose build side is the nodes outside a bucket's largest component."""
    members = leaf_nodes.join(star_roots, "node", "left").select(
        F.col("bucket").alias("party"),
        "band",
        "node",
        "n_shingles",
        F.coalesce("root", "node").alias("component"),
    )
    members = stored(members, "placed")
    component_counts = members.groupBy("party", "component").count().groupBy("party")
    bucket_stats = component_counts.agg(
        F.max(F.struct("count", "component")).component.alias("largest"),
        F.count("*").alias("n"),
    )
    groups = salted_lookup_join(
        members, bucket_stats.filter("n > 1"), ["party"]
    ).dropna(subset="largest")
    return groups.select(
        *members.columns, (members.component != bucket_stats.largest).alias("is_host")
    )


def _find_confirmed_links(
    groups: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough verified component links to connect build-side nodes to all matches in their group."""

    def map_blocks(
        seats: DataFrame, nodes: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        num_partitions = get_shuffle_partitions(seats.sparkSession)
        partitioned = lookup_join(seats, nodes, ["node"]).repartition(
            num_partitions, "meeting"
        )
        sorted_rows = partitioned.sortWithinPartitions("meeting", "visiting")
        return map_rows(sorted_rows, partial(func, minhash=minhash), schema)

    assignments = _assign_comparison_blocks(stored(groups, "parties"))
    screened = map_blocks(
        assignments,
        candidates.drop("text"),
        _screen_candidates,
        assignments.schema.toDDL(),
    )
    return map_blocks(screened, candidates, _confirm_links, "one long, other long")


def _assign_comparison_blocks(groups: DataFrame) -> DataFrame:
    """Split groups into blocks that pair each build-side node with each node in its group once."""
    load = F.col("n_shingles") + _SKETCH_LOAD
    split_counts = groups.groupBy("party").agg(
        F.ceil(F.sum(F.when(F.col("is_host"), load)) / _HOST_LOAD).alias("blocks"),
        F.ceil(F.sum(load) / _GUEST_LOAD).alias("queues"),
    )
    with_counts = salted_lookup_join(groups, split_counts, ["party"])

    def assign_side(nodes: DataFrame, is_probe: bool) -> DataFrame:
        hash_col, explode_col = (
            ("queues", "blocks") if is_probe else ("blocks", "queues")
        )
        assigned = nodes.withColumn(hash_col, F.pmod(F.xxhash64("node"), hash_col))
        assigned = assigned.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
        )
        block_id = F.xxhash64("party", "blocks", "queues").alias("meeting")
        probe_flag = F.lit(is_probe).alias("visiting")
        return assigned.select(
            block_id, probe_flag, "node", "component", "is_host", "band"
        )

    return assign_side(with_counts.filter("is_host"), False).union(
        assign_side(with_counts, True)
    )


class _BuildSide:
    """The build side of a comparison block, held as arrays for vectorized screening of probe rows."""

    def __init__(self, seats: list, minhash: MinHash) -> None:
        self.seats, self._minhash = seats, minhash
        self._planes = minhash.planes(b"".join(row.signature for row in seats))
        columns = zip(
            *((row.node, row.component, row.n_shingles, row.bands) for row in seats)
        )
        self._nodes, self._components, self._sizes, self._bands = map(np.array, columns)

    def partners(self, probe_row) -> list[int]:
        """Return indices of candidate matches in other components, by descending estimated similarity."""
        is_eligible = self._components != probe_row.component
        if probe_row.is_host:
            is_eligible &= self._nodes < probe_row.node
        indices = np.flatnonzero(is_eligible)
        minhash = self._minhash
        sizes = self._sizes[indices]
        estimates = minhash.estimates(
            minhash.planes(probe_row.signature), self._planes[indices]
        )
        upper_bounds = np.minimum(sizes, probe_row.n_shingles) / np.maximum(
            sizes, probe_row.n_shingles
        )
        is_candidate = (estimates >= minhash.least_estimate) & (
            upper_bounds >= minhash.threshold
        )
        indices = indices[is_candidate][np.argsort(-estimates[is_candidate])]
        # Skip pairs that also share an earlier band, since that band's bucket handles them.
        shares_earlier_band = (
            self._bands[indices, : probe_row.band] == probe_row.bands[: probe_row.band]
        ).any(axis=1)
        return indices[~shares_earlier_band].tolist()


def _iter_comparison_blocks(
    seats: Iterator, minhash: MinHash
) -> Iterator[tuple[_BuildSide, Iterator]]:
    for _, block in groupby(seats, attrgetter("meeting")):
        build_rows = []
        for is_probe, rows in groupby(block, attrgetter("visiting")):
            if not is_probe:
                build_rows = list(rows)
            elif build_rows:
                yield _BuildSide(build_rows, minhash), rows


def _screen_candidates(seats: Iterator, minhash: MinHash) -> Iterator[tuple]:
    """Yield the block assignments that have a candidate match, without their sketch columns."""
    get_assignment = attrgetter(
        "meeting", "visiting", "node", "component", "is_host", "band"
    )
    for build_side, probe_rows in _iter_comparison_blocks(seats, minhash):
        matched_indices = set()
        for probe_row in probe_rows:
            if matches := build_side.partners(probe_row):
                matched_indices.update(matches)
                yield get_assignment(probe_row)
        yield from (
            get_assignment(build_side.seats[index]) for index in matched_indices
        )


def _confirm_links(seats: Iterator, minhash: MinHash) -> Iterator[tuple[int, int]]:
    for build_side, probe_rows in _iter_comparison_blocks(seats, minhash):
        yield from _find_spanning_links(build_side, probe_rows, minhash)


def _find_spanning_links(
    build_side: _BuildSide, probe_rows: Iterator, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield links between components, using union-find to skip nodes that are already connected."""
    get_build_shingles = cache(
        lambda index: minhash.shingles(build_side.seats[index].text)
    )
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component)) is not None:
            parents[component] = parents.get(parent, parent)
            component = parents[component]
        return component

    for probe_row in probe_rows:
        probe_shingles = minhash.shingles(probe_row.text)
        for index in build_side.partners(probe_row):
            probe_root = find_root(probe_row.component)
            build_root = find_root(build_side.seats[index].component)
            if probe_root != build_root and minhash.links(
                probe_shingles, get_build_shingles(index)
            ):
                parents[probe_root] = build_root
                yield probe_root, build_root
