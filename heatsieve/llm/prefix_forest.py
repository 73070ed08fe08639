"""Index for one shard of vectors, based on Bawa, Condie and Ganesan, "LSH Forest" (2005)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HASH_BITS = 64

_POWERS_OF_TWO = np.uint64(1) << np.arange(HASH_BITS, dtype=np.uint64)
_BITS_BELOW_DEPTH = np.array(
    [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)


class PrefixForest:
    """An LSH forest in which vectors separated by a small angle share a long hash prefix.

    Each hash records which side of 64 random hyperplanes a vector lies on. A tree is stored as a
    sorted array of hashes, so the vectors with a given prefix form a contiguous slice. Vectors are
    augmented with an extra component that equalizes their norms, so the smallest angle to a query
    corresponds to the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        shape = (trees, vectors.shape[1] + 1, HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        self._strings = self._hash(scaled, np.sqrt(squared_norms.max() - squared_norms))
        self._rows = np.argsort(self._strings, axis=1).astype(np.int32)
        self._trees = np.take_along_axis(self._strings, self._rows, axis=1)

    def candidates(
        self, queries: np.ndarray, leaves: int, distinct: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's candidate row indices in ascending order.

        The search descends to the longest matching prefix in any tree, then ascends all trees
        synchronously until they cover at least `leaves` leaves in total and a single tree covers at
        least `distinct` rows.
        """
        hashes = self._hash_queries(queries)
        depths = self._descend(hashes)
        active = np.flatnonzero(depths)
        while len(active):
            starts, ends = self._slices(hashes[:, active], depths[active])
            sizes = ends - starts
            active = active[
                (sizes.sum(axis=0) < leaves) | (sizes.max(axis=0) < distinct)
            ]
            depths[active] -= 1
            active = active[depths[active] > 0]
        starts, ends = self._slices(hashes, depths)
        for query_starts, query_ends in zip(starts.T.tolist(), ends.T.tolist()):
            matches = [
                rows[start:end]
                for rows, start, end in zip(self._rows, query_starts, query_ends)
            ]
            is_candidate = np.zeros(self._rows.shape[1], bool)
            is_candidate[np.concatenate(matches)] = True
            yield np.flatnonzero(is_candidate)

    def leaves_needed(self, queries: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the `leaves` budget each query needs to retrieve its corresponding row."""
        hashes = self._hash_queries(queries)
        depths = _common_prefix_length(hashes, self._strings[:, row_indices]).max(
            axis=0
        )
        starts, ends = self._slices(hashes, np.minimum(depths + 1, HASH_BITS))
        return np.where(depths < HASH_BITS, (ends - starts).sum(axis=0) + 1, 0)

    def _hash(self, vectors: np.ndarray, extra_component: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([vectors, extra_component]).astype(np.float32)
        sign_bits = [
            np.packbits(augmented @ planes > 0, axis=1) for planes in self._planes
        ]
        return np.stack(sign_bits).view(">u8")[..., 0].astype(np.uint64)

    def _hash_queries(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._hash(scaled, np.zeros(len(queries)))

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of each query's longest prefix match in any tree.

        In a sorted array, the longest match is always adjacent to the hash's insertion point.
        """
        depths = np.zeros(hashes.shape[1], np.int64)
        for tree, query_hashes in zip(self._trees, hashes):
            positions = np.searchsorted(tree, query_hashes)
            adjacent = tree.take([positions - 1, positions], mode="clip")
            depths = np.maximum(
                depths, _common_prefix_length(query_hashes, adjacent).max(axis=0)
            )
        return depths

    def _slices(
        self, hashes: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the hashes with a matching prefix, by tree and query."""
        suffix_mask = _BITS_BELOW_DEPTH[depths]
        trees = list(zip(self._trees, hashes))
        starts = [
            np.searchsorted(tree, query_hashes & ~suffix_mask)
            for tree, query_hashes in trees
        ]
        ends = [
            np.searchsorted(tree, query_hashes | suffix_mask, side="right")
            for tree, query_hashes in trees
        ]
        return np.array(starts), np.array(ends)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return HASH_BITS - np.searchsorted(_POWERS_OF_TWO, left ^ right, side="right")
