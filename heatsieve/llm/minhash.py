"""b-bit MinHash sketches of word shingles. See Li and König, "b-Bit Minwise Hashing" (2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import xxhash

from heatsieve.llm.hashing import NGramHasher, random_odd_multipliers, splitmix64

_SHINGLES_PER_BATCH = 1024


class Sketch(NamedTuple):
    """A compact summary of a shingle set, used to find candidates before exact verification."""

    n_shingles: int
    set_hash: bytes | None
    bands: np.ndarray | None
    signature: bytes | None


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and similarity estimation for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`. A
    shingle is `shingle_words` consecutive words, with ASCII letters lowercased. A signature packs
    the low `bits` bits of each of `minima` MinHash values. The LSH band size and the minimum
    estimate required for exact comparison are chosen so that each has a false negative rate of at
    most `miss_rate` for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words >= 1 and 1 <= self.bits <= 8
        ):
            raise ValueError(
                "need 0 < threshold <= 1, shingle_words >= 1 and 1 <= bits <= 8"
            )
        if self.minima % 64 or not 64 <= self.minima <= 1024:
            raise ValueError("minima must be a multiple of 64, up to 1024")

    @cached_property
    def band_size(self) -> int:
        """The largest number of MinHash values per LSH band that satisfies `miss_rate`."""
        sizes = range(self.minima, 0, -1)
        miss_rates = (
            (size, (1 - self.threshold**size) ** (self.minima // size))
            for size in sizes
        )
        return next((size for size, rate in miss_rates if rate <= self.miss_rate), 1)

    @cached_property
    def least_estimate(self) -> float:
        """The estimate a pair at the threshold falls below with probability at most `miss_rate`."""
        n = self.minima
        p_match = self.threshold + (1 - self.threshold) * 2.0**-self.bits
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(tail <= self.miss_rate for tail in accumulate(pmf)))

    def sketch(self, text: bytes) -> Sketch:
        """Compute the sketch of a UTF-8 text. If it has no words, only `n_shingles` (0) is set."""
        words = text.lower().split()
        if not words:
            return Sketch(0, None, None, None)
        hashes = np.sort(self._hash_shingles(words))
        hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        minima = self._minima_of(hashes.astype(np.uint32))
        banded = minima[: self.minima - self.minima % self.band_size]
        bands = banded.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        bit_planes = (
            minima.astype(np.uint8) >> np.arange(self.bits, dtype=np.uint8)[:, None] & 1
        )
        set_hash = xxhash.xxh3_128_digest(hashes.tobytes())
        return Sketch(len(hashes), set_hash, bands, np.packbits(bit_planes).tobytes())

    def planes(self, signatures: bytes) -> np.ndarray:
        """View concatenated signatures as an array indexed by signature, bit and 64-bit word."""
        return np.frombuffer(signatures, np.uint64).reshape(
            -1, self.bits, self.minima // 64
        )

    def estimates(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of `query` to each candidate from their bit `planes`."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(query ^ candidates, axis=1))
        return self._corrected(self.minima - mismatches.sum(axis=1, dtype=np.int64))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set. Fewer than `shingle_words` words form a single shingle."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using exact arithmetic."""
        overlap = len(left & right)
        return overlap >= self._exact_threshold * (len(left) + len(right) - overlap)

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate similarity from a match count, correcting for random low-bit collisions."""
        p_collision = 2.0**-self.bits
        return (num_matches / self.minima - p_collision) / (1 - p_collision)

    def _minima_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash per permutation, mixed so that its low bits are independent."""
        multipliers = self._seeds.astype(np.uint32)[:, None]
        minima = np.full(self.minima, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = multipliers * hashes[start : start + _SHINGLES_PER_BATCH]
            np.minimum(minima, permuted.min(axis=1), out=minima)
        return splitmix64(minima + self._seeds)

    @cached_property
    def _hash_shingles(self) -> NGramHasher:
        return NGramHasher(self.shingle_words)

    @cached_property
    def _seeds(self) -> np.ndarray:
        return random_odd_multipliers(self.minima, seed=1)

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))
