"""Word and n-gram hashing that is deterministic across machines and runs."""

from __future__ import annotations

import numpy as np
import xxhash


def random_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate `count` pseudo-random odd 64-bit multipliers."""
    multipliers = (
        xxhash.xxh3_64_intdigest(b"%d" % index, seed) | 1 for index in range(count)
    )
    return np.fromiter(multipliers, np.uint64, count)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class NGramHasher:
    """Hashes every n-gram of `width` consecutive words."""

    def __init__(self, width: int) -> None:
        self._weights = random_odd_multipliers(width, seed=0)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """Return the n-gram hashes in order. Non-empty input shorter than `width` gets one hash."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return splitmix64(
            np.correlate(word_hashes, self._weights[: len(words)], "valid")
        )
