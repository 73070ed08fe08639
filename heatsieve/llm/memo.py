"""A memoizing dictionary for hot paths where a function call per lookup is too expensive."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class MemoCache(dict):
    """Caches `compute(key)` on a miss. Cleared when the total key weight exceeds `capacity`."""

    def __init__(
        self, compute: Callable, capacity: int, weigher: Callable = bool
    ) -> None:
        self._compute, self._weigh = compute, weigher
        self._capacity = self._room = capacity

    def __missing__(self, key: Hashable) -> object:
        self._room -= self._weigh(key)
        if self._room < 0:
            self.clear()
            self._room = self._capacity
        value = self[key] = self._compute(key)
        return value
