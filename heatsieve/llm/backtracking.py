"""Linear-time byte-pair encoding (BPE) that backtracks instead of applying merges.

A token sequence is the BPE encoding if and only if every adjacent pair is compatible, meaning that
encoding their concatenated text yields exactly those two tokens. The encoder takes the longest
token at each position, checks it against the previous token, and falls back to shorter tokens or
backtracks. Each prefix has a unique encoding, so the encoder never advances to a position twice.
"""

from __future__ import annotations

from collections.abc import Mapping

import ahocorasick

from heatsieve.llm.memo import MemoCache

# Maximum number of entries in the lazily populated pair-compatibility cache.
_PAIR_CACHE_SIZE = 500_000


class BacktrackingEncoder:
    """Backtracking BPE encoder for strings of symbols.

    `alphabet` maps each symbol to its token id, and `merges` maps token pairs to merged token ids.
    Merged tokens must be numbered in priority order, after the alphabet.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Mapping[tuple[int, int], int]
    ) -> None:
        merge_order = _MergeOrder()
        token_texts = {token: symbol for symbol, token in alphabet.items()}
        for (left, right), token in merges.items():
            # A merge is unreachable if earlier merges split the pair's text differently.
            if (
                left in token_texts
                and right in token_texts
                and merge_order.stay_apart(left, right)
            ):
                merge_order.add(left, right, token)
                token_texts[token] = token_texts[left] + token_texts[right]

        self._compatible = MemoCache(
            lambda pair: merge_order.stay_apart(*divmod(pair, 2**32)), _PAIR_CACHE_SIZE
        )
        self._automaton = ahocorasick.Automaton()
        self._lengths = [0] * (max(token_texts) + 1)
        self._next_shorter: list[int | None] = [None] * len(self._lengths)
        vocabulary = {text: token for token, text in token_texts.items()}
        for text, token in vocabulary.items():
            self._automaton.add_word(text, (token, len(text) - 1))
            prefix = text[:-1]
            while prefix and prefix not in vocabulary:
                prefix = prefix[:-1]
            self._lengths[token], self._next_shorter[token] = len(text), vocabulary.get(
                prefix
            )
        self._automaton.make_automaton()

    def encode(self, symbols: str) -> list[int]:
        """Encode a non-empty string as token ids."""
        lengths = self._lengths
        compatible = self._compatible
        size = len(symbols)
        longest_matches = [0] * size
        for end_index, (token, offset) in self._automaton.iter(symbols):
            longest_matches[end_index - offset] = token

        tokens: list[int] = []
        dead_ends = set()
        position, token = 0, longest_matches[0]
        while True:
            end = position + lengths[token]
            if end not in dead_ends and (
                not tokens or compatible[tokens[-1] << 32 | token]
            ):
                tokens.append(token)
                if end == size:
                    return tokens
                position, token = end, longest_matches[end]
            elif (token := self._next_shorter[token]) is None:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]


class _MergeOrder:
    """Reachable merges in priority order, used to check whether two tokens are compatible."""

    def __init__(self) -> None:
        self._merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}

    def add(self, left: int, right: int, token: int) -> None:
        """Add a merge with lower priority than all existing merges."""
        self._merges[left, right], self._parts[token] = token, (left, right)

    def stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge would apply across the boundary between two tokens.

        Undoes both tokens' merges in reverse order. If the two subtokens at the boundary could
        have merged before the merge just undone, the tokens are incompatible. Ties go to the
        leftmost merge, hence the +1 on the right.
        """
        rank_limit = no_merge_rank = 2**32
        while self._merges.get((left, right), no_merge_rank) >= rank_limit:
            subtokens = self._parts.get(left if left > right else right)
            if subtokens is None:
                return True
            if left > right:
                rank_limit, left = left, subtokens[1]
            else:
                rank_limit, right = right + 1, subtokens[0]
        return False
