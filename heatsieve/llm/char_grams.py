"""Vectorized character n-gram extraction for batches of texts.

Letters are lowercased, and each run of characters other than letters and combining marks is
collapsed to one space. Each text is left-padded with `^` and terminated with a space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from heatsieve.llm.hashing import random_odd_multipliers

# Bounds memory per task. Longer texts are split into chunks, each with a fresh n-gram context.
_CHARS_PER_BATCH = 1_000_000

_SPACE, _START = ord(" "), ord("^")


class NGramBatch(NamedTuple):
    """Dictionary-encoded n-grams for a batch of text chunks, each with at least one n-gram.

    `distinct` has one row of code points per n-gram, and `sequence` has the row index for each
    character. `starts` holds each chunk's offset in `sequence`, and `owners` its source text index.
    """

    distinct: np.ndarray
    sequence: np.ndarray
    starts: np.ndarray
    owners: np.ndarray


def extract_ngrams(texts: Sequence[str], order: int) -> Iterator[NGramBatch]:
    """Yield batches of the n-grams ending at each character, skipping chunks with no letters."""
    chunks, text_indices, num_chars = [], [], 0
    for text_index, text in enumerate(texts):
        for start in range(0, len(text), _CHARS_PER_BATCH):
            chunk = text[start : start + _CHARS_PER_BATCH]
            if any(map(str.isalpha, chunk)):
                chunks.append(chunk)
                text_indices.append(text_index)
                num_chars += len(chunk)
            if num_chars >= _CHARS_PER_BATCH:
                yield _build_ngram_batch(chunks, text_indices, order)
                chunks, text_indices, num_chars = [], [], 0
    if chunks:
        yield _build_ngram_batch(chunks, text_indices, order)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row of code points. Rows of different widths hash differently."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column, multiplier in zip(
        ngrams.T, random_odd_multipliers(ngrams.shape[1], seed=2)
    ):
        hashes += column * multiplier
    return hashes


def _build_ngram_batch(
    chunks: list[str], text_indices: list[int], order: int
) -> NGramBatch:
    padded_text = "".join(
        "\0" * order + chunk.replace("\0", " ") + " " for chunk in chunks
    )
    symbols = _normalize_code_points(
        np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    )
    is_space = symbols == _SPACE
    follows_separator = (is_space | (symbols == _START))[:-1]
    symbols = symbols[1:][~(is_space[1:] & follows_separator)]

    windows = sliding_window_view(np.append(np.uint32(_START), symbols), order)
    is_padding = windows[:, -1] == _START
    positions = np.flatnonzero(~is_padding)
    encoded = pa.array(hash_ngrams(windows)[positions]).dictionary_encode()
    sequence = encoded.indices.to_numpy()
    distinct_rows = np.empty(len(encoded.dictionary), np.int64)
    distinct_rows[sequence] = positions
    return NGramBatch(
        windows[distinct_rows],
        sequence,
        np.flatnonzero(is_padding[positions - 1]),
        np.array(text_indices),
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup_table = np.full(code_points.max() + 1, _SPACE, np.uint32)
    for code_point in pa.array(code_points).unique().to_pylist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    lookup_table[0] = _START
    return lookup_table.take(code_points)
