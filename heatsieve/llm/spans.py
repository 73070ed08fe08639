"""Utilities for half-open `[start, end)` spans within a text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_REMOVAL_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", _RANGES_TYPE),
    ]
)

REMOVAL_FIELDS = _REMOVAL_TYPE.names


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge any that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove word spans from `text` and return a struct of `REMOVAL_FIELDS`.

    `spans` is an array of word index pairs, or null if there is nothing to remove.
    """

    @F.arrow_udf(from_arrow_type(_REMOVAL_TYPE))
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_remove_spans_from_text, texts.to_pylist(), spans.to_pylist())),
            _REMOVAL_TYPE,
        )

    return remove_spans(text.cast("binary"), spans)


def _remove_spans_from_text(text: bytes | None, spans: list | None) -> tuple:
    """Remove each word span along with its trailing whitespace."""
    if text is None:
        return None, 0, 0, []
    codes = np.frombuffer(b" " + text + b" x", np.uint8)
    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    removed = merge_spans(spans or ())
    bounds = [
        0,
        *(word_starts[word_index] for span in removed for word_index in span),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    n_removed = sum(end - start for start, end in removed)
    return (
        remaining_text.decode(errors="replace"),
        len(word_starts) - 1,
        n_removed,
        removed,
    )
