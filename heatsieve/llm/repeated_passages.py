"""Remove passages that also appear in an earlier document, using Aho-Corasick automata.

1. Route. Each window of each document gets an anchor: the minimum hash of its word n-grams.
   Identical windows have identical anchors, so a window whose anchor appears in no other document
   cannot be a duplicate. The remaining windows are sharded by the first occurrence of their anchor.
   Adjacent windows usually map to the same shard and are shuffled together as one text segment.
2. Confirm. Within a shard, the windows of the distinct segments are compared exactly. Consecutive
   duplicate windows that first appear in the same document are merged into the shard's phrases.
3. Locate. Each shard's phrases are compiled into an automaton, and every document's segments are
   streamed through the automata of their shards to find all occurrences.

A document is therefore scanned only by automata that can match it, and automaton size does not grow
with the corpus. Hashes are used only for routing: collisions add work but never change the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, repeat
from operator import attrgetter

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatsieve.llm.documents import (
    DOC_KEY_TYPE,
    doc_key,
    join_to_texts,
    text_bytes,
    unique_column_name,
    with_struct_fields,
    with_doc_result,
)
from heatsieve.llm.hashing import NGramHasher
from heatsieve.llm.spans import REMOVAL_FIELDS, remove_word_spans, merge_spans
from heatsieve.llm.stages import (
    map_rows,
    get_shuffle_partitions,
    salted_lookup_join,
    stored,
)

# A shard holds the anchors from this many words of one document. Anchors that occur more often than
# the threshold are treated as common.
_SHARD_WORDS = 2048
_COMMON_ANCHOR_THRESHOLD = 64

# Any part of a common passage may occur on its own, so common passages use much smaller shards.
_COMMON_SHARD_WORDS = 32

_SEGMENT_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, offset int, shard long, common boolean, text binary"
)
_ANCHOR_SCHEMA = f"doc {DOC_KEY_TYPE}, offset int, anchor array<long>, start array<int>, end array<int>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each row's `text` the windows that also appear in a document with a smaller id.

    A window is `window` consecutive words, split on ASCII whitespace. Windows are matched against
    the original input, and repeats under the same id are ignored. The remaining text keeps its
    spacing. Adds `n_words`, `n_removed` and `removed` (the zero-based word spans).

    No rows are dropped. Null or empty texts have no words and are unchanged, and long texts are not
    truncated. Null ids sort last. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Empty input returns no rows. Existing columns with the same
    names as the added ones are replaced.
    """
    segments = _find_candidate_segments(docs, window)
    occurrences = _find_occurrences(segments, _find_phrases(segments, window))
    spans = occurrences.groupBy("doc").agg(F.collect_set(F.array("start", "end")))
    spans_col = unique_column_name(docs, "_spans")
    docs_with_spans = with_doc_result(
        docs, stored(spans.toDF("doc", "spans"), "spans"), spans_col
    )
    return with_struct_fields(
        docs_with_spans,
        remove_word_spans(F.col("text"), F.col(spans_col)),
        REMOVAL_FIELDS,
    ).drop(spans_col)


def find_repeated_phrases(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return each repeated `phrase` with `first_id`, the document where its windows first appear.

    Words are joined by a single space. Edge cases are handled as in `remove_repeated_passages`.
    """
    phrases = _find_phrases(_find_candidate_segments(docs, window), window)
    return phrases.select(F.col("text").cast("string").alias("phrase"), "first_id")


def _find_candidate_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return the segments that may be duplicated. All occurrences of a window share one shard.

    A common anchor, such as one in licence text, has different surrounding words in every document,
    so its shard would grow with the corpus. Its segments are filtered again using whole windows as
    anchors. This leaves copies of a few passages, which are combined map-side before the shuffle.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    full_texts = docs.select(doc_key(), F.lit(0).alias("offset"), text_bytes())
    segments = _filter_by_repeated_anchors(
        full_texts, window, max(1, window * 2 // 5), _SHARD_WORDS
    )
    common_segments = segments.filter("common").select("doc", "offset", "text")
    common_passages = _filter_by_repeated_anchors(
        common_segments, window, window, _COMMON_SHARD_WORDS
    )
    return segments.filter("not common").union(common_passages)


def _filter_by_repeated_anchors(
    texts: DataFrame, window: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return the segments whose anchors appear in more than one document.

    Each input text starts at word `offset` of `doc`. Segments with common anchors are salted with a
    `lane` column, and each lane gets its own automaton.
    """
    anchored = map_rows(
        texts,
        partial(_compute_anchors, window=window, width=anchor_words),
        _ANCHOR_SCHEMA,
    )
    runs = stored(anchored, "anchors").select(
        "doc", "offset", F.inline(F.arrays_zip("anchor", "start", "end"))
    )
    position = F.col("offset") + F.col("start")
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("doc.rank").alias("first_id"),
        F.max("doc.rank").alias("last_id"),
        F.min_by((position / shard_words).cast("int"), "doc.rank").alias("part"),
        (F.count("*") > _COMMON_ANCHOR_THRESHOLD).alias("common"),
    )
    shard = F.xxhash64(F.lit(anchor_words), "first_id", "part").alias("shard")
    routes = stored(
        anchor_stats.filter("first_id < last_id").select("anchor", shard, "common"),
        "routes",
    )
    candidate_runs = (
        salted_lookup_join(runs, routes, ["anchor"])
        .dropna(subset="shard")
        .groupBy("doc", "offset")
        .agg(
            F.collect_set(
                F.array("start", "end", "shard", F.col("common").cast("long"))
            )
        )
        .toDF("doc", "offset", "runs")
        .withColumn("runs", F.flatten(F.sort_array("runs")))
    )
    joined = join_to_texts(texts, candidate_runs, ["doc", "offset"])
    segments = map_rows(
        joined, partial(_extract_segments, window=window), _SEGMENT_SCHEMA
    )
    salt = F.xxhash64(F.monotonically_increasing_id()) % get_shuffle_partitions(
        texts.sparkSession
    )
    lane = F.when(F.col("common"), F.abs(salt)).otherwise(0)
    return stored(segments.withColumn("lane", lane), "stretches")


def _compute_anchors(texts: Iterator, window: int, width: int) -> Iterator[tuple]:
    """For each text, yield the `[start, end)` runs of consecutive windows that share an anchor."""
    hash_ngrams = NGramHasher(width)
    for row in texts:
        words = row.text.split()
        if len(words) >= window:
            anchors = _sliding_minimum(
                hash_ngrams(words).view(np.int64), window - width + 1
            )
            bounds = np.flatnonzero(
                np.r_[True, anchors[1:] != anchors[:-1], True]
            ).astype(np.int32)
            yield row.doc, row.offset, anchors[bounds[:-1]], bounds[:-1], bounds[1:]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(texts: Iterator, window: int) -> Iterator[tuple]:
    """Yield the text of each candidate run of windows, merging adjacent runs in the same shard."""
    for row in texts:
        words = row.text.split()
        for (shard, is_common), runs in groupby(
            row.runs.reshape(-1, 4).tolist(), lambda r: r[2:]
        ):
            for start, end in merge_spans(run[:2] for run in runs):
                text = b" ".join(words[start : end + window - 1])
                yield row.doc, row.offset + start, shard, bool(is_common), text


def _find_phrases(stretches: DataFrame, window: int) -> DataFrame:
    distinct_segments = stretches.groupBy("shard", "text").agg(
        F.min("doc.rank").alias("first_id"), F.max("doc.rank").alias("last_id")
    )
    by_shard = distinct_segments.repartition(
        get_shuffle_partitions(stretches.sparkSession), "shard"
    )
    sorted_segments = by_shard.sortWithinPartitions("shard", "first_id")
    confirm = partial(_confirm_phrases, window=window)
    return stored(
        map_rows(sorted_segments, confirm, "shard long, text binary, first_id long"),
        "phrases",
    )


def _confirm_phrases(stretches: Iterator, window: int) -> Iterator[tuple]:
    """Yield each shard's phrases. Expects distinct segments sorted by `shard` and `first_id`."""
    for shard, shard_segments in groupby(stretches, attrgetter("shard")):
        first_ids: dict[bytes, int] = {}
        phrases: dict[bytes, int] = {}
        for segment in shard_segments:
            text = segment.text
            starts = [0, *accumulate(len(word) + 1 for word in text.split())]
            windows = (
                text[start : end - 1] for start, end in zip(starts, starts[window:])
            )
            source_ids, end = (
                map(first_ids.setdefault, windows, repeat(segment.first_id)),
                0,
            )
            for first_id, run in groupby(source_ids):
                start, end = end, end + len(list(run))
                if first_id < segment.last_id:
                    phrases[text[starts[start] : starts[end + window - 1] - 1]] = (
                        first_id
                    )
        yield from ((shard, phrase, first_id) for phrase, first_id in phrases.items())


def _find_occurrences(stretches: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the word spans (`doc`, `start`, `end`) that match phrases from earlier documents."""
    num_partitions = get_shuffle_partitions(stretches.sparkSession)
    patterns = phrases.join(stretches.select("shard", "lane").distinct(), "shard")
    combined = patterns.unionByName(stretches, allowMissingColumns=True)
    patterns_first = combined.repartition(
        num_partitions, "shard", "lane"
    ).sortWithinPartitions("shard", "lane", F.col("first_id").isNull())
    return map_rows(
        patterns_first, _match_phrases, f"doc {DOC_KEY_TYPE}, start int, end int"
    )


def _match_phrases(rows: Iterator) -> Iterator[tuple]:
    for _, lane_rows in groupby(rows, attrgetter("shard", "lane")):
        automaton = None
        for is_phrase, group in groupby(
            lane_rows, lambda row: row.first_id is not None
        ):
            if is_phrase:
                automaton = PhraseAutomaton((row.text, row.first_id) for row in group)
            elif automaton:
                for row in group:
                    for start, end in merge_spans(
                        automaton.find(row.text, before=row.doc["rank"])
                    ):
                        yield row.doc, row.offset + start, row.offset + end


class PhraseAutomaton:
    """An Aho-Corasick automaton in which each symbol is a whole word."""

    def __init__(self, phrases: Iterable[tuple[bytes, int]]) -> None:
        self._symbols: dict[bytes, str] = {}
        self._automaton = ahocorasick.Automaton()
        for phrase, first_id in phrases:
            words = phrase.split()
            for word in set(words).difference(self._symbols):
                self._symbols[word] = chr(len(self._symbols) + 1)
            self._automaton.add_word(self._spelled(words), (len(words), first_id))
        self._automaton.make_automaton()

    def find(self, text: bytes, before: int) -> Iterator[tuple[int, int]]:
        """Yield the word spans that match phrases whose first id is less than `before`."""
        for last_index, (length, first_id) in self._automaton.iter(
            self._spelled(text.split())
        ):
            if first_id < before:
                yield last_index + 1 - length, last_index + 1

    def _spelled(self, words: list[bytes]) -> str:
        return "".join(map(self._symbols.get, words, repeat("\0")))
