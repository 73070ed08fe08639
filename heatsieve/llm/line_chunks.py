"""Multi-line deduplication using content-defined chunking. No Python runs on the executors.

A rolling hash is computed over a document's line hashes, and a chunk starts at each local minimum.
A boundary therefore depends only on nearby lines: inserting or deleting a line does not move
distant boundaries, and a shared block is chunked the same way wherever it appears. The hash is
constant within a run of identical lines, so boundaries there are placed at fixed intervals from the
start of the run.

Near the edges of a shared block, boundaries depend on the surrounding unshared lines, and in a
short block this affects every boundary. The minimum-length chunk starting at each line is therefore
compared as well. These chunks overlap, and the repeated ones cover a shared block from its first
word to its last, regardless of the surrounding text.

Only chunk hashes are shuffled at first. Chunks with a duplicate hash are then fetched and compared
byte for byte, so a hash collision never causes a removal.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatsieve.functions.columns import with_columns_once
from heatsieve.llm.documents import (
    WORD_PATTERN,
    doc_key,
    join_to_texts,
    unique_column_name,
    with_struct_fields,
    with_doc_result,
)
from heatsieve.llm.stages import salted_lookup_join, stored


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    The rolling hash covers `window` lines, and a boundary is a local minimum within `radius`
    positions. Chunks then have more than `radius` lines, unless the whole document is shorter, and
    `2 * radius + 1` on average. `line_hash` maps a line to a long.
    """

    window: int = 2
    radius: int = 1
    line_hash: Callable[[Column], Column] = F.xxhash64

    def __post_init__(self) -> None:
        if not (1 <= self.window <= 64 and self.radius >= 1):
            raise ValueError("window must be from 1 to 64, and radius at least 1")


def extract_line_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each chunk's `doc`, `hash` and zero-based line range [`start`, `end`)."""
    return _hash_spans(_find_chunk_boundaries(docs, config), _chunk_spans())


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from each row's `text` the chunks whose bytes occur earlier in the corpus.

    Occurrences are ordered by id, nulls last, then by position in the text. Chunks with fewer than
    two lines containing a word are always kept. Lines are split on line feeds and may have any
    length. A block with more than `radius` lines containing a word is removed wherever it repeats,
    unless it overlaps its own first occurrence. Adds `n_lines`, `n_lines_removed` and `removed`,
    which lists the removed line ranges with overlapping chunks merged.

    A null text stays null and has no lines; an empty text has one line. Duplicate rows are treated
    as one document and get the same result. Empty input returns no rows. Existing columns with the
    output names are overwritten.
    """
    chunks = _hash_spans(
        _find_chunk_boundaries(docs, config),
        F.array_union(_chunk_spans(), _min_length_spans(config.radius)),
    )
    repeats = _merge_overlapping_ranges(
        _find_repeated_chunks(_find_candidate_chunks(docs, stored(chunks, "chunks")))
    )
    ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    ranges_col = unique_column_name(docs, "_ranges")
    with_ranges = with_doc_result(docs, repeats.groupBy("doc").agg(ranges), ranges_col)

    removed = F.coalesce(ranges_col, F.array())
    lines_col = unique_column_name(docs, "_lines")
    output_cols = {
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)),
        "n_lines_removed": F.aggregate(
            removed, F.lit(0), lambda acc, span: acc + span.end - span.start
        ),
        "removed": removed,
    }
    with_lines = with_struct_fields(
        with_ranges, F.struct(_lines().alias(lines_col)), [lines_col]
    )
    text = F.array_join(_exclude_ranges(F.col(lines_col), removed), "\n")
    return with_lines.withColumns({"text": text, **output_cols}).drop(
        ranges_col, lines_col
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _between(array_col: str, start: Column, end: Column) -> Column:
    """Return a non-empty array slice. Inside a lambda, `slice` would copy the whole array first."""
    return F.transform(
        F.sequence(start, end - 1), lambda index: F.get(array_col, index)
    )


def _find_chunk_boundaries(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Compute line `hashes`, non-blank line indices (`worded`) and chunk `starts` per `doc`."""
    hashes = F.transform(_lines(), lambda line: config.line_hash(line).cast("long"))
    non_blank = F.array_compact(
        F.transform(_lines(), lambda line, i: F.when(line.rlike(WORD_PATTERN), i))
    )
    df = with_columns_once(
        docs.select(doc_key(), "text"), {"hashes": hashes, "worded": non_blank}
    )
    df = df.drop("text")
    df = with_columns_once(
        df, {"rolling": _rolling_hashes(F.col("hashes"), config.window)}
    )
    rolling, radius = F.col("rolling"), config.radius
    df = with_columns_once(df, {"runs": _run_starts(rolling)})
    starts = F.concat(
        _chunk_starts(rolling, radius),
        _boundaries_in_runs(rolling, F.col("runs"), radius),
    )
    return with_columns_once(df, {"starts": F.sort_array(starts)})


def _pack_span(start: Column, end: Column) -> Column:
    """Pack a line range into a long, since `array_union` on structs takes quadratic time."""
    return F.shiftleft(start.cast("long"), 32) + (end - start)


def _chunk_spans() -> Column:
    """Return the packed span from each of the `starts` to the next, or to the document's end."""

    def build_span(start: Column, index: Column) -> Column:
        return _pack_span(
            start, F.coalesce(F.get("starts", index + 1), F.size("hashes"))
        )

    return F.transform("starts", build_span)


def _min_length_spans(radius: int) -> Column:
    """Return sliding spans of `radius + 1` non-blank lines, including blank lines between them."""
    spans = F.transform(
        "worded", lambda start, i: _pack_span(start, F.get("worded", i + radius) + 1)
    )
    return F.array_compact(spans)


def _hash_spans(chunked_docs: DataFrame, spans: Column) -> DataFrame:
    """Explode the spans into rows of `doc`, `hash`, `start` and `end`."""

    def hash_span(span: Column) -> Column:
        start = F.shiftright(span, 32).cast("int")
        end = start + (span % 2**32).cast("int")
        span_hash = F.xxhash64(_between("hashes", start, end))
        return F.struct(span_hash.alias("hash"), start.alias("start"), end.alias("end"))

    return chunked_docs.select("doc", F.inline(F.transform(spans, hash_span)))


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (buzhash) of the `window` lines ending at each line."""

    def rotate_hash(index: Column, lag: int) -> Column:
        value = F.coalesce(F.get(hashes, index - lag), F.lit(0).cast("long"))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    def hash_window(line_hash: Column, index: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_hash(index, lag)),
            range(1, window),
            line_hash,
        )

    return F.transform(hashes, hash_window)


def _chunk_starts(rolling: Column, radius: int) -> Column:
    """Return index 0 and the local minima that leave more than `radius` lines on either side."""

    def is_chunk_start(index: Column) -> Column:
        neighbours = [
            F.get(rolling, index + offset)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        in_bounds = index.between(radius + 1, F.size(rolling) - radius - 1)
        return (index == 0) | (
            in_bounds & (F.get(rolling, index) < F.least(*neighbours))
        )

    return F.filter(F.transform(rolling, lambda _, index: index), is_chunk_start)


def _run_starts(rolling: Column) -> Column:
    """Return the start index of each run of equal rolling hashes."""
    indices = F.transform(rolling, lambda _, index: index)
    return F.filter(
        indices, lambda i: ~F.get(rolling, i).eqNullSafe(F.get(rolling, i - 1))
    )


def _boundaries_in_runs(rolling: Column, run_starts: Column, radius: int) -> Column:
    """Place a boundary every `radius + 1` lines within constant-hash runs, away from any minima."""

    def split_run(start: Column, index: Column) -> Column:
        last = F.coalesce(F.get(run_starts, index + 1), F.size(rolling)) - radius - 1
        boundaries = F.sequence(start + radius, last, F.lit(radius + 1))
        return F.when(start + radius <= last, boundaries).otherwise(F.array())

    return F.filter(
        F.flatten(F.transform(run_starts, split_run)), lambda index: index > radius
    )


def _find_candidate_chunks(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return `place`, `hash` and `bytes` for multi-line chunks with a duplicate hash."""
    counts = chunks.groupBy("hash").count().filter("count > 1")
    hash_matches = salted_lookup_join(chunks, counts, ["hash"]).filter(
        F.col("count").isNotNull()
    )
    chunks_by_doc = hash_matches.groupBy("doc").agg(
        F.collect_set(F.struct("hash", "start", "end"))
    )

    def with_lines(chunk: Column) -> Column:
        return chunk.withField("lines", _between("lines", chunk.start, chunk.end))

    texts = join_to_texts(
        docs.select(doc_key(), "text"), chunks_by_doc.toDF("doc", "chunks"), "doc"
    )
    exploded = with_columns_once(texts, {"lines": _lines()}).select(
        "doc", F.inline(F.transform("chunks", with_lines))
    )
    candidates = exploded.filter(
        F.size(F.filter("lines", lambda line: line.rlike(WORD_PATTERN))) > 1
    ).select(
        F.struct("doc", "start", "end").alias("place"),
        "hash",
        F.array_join("lines", "\n").cast("binary").alias("bytes"),
    )
    return stored(candidates, "suspects")


def _find_repeated_chunks(candidates: DataFrame) -> DataFrame:
    """Return `doc`, `start` and `end` for duplicates that don't overlap their first occurrence."""
    first_occurrences = candidates.groupBy("hash", "bytes").agg(
        F.min("place").alias("place")
    )
    projection = "place.*", F.xxhash64("bytes").alias("digest")
    candidate_spans = candidates.select(*projection).alias("own")
    first_spans = stored(first_occurrences.select(*projection), "firsts").alias("first")
    overlaps = F.expr(
        "own.doc = first.doc and own.digest = first.digest and own.start < first.end"
    )
    return candidate_spans.join(first_spans, overlaps, "anti").drop("digest")


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping ranges within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("apart", F.col("start") >= prev_max_end)
    blocks = flagged.withColumn("block", F.count_if("apart").over(doc_window)).groupBy(
        "doc", "block"
    )
    return blocks.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "block"
    )


def _exclude_ranges(items: Column, ranges: Column) -> Column:
    """Return the items outside the given ranges, which must be sorted and disjoint."""

    def slice_before_range(index: Column) -> Column:
        start = F.coalesce(F.get(ranges, index - 1).end, F.lit(0))
        end = F.coalesce(F.get(ranges, index).start, F.array_size(items))
        return F.slice(items, start + 1, end - start)

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(ranges)), slice_before_range)
    )
