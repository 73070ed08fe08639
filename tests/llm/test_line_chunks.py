from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from heatsieve.llm.line_chunks import (
    ChunkingConfig,
    extract_line_chunks,
    remove_repeated_chunks,
)
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    preserves_conflicting_columns,
    generate_words,
)
from tests.support.brute_force import group_by
from tests.support.compare import collect_rows, collect_tuples
from tests.support.plans import get_physical_plan


def collect_chunks(docs, chunking: ChunkingConfig) -> dict[int, list[tuple[int, int]]]:
    chunks = collect_tuples(
        extract_line_chunks(docs, chunking), "doc.rank", "start", "end"
    )
    return group_by(chunks, lambda row: row[0], lambda row: row[1:])


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, radius=3)]
)
def test_chunks_cover_text_and_insertion_preserves_distant_boundaries(spark, chunking):
    lines = generate_words(1, 600)
    rows = [(1, "\n".join(lines)), (2, "\n".join([*generate_words(2, 7), *lines]))]
    original, shifted = collect_chunks(make_documents(spark, rows), chunking).values()
    assert (original[0][0], original[-1][1]) == (0, 600)
    assert all(chunk[1] == next_chunk[0] for chunk, next_chunk in pairwise(original))
    assert min(end - start for start, end in original) == chunking.radius + 1
    assert 600 / len(original) == pytest.approx(2 * chunking.radius + 1, rel=0.15)
    assert {(start + 7, end + 7) for start, end in original if start > 6} <= set(
        shifted
    )


@pytest.mark.parametrize(
    "line_hash", [F.xxhash64, lambda line: F.xxhash64(line.substr(-1, 1))]
)
def test_removes_only_exact_duplicates_of_earlier_chunks(spark, line_hash):
    """The second hash function causes hash collisions for most chunks."""
    rng = random.Random(3)
    footer = generate_words(0, 12)
    common_lines = ["x1", "y1", "z2", " "]
    texts = [
        generate_words(n % 25, n % 11) + rng.choices(common_lines, k=8)
        for n in range(90)
    ]
    texts = [lines + footer * (doc_id % 3) for doc_id, lines in enumerate(texts)]
    docs = make_documents(spark, enumerate(map("\n".join, texts)))
    chunking = ChunkingConfig(line_hash=line_hash)

    first_seen, expected = {}, []
    for doc_id, chunks in collect_chunks(docs, chunking).items():
        nonblank_indices = [
            index for index, line in enumerate(texts[doc_id]) if line != " "
        ]
        removed_indices = set()
        for start, end in sorted(
            {*chunks, *((i, j + 1) for i, j in pairwise(nonblank_indices))}
        ):
            chunk = tuple(texts[doc_id][start:end])
            first_end = first_seen.setdefault(chunk, (doc_id, end))
            if first_end <= (doc_id, start) and len(chunk) - chunk.count(" ") >= 2:
                removed_indices.update(range(start, end))
        remaining_lines = [
            line
            for index, line in enumerate(texts[doc_id])
            if index not in removed_indices
        ]
        expected.append(
            (
                doc_id,
                "\n".join(remaining_lines),
                len(texts[doc_id]) - len(remaining_lines),
            )
        )
    cleaned_df = remove_repeated_chunks(docs, chunking)
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_lines_removed") == expected
    assert sum(num_removed for *_, num_removed in expected) > 800
    assert "Python" not in get_physical_plan(cleaned_df) + get_physical_plan(
        extract_line_chunks(docs)
    )


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=1, radius=3)]
)
def test_repeated_line_is_chunked_and_deduplicated_within_and_across_documents(
    spark, chunking
):
    texts = [
        ["again"] * 181 + generate_words(1, 5),
        generate_words(2, 5) + ["again"] * 90 + generate_words(3, 5),
    ]
    docs = make_documents(spark, enumerate(map("\n".join, texts)))
    min_chunk_size = chunking.radius + 1
    for chunks in collect_chunks(docs, chunking).values():
        assert all(
            min_chunk_size <= end - start <= 5 + 2 * min_chunk_size
            for start, end in chunks
        )
    cleaned_rows = collect_tuples(
        remove_repeated_chunks(docs, chunking), "doc_id", "text"
    )
    first, second = (text.split("\n") for _, text in cleaned_rows)
    assert (
        min_chunk_size <= first.count("again") < 5 * min_chunk_size
        and second.count("again") < 3 * min_chunk_size
    )
    assert {*first, *second} == {*texts[0], *texts[1]}


def test_fully_removes_short_duplicate_blocks_regardless_of_context(spark):
    source_lines = generate_words(0, 12)
    blocks = [
        source_lines[start : start + size]
        for size in range(2, 7)
        for start in range(13 - size)
    ]
    blocks += [["again"] * 5, ["one", "", "two"]]
    first_doc_lines = [*source_lines, "one", "", "two", *["again"] * 9]
    texts = [first_doc_lines] + [
        [f"above{n}", *block, f"below{n}"] for n, block in enumerate(blocks)
    ]
    cleaned_df = remove_repeated_chunks(
        make_documents(spark, enumerate(map("\n".join, texts)))
    )
    first_row, *later_rows = sorted(
        collect_rows(cleaned_df), key=lambda row: row["doc_id"]
    )
    assert first_row["text"] == "\n".join(first_doc_lines[:-7])
    assert [row["text"] for row in later_rows] == [
        f"above{n}\nbelow{n}" for n in range(len(blocks))
    ]
    assert [row["removed"] for row in later_rows] == [
        [{"start": 1, "end": 1 + len(b)}] for b in blocks
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_words(1, 60_000))
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "one line"),
            (4, "one line"),
            (5, "\n\n\n"),
            (6, "\n\n\n"),
        ],
        *[(7, "a\nb"), (7, "a\nb"), (8, "a\nb"), (None, "a\nb"), (9, "a\nb\r")],
        *[(10, long_text), (11, long_text)],
    ]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "n_lines", "_lines", "_ranges"
    )
    cleaned_rows = collect_rows(remove_repeated_chunks(docs))
    emptied = {
        row["doc_id"]: (row["text"], row["n_lines"])
        for row in cleaned_rows
        if row["removed"]
    }
    assert emptied == {8: ("", 2), None: ("", 2), 11: ("", 60_000)}
    unchanged = [
        (row["doc_id"], row["text"]) for row in cleaned_rows if not row["removed"]
    ]
    assert sorted(unchanged) == [row for row in rows if row[0] not in emptied]
    assert preserves_conflicting_columns(cleaned_rows)
