from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from heatsieve.llm.mixing import (
    MixtureConfig,
    allocate_copies,
    mix_sources,
    named_weights,
    round_robin_weights,
)
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    preserves_conflicting_columns,
)
from tests.support.brute_force import group_by
from tests.support.compare import collect_rows
from tests.support.plans import get_physical_plan


def compute_target_sizes(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    """Allocate the word budget by weight, iteratively redistributing the excess from capped sources."""
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: words_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > max_copies * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: max_copies * sizes[source] for source in sources_over_cap
        }


def test_targets_are_redistributed_and_met_within_half_a_document(spark):
    rng = random.Random(1)
    doc_counts = {
        "B": 12,
        "a": 3000,
        "b": 700,
        "c": 330,
        "\uff5e": 900,
        "\U0001f321": 80,
        None: 600,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randrange(1, 40), None, source)
        for n, source in enumerate(sources)
    ]
    allocated_df = allocate_copies(
        make_documents(spark, rows), MixtureConfig(round_robin_weights(5, 2, 1))
    )
    rows_by_source = group_by(
        collect_rows(allocated_df), lambda row: row["source"], lambda row: row
    )

    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    expected = compute_target_sizes(sizes, dict(zip(doc_counts, [5, 2, 1] * 3)))
    assert (
        1
        < sum(expected[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 2
    )
    for source, source_rows in rows_by_source.items():
        assert (source_rows[0]["source_size"], len(source_rows)) == (
            sizes[source],
            doc_counts[source],
        )
        assert source_rows[0]["target"] == pytest.approx(expected[source])
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - expected[source]
            )
            <= 20
        )
        base_copies = int(expected[source] // sizes[source])
        assert {row["copies"] for row in source_rows} <= {
            base_copies,
            min(base_copies + 1, 3),
        }
    assert "Python" not in get_physical_plan(allocated_df)


@pytest.mark.parametrize(("size_bias", "chances"), [(1, [0.1, 0.3]), (0, [0.25, 0.25])])
def test_samples_documents_with_expected_probabilities(spark, size_bias, chances):
    text_col = F.repeat(F.lit("w "), (1 + F.col("id") % 2 * 2).cast("int")).alias(
        "text"
    )
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), text_col, F.lit("a").alias("source")
    )
    config = MixtureConfig(named_weights({"a": 1}), volume=0.25, size_bias=size_bias)
    copies_by_size = group_by(
        collect_rows(allocate_copies(docs, config)),
        lambda row: row["size"],
        lambda row: row["copies"],
    )
    assert [fmean(copies_by_size[1]), fmean(copies_by_size[3])] == pytest.approx(
        chances, abs=0.012
    )


def test_skips_oversized_document_in_favour_of_smaller_ones(spark):
    sizes = [300, *[3] * 100]
    rows = [
        (n, "w " * size, None, f"source {n // 101}")
        for n, size in enumerate(sizes * 10)
    ]
    config = MixtureConfig(round_robin_weights(1), volume=0.3)
    words_by_source = Counter()
    for row in collect_rows(allocate_copies(make_documents(spark, rows), config)):
        words_by_source[row["source"]] += row["size"] * row["copies"]
    assert list(words_by_source.values()) == [180] * 10


def test_edge_case_rows_are_mixed_as_allocated_regardless_of_partitioning(spark):
    rows = [
        *[(1, None, "en", "wordless"), (2, " ", None, "wordless")],
        *[
            (3, "w " * 100_000, None, "unwanted"),
            (4, "x y", None, None),
            (None, "z", None, None),
        ],
        *[
            (5, "", None, None),
            *[(n // 2, "w " * 1000, None, "pairs") for n in range(20, 100)],
        ],
    ]
    config = MixtureConfig(
        named_weights({"wordless": 1, None: 1, "pairs": 1, "absent": 9})
    )
    docs = add_conflicting_columns(
        make_documents(spark, rows), "size", "_quota", "_copy"
    )
    copies = Counter()
    for row in collect_rows(allocate_copies(docs, config)):
        copies[row["doc_id"]] += row["copies"]
    assert [copies[doc_id] for doc_id in (1, 2, 3, 4, None, 5)] == [0, 0, 0, 3, 3, 3]
    assert Counter(copies[doc_id] for doc_id in range(10, 50)) == {4: 30, 6: 10}

    mixed_rows = collect_rows(mix_sources(docs.repartition(5, "text"), config))
    assert Counter(row["doc_id"] for row in mixed_rows) == copies
    assert list(mixed_rows[0]) == docs.columns and preserves_conflicting_columns(
        mixed_rows
    )
