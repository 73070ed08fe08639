from __future__ import annotations

from statistics import fmean

import pytest

from heatsieve.llm import near_duplicates as module
from heatsieve.llm.minhash import MinHash
from heatsieve.llm.near_duplicates import find_near_duplicates
from tests.llm import plain
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    replace_random_words,
    generate_words,
)
from tests.support.compare import collect_tuples


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)

    def estimate_jaccard(seed: int) -> float:
        words = [f"{seed}-{n}".encode() for n in range(400 - shared)]
        left, right = (
            minhash.sketch(b" ".join(doc_words))
            for doc_words in (words[:200], words[-200:])
        )
        assert len(left.signature) * 8 == minhash.minima * bits
        return minhash.estimates(
            minhash.planes(left.signature), minhash.planes(right.signature)
        )[0]

    assert fmean(map(estimate_jaccard, range(100))) == pytest.approx(
        shared / (400 - shared), abs=0.02
    )


def test_components_match_all_pairs_reference_when_buckets_are_split(
    spark, monkeypatch
):
    """Most pairs in the group are near the threshold, so its first node matches only a few others."""
    base_words = generate_words(1, 200)
    licence = generate_words(2, 120)
    texts = [
        replace_random_words(base_words, seed, 1 + seed % 6)
        for seed in range(120, 0, -1)
        if seed % 6 or seed < 9
    ]
    texts += [licence + generate_words(seed, 5 + seed % 40) for seed in range(100, 180)]
    texts += [
        generate_words(3, 700)[start : start + 200] for start in range(0, 500, 14)
    ]
    texts += [generate_words(seed, 50) for seed in range(200, 230)] * 2
    corpus = [(index * 7 % 1000, " ".join(words)) for index, words in enumerate(texts)]
    expected = plain.find_duplicate_components(corpus, 3, "0.85")
    assert 100 < sum(is_canonical for *_, is_canonical in expected) < len(corpus) - 100

    monkeypatch.setattr(module, "_HOST_LOAD", 8000)
    monkeypatch.setattr(module, "_GUEST_LOAD", 12_000)
    assert (
        collect_tuples(
            find_near_duplicates(make_documents(spark, corpus), MinHash(3, 0.85))
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(1, 150_000)
    borderline_words = generate_words(2, 14)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n")],
        *[(6, "Two  WORDS"), (6, "Two  WORDS"), (7, "two\twords"), (None, "two words")],
        *[(8, "É"), (9, "é")],
        *[
            (10, " ".join(borderline_words)),
            (11, " ".join(borderline_words[:12])),
            (12, " ".join(borderline_words[3:])),
        ],
        *[
            (21, " ".join(long_doc_words)),
            (20, " ".join(["new", *long_doc_words[10_000:]])),
        ],
        (22, " ".join(long_doc_words[:100_000])),
    ]
    assert collect_tuples(
        find_near_duplicates(
            add_conflicting_columns(make_documents(spark, rows), "node", "bands")
        )
    ) == [
        (None, 1, 6, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)],
        *[(6, 1, 6, True), (6, 1, 6, True), (7, 1, 6, False)],
        *[(8, 1, 8, True), (9, 1, 9, True)],
        *[(10, 10, 10, True), (11, 8, 10, False), (12, 7, 12, True)],
        *[(20, 139_997, 20, True), (21, 149_996, 20, False), (22, 99_996, 22, True)],
    ]


@pytest.mark.parametrize("settings", [{"threshold": 0}, {"bits": 9}, {"minima": 100}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
