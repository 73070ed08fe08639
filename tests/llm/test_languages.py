"""Language identification tests on the sample corpus and on synthetic, syllable-based languages."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from heatsieve.llm.char_grams import extract_ngrams
from heatsieve.llm.kneser_ney import count_ngrams, compute_cross_entropies, fit_models
from heatsieve.llm.languages import (
    drop_rejected_languages,
    identify_languages,
    train_language_identifier,
)
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    preserves_conflicting_columns,
)
from tests.support.builders import make_dataframe
from tests.support.compare import collect_rows, collect_tuples

SYLLABLES = {
    "north": ["ka", "ri", "ten", "sol", "ma", "ne"],
    "south": ["ka", "ro", "tin", "sal", "mé", "ne"],
    "east": ["жа", "ли", "мор", "ту"],
    "unheard": ["ak", "irs", "net", "olm", "ek"],
}


def generate_text(language: str, seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def get_ngrams(text: str, order: int) -> list[str]:
    padded = "^" * (order - 1) + text + " "
    return [padded[start : start + order] for start in range(len(text) + 1)]


def kneser_ney_probability(counts_by_order: list[Counter], ngram: str) -> float:
    """Compute the Kneser-Ney probability from per-order n-gram counts using the textbook recursion."""
    if not ngram:
        return 2.0**-16
    counts = counts_by_order[len(ngram) - 1]
    lower_order_prob = kneser_ney_probability(counts_by_order, ngram[1:])
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    labels = ["north", "south", "east"] * 150
    rows = [
        (n, generate_text(lang, n, 5 + n % 80), lang) for n, lang in enumerate(labels)
    ]
    rows += [
        (None, None, "void"),
        (1, "123", "digits"),
        (2, generate_text("unheard", 0, 500), None),
    ]
    return train_language_identifier(
        add_conflicting_columns(make_documents(spark, rows), "model", "language")
    )


def test_normalizes_text_to_lowercase_letters_and_single_spaces():
    [ngrams] = extract_ngrams(["", "12!", "  Éa,\0^ b", "c\u0301?"], order=3)
    decoded = ["".join(map(chr, ngram)) for ngram in ngrams.distinct[ngrams.sequence]]
    assert decoded == get_ngrams("éa b", 3) + get_ngrams("c\u0301", 3)
    assert (ngrams.owners.tolist(), ngrams.starts.tolist()) == ([2, 3], [0, 5])


def test_models_match_reference_and_sum_to_one_after_pruning(spark):
    texts = [generate_text("north", seed, 12) for seed in range(9)]
    counts_by_order = [
        Counter(ngram for text in texts for ngram in get_ngrams(text, 3))
    ]
    while len(counts_by_order) < 3:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    training_df = make_dataframe(
        spark, [(0, text.encode()) for text in texts], "model int, text binary"
    )
    counts = count_ngrams(training_df.repartition(2), order=3)
    full_model, pruned_model = (
        fit_models(counts, 1, 3, max_ngrams)[0] for max_ngrams in (10**6, 60)
    )

    unseen_text = f"{generate_text('south', 1, 20)} xyz"
    expected = [
        -math.log2(kneser_ney_probability(counts_by_order, ngram))
        for ngram in get_ngrams(unseen_text, 3)
    ]
    [num_chars], [entropies] = compute_cross_entropies(
        [unseen_text], [full_model, pruned_model], 3
    )
    assert (num_chars, entropies[0]) == (
        len(expected),
        pytest.approx(np.mean(expected)),
    )
    assert entropies[1] != pytest.approx(entropies[0])
    ka_trigrams = np.column_stack(
        [np.tile([ord("k"), ord("a")], (2**16, 1)), np.arange(2**16)]
    )
    for model in (full_model, pruned_model):
        assert np.exp2(
            -model.bits(ka_trigrams.astype(np.uint32))
        ).sum() == pytest.approx(1)


def test_model_retains_rare_ngrams_regardless_of_language_count(spark):
    """The text uses random letters so that thousands of n-grams occur only once."""
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=4000))
    counts_by_order = [Counter(get_ngrams(text, 4))]
    while len(counts_by_order) < 4:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    rows = [
        (0, text, "a"),
        *((n, generate_text("north", n, 3), f"b{n}") for n in range(1, 100)),
    ]
    model = train_language_identifier(make_documents(spark, rows)).models[0]

    expected = [
        -math.log2(kneser_ney_probability(counts_by_order, ngram))
        for ngram in get_ngrams(text[:50], 4)
    ]
    _, [[entropy]] = compute_cross_entropies([text[:50]], [model], 4)
    assert entropy == pytest.approx(np.mean(expected))


def test_identifies_unseen_texts_and_rejects_only_unknown_language(spark, identifier):
    labels = list(SYLLABLES) * 100
    rows = [
        (n, generate_text(lang, 1000 + n, 20 + n), lang)
        for n, lang in enumerate(labels)
    ]
    assert identifier.languages == ["east", "north", "south"]
    for row in collect_rows(
        identify_languages(make_documents(spark, rows), identifier)
    ):
        assert row["rejected"] == (row["lang"] == "unheard")
        assert row["lang_pred"] == row["lang"] or row["rejected"]
        assert row["lang_pred"] in identifier.languages and 0 <= row["score"] <= 1


def test_rejects_corpus_language_excluded_from_training(spark, datasets):
    docs = spark.read.parquet(str(datasets / "sf0.01" / "documents.parquet"))
    predictions_df = identify_languages(
        docs, train_language_identifier(docs.filter("lang != 'en'"))
    )
    results = collect_tuples(predictions_df, "lang", "rejected")
    assert fmean(rejected for lang, rejected in results if lang == "en") > 0.95
    assert fmean(rejected for lang, rejected in results if lang != "en") < 0.01


def test_handles_edge_case_rows(spark, identifier):
    mostly_south = (
        f"{generate_text('north', 1, 1000)} " * 10
        + f"{generate_text('south', 1, 1000)} " * 400
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?\u0301"),
        (4, mostly_south),
        *[(None, "ЖАЛИ!")] * 2,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "score", "rejected", "_measured"
    )
    predictions_df = identify_languages(docs, identifier)
    assert collect_tuples(predictions_df, "doc_id", "lang_pred", "rejected") == [
        *[(None, "east", False)] * 2,
        *[(doc_id, "und", True) for doc_id in (1, 2, 3)],
        (4, "south", False),
    ]
    accepted_rows = collect_rows(drop_rejected_languages(docs, identifier))
    assert [row["score"] for row in accepted_rows] == [
        "mine"
    ] * 3 and preserves_conflicting_columns(accepted_rows)


def test_breaks_ties_alphabetically_and_rejects_all_without_training_data(spark):
    docs = make_documents(spark, [(1, "same", "b"), (2, "same", "a")])
    for training_df, expected in ((docs, ("a", False)), (docs.limit(0), ("und", True))):
        predictions_df = identify_languages(
            docs, train_language_identifier(training_df)
        )
        assert collect_tuples(predictions_df, "lang_pred", "rejected") == [expected] * 2
