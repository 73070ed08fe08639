from __future__ import annotations

import random

from heatsieve.llm.repeated_passages import (
    PhraseAutomaton,
    find_repeated_phrases,
    remove_repeated_passages,
)
from tests.llm import plain
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_words,
)
from tests.support.compare import collect_rows, collect_tuples


def test_automaton_finds_nested_and_overlapping_whole_word_matches():
    automaton = PhraseAutomaton([(b"a b a", 1), (b"b a", 2), (b"c c", 9)])
    matches = automaton.find(b"xa b a b a b a c c", before=9)
    assert sorted(matches) == [(1, 3), (2, 5), (3, 5), (4, 7), (5, 7)]


def test_removal_matches_brute_force_reference(spark):
    """A tiny vocabulary produces many frequent anchors and overlaps of every length."""
    rng = random.Random(2)
    licence = generate_words(1, 30)
    base_words = generate_words(2, 3000)
    texts = [rng.choices("abc", [6, 3, 1], k=rng.randrange(90)) for _ in range(150)]
    texts += [
        generate_words(n, n % 9)
        + licence[n % 7 : 30 - n % 19]
        + generate_words(n % 5, 6)
        for n in range(150)
    ]
    texts += [replace_random_words(base_words, seed, 150) for seed in range(4)]
    corpus = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    cleaned_rows = collect_rows(
        remove_repeated_passages(make_documents(spark, corpus), window=10)
    )
    assert {
        row["doc_id"]: row["text"].split() for row in cleaned_rows
    } == plain.remove_duplicate_spans(corpus, 10)
    assert all(
        row["n_words"] - row["n_removed"] == len(row["text"].split())
        for row in cleaned_rows
    )


def test_handles_edge_case_rows(spark):
    passage, other_passage, long_text = (
        " ".join(generate_words(seed, n)) for seed, n in enumerate([50, 50, 150_000])
    )
    truncated_passage = passage.split(" ", 1)[1]
    rows = [
        *[(1, None), (2, ""), (3, passage), (3, passage), (3, f"{passage} too")],
        (4, f" before\t{passage.replace(' ', chr(10))}  after\n"),
        *[
            (5, truncated_passage),
            (6, f"{other_passage} {other_passage}"),
            (None, other_passage),
        ],
        *[
            (7, long_text),
            (8, f"{long_text} {passage} end"),
            (9, "a " * 20_000),
            (10, "a " * 60),
        ],
    ]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "N_WORDS", "offset", "_spans"
    )
    cleaned_rows = collect_rows(remove_repeated_passages(docs))
    changed = {
        row["doc_id"]: (row["text"], row["removed"])
        for row in cleaned_rows
        if row["n_removed"]
    }
    assert changed == {
        4: (" before\tafter\n", [{"start": 1, "end": 51}]),
        8: ("end", [{"start": 0, "end": 150_050}]),
        10: ("", [{"start": 0, "end": 60}]),
        None: ("", [{"start": 0, "end": 50}]),
    }
    unchanged = [
        (row["doc_id"], row["text"]) for row in cleaned_rows if not row["n_removed"]
    ]
    assert sorted(unchanged) == [row for row in rows if row[0] not in changed]
    assert (
        preserves_conflicting_columns(cleaned_rows) and "N_WORDS" not in cleaned_rows[0]
    )


def test_repeated_phrases_report_first_document_id(spark):
    rows = [
        (1, "a b c d e x"),
        (2, "y a b c d e f g h"),
        (3, "d e f g h"),
        (4, "p q r s"),
    ]
    phrases_df = find_repeated_phrases(make_documents(spark, rows), window=4)
    assert {
        (phrase, first_doc_id) for phrase, first_doc_id in collect_tuples(phrases_df)
    } == {
        ("a b c d e", 1),
        ("d e f g h", 2),
    }
