"""Pure-Python reference implementations of the operators, for small inputs.

A corpus is a list of (doc_id, text) pairs with unique IDs.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

Corpus = list[tuple[int, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def find_duplicate_components(
    corpus: Corpus, width: int, threshold: str
) -> list[tuple[int, int, int, bool]]:
    """Find connected components of near-duplicates by all-pairs Jaccard similarity.

    Return (doc ID, shingle count, smallest ID in the component, whether the
    document has that ID) for each document.
    """
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in corpus}
    components = {doc_id: {doc_id} for doc_id in shingles}
    min_similarity = Fraction(threshold)
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = 2 * min(len(left), len(right)) > len(right) * min_similarity and len(
            left & right
        )
        if overlap and overlap >= min_similarity * (len(left) + len(right) - overlap):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (i, len(shingles[i]), min(members), i == min(members))
        for i, members in components.items()
    )


def remove_duplicate_spans(corpus: Corpus, window: int) -> dict[int, list[str]]:
    """Return each document's words, dropping windows that occur in a document with a smaller ID."""
    seen_ngrams, remaining_words = set(), {}
    for doc_id, text in sorted(corpus, key=lambda row: row[0]):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen_ngrams]
        duplicate_indices = {
            index for start in starts for index in range(start, start + window)
        }
        remaining_words[doc_id] = [
            word for index, word in enumerate(words) if index not in duplicate_indices
        ]
        seen_ngrams.update(ngrams)
    return remaining_words


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def recall(
    hits: list[dict], vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> float:
    """Return the mean recall@k, asserting that each hit's score matches the exact dot product."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float64)
    retrieved_ids = defaultdict(set)
    for hit in hits:
        exact_score = np.dot(vectors[hit["query_id"]], vectors[hit["vec_id"]])
        assert np.isclose(hit["score"], exact_score, rtol=1e-12, atol=1e-12)
        retrieved_ids[hit["query_id"]].add(hit["vec_id"])
    recalls = []
    for query_id in query_ids:
        ranked_ids = ids[
            np.argsort(-(matrix * vectors[query_id]).sum(axis=1), kind="stable")
        ]
        ground_truth = set(ranked_ids[ranked_ids != query_id][:k])
        recalls.append(len(ground_truth & retrieved_ids[query_id]) / len(ground_truth))
    return float(np.mean(recalls))
