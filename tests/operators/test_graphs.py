from __future__ import annotations

import random
from itertools import combinations, pairwise

from heatsieve.operators.components import connected_components
from heatsieve.operators.typos import find_typo_edges
from tests.support.brute_force import find_connected_components, is_one_edit_apart
from tests.support.builders import make_dataframe
from tests.support.compare import collect_tuples


def test_connected_components_of_long_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(400, 450)),
        (500, 500),
        (7, 7),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    components_df = connected_components(
        make_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert collect_tuples(components_df) == sorted(expected.items())


def test_typo_edges_yield_same_components_as_all_pairs_comparison(spark):
    rng = random.Random(6)
    words = {
        "".join(rng.choices("abé\U0001f321", k=rng.randint(1, 7))) for _ in range(300)
    }
    long_text = "".join(rng.choices("abc", k=3000))
    texts = sorted(
        words
        | {long_text, long_text[1:], long_text[:-1] + "x", "x" + long_text[1:-1] + "y"}
    )
    texts_df = make_dataframe(spark, enumerate(texts), "id bigint, text string")
    edges = [
        (texts[src], texts[dst])
        for src, dst in collect_tuples(find_typo_edges(texts_df))
    ]
    assert all(src == dst or is_one_edit_apart(src, dst) for src, dst in edges)
    brute_force_edges = (
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    )
    assert find_connected_components(texts, edges) == find_connected_components(
        texts, brute_force_edges
    )
