"""Tests for URL classification. All URLs are synthetic."""

from __future__ import annotations

import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from heatsieve.llm.queries import URL_RULES
from heatsieve.llm.url_filter import BoostingConfig, classify_urls, train_url_classifier
from heatsieve.llm.urls import extract_host, lexical_features, extract_path
from tests.llm.corpora import add_conflicting_columns, preserves_conflicting_columns
from tests.support.builders import make_dataframe
from tests.support.compare import collect_rows
from tests.support.plans import get_physical_plan

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs; blocked ones have a hex host, many parameters or a .test suffix."""
    rng = random.Random(seed)

    def make_url(variant: int) -> str:
        word = "".join(rng.choices(["ka", "lo", "mi", "ren", "tu"], k=4))
        host = f"{rng.getrandbits(40):x}" if variant == 1 else word
        query = "&".join("a=1" for _ in range(rng.randrange(2) + 4 * (variant == 2)))
        suffix = "test" if variant == 3 else rng.choice(["example", "invalid"])
        return f"https://{host}.{suffix}/{word}/{rng.randrange(999)}?{query}"

    return [(make_url(i % 6), i % 6 in (1, 2, 3)) for i in range(count)]


@pytest.fixture(scope="module")
def classifier(spark):
    edge_cases = [
        (None, True),
        ("", False),
        ("x", None),
        *[("http://a.example/", True)] * 500,
    ]
    train_df = add_conflicting_columns(
        make_dataframe(
            spark, generate_labelled_urls(1, 2000) + edge_cases, LABELLED_URL_SCHEMA
        ),
        "label",
        "features",
    )
    return train_url_classifier(train_df, BoostingConfig(trees=4, max_examples=600))


def test_model_classifies_unseen_urls_without_a_shuffle(spark, classifier):
    classified_df = classify_urls(
        make_dataframe(spark, generate_labelled_urls(2, 600), LABELLED_URL_SCHEMA),
        classifier,
    )
    assert (
        fmean(
            (row["verdict"] == "block") == row["blocked"]
            for row in collect_rows(classified_df)
        )
        > 0.97
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(classified_df)
    assert classifier.statistics.agg(F.max("urls")).first()[0] == 600


def test_longest_matching_rule_applies_and_malformed_urls_are_classified(
    spark, classifier
):
    long_path = "/en/" + "a/" * 200_000
    expected = {
        "https://WWW.Example.com/en/A?x=/#": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        f"http://example.com{long_path}": ("example.com", long_path, "example.com/en/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "ftp://net/es/\nx://y": ("net", "/es/\nx://y", "net/es/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None),
        **dict.fromkeys(["example.com/en/", "://", "", None], ("", "", None)),
    }
    pages_df = add_conflicting_columns(
        make_dataframe(spark, [(url,) for url in expected] * 2, "url string"),
        "HOST",
        "rule",
    )
    classified_rows = collect_rows(classify_urls(pages_df, classifier, URL_RULES))
    assert len(classified_rows) == 2 * len(expected) and preserves_conflicting_columns(
        classified_rows
    )
    rule_verdicts = {str(rule): rule.verdict for rule in URL_RULES}
    for row in classified_rows:
        assert (row["host"], row["path"], row["rule"]) == expected[row["url"]]
        model_verdict = "block" if row["block_probability"] > 0.5 else "allow"
        assert row["verdict"] == rule_verdicts.get(row["rule"], model_verdict)


def test_lexical_features(spark):
    url = F.lit("https://a-11.org/x/y%20z?p=1&q=2#top")
    features = lexical_features(url, extract_host(url), extract_path(url))
    [row] = collect_rows(spark.range(1).withColumns(features))
    expected = {
        "length": 36,
        "path_depth": 2,
        "host_depth": 2,
        "parameters": 2,
        "escapes": 1,
    }
    expected |= {"digit_ratio": 6 / 36, "host_digit_ratio": 0.25, "host_entropy": 2.75}
    assert {name: row[name] for name in expected} == pytest.approx(expected)
