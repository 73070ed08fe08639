"""Column expressions for URL parsing, lexical features and allow/block rule matching."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths starting with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Return the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text between the first `://` and the next `/`, `?` or `#`.
    """
    return F.translate(
        _extract_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the path: the text after the host, up to `?` or `#`."""
    return _extract_part(url, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches.

    Ties go to the first rule listed.
    """

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, longest_first), no_match)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the numeric lexical features of a URL, which must not be null."""
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "symbol_ratio": _match_ratio(url, "[^A-Za-z0-9]"),
        "host_hyphens": _count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(_extract_part(url, 3), "[^&;]+"),
        "escapes": _count_matches(url, "%[0-9A-Fa-f]{2}"),
        "is_https": _count_matches(url, "^(?i)https:"),
        "top_level_length": F.length(F.substring_index(host, ".", -1)),
    }


def extract_affixes(host: Column, path: Column) -> dict[str, Column]:
    """Return the host and path affixes used to aggregate statistics over the labelled URLs."""
    return {
        "top_level": F.substring_index(host, ".", -1),
        "second_level": F.substring_index(host, ".", -2),
        "third_level": F.substring_index(host, ".", -3),
        "extension": F.regexp_extract(path, r"\.(\w{1,8})$", 1),
        "first_folder": F.substring_index(path, "/", 2),
    }


def _extract_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's character distribution, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)
