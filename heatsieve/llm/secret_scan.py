"""Detect and mask secrets: known patterns, and literals that flow into a sensitive name.

Patterns alone miss passwords that contain symbols or are built from constants with harmless names.
Assignments are therefore lexed as well: each constant is scored by the sensitivity of its name and
the entropy of its value, and the score propagates back to every literal it is built from. Scanning
does not require a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from heatsieve.llm.assignments import Assignment, lex_assignments
from heatsieve.llm.documents import text_bytes, with_struct_fields
from heatsieve.llm.stages import decode_utf8_texts, limit_arrow_batch_size

# Maps each kind to its regex and the minimum length of the last capture group.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
PATTERN_KINDS = tuple(_SECRET_PATTERNS)

# Sensitivity scores for names, normalized to space-separated lowercase words. The first match wins.
_SENSITIVITY_RULES = (
    (r"\b(public|example|dummy|max|min)\b", 0.0),
    (
        r"\b(name|id|type|path|file|dir|url|length|size|count|field|label|hint|timeout)$",
        0.0,
    ),
    (r"pass(word|wd|phrase)\b|secret\b|\b(pass|pwd)\b", 1.0),
    (r"(api|access|private|signing|encryption|master|auth) ?key\b", 1.0),
    (r"token\b|\bcredentials?\b", 0.9),
    (r"\b(auth|authorization|bearer|dsn|salt)\b", 0.7),
    (r"\bkey\b", 0.4),
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"\$?\{.*\}|\$\w+|<.*>|%\(\w+\)s|[x*.]+|none|null|true|false|change.?me|redacted|your[ _-].*",
    re.IGNORECASE,
)

# Plausibility saturates at this many bits of entropy. Bare words are down-weighted because they are
# more likely to be variables.
_FULL_SCORE_BITS = 24
_BARE_WORD_WEIGHT = 0.4

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("name", pa.string()),
            ("score", pa.float64()),
        ]
    )
)


class Finding(NamedTuple):
    """A secret's zero-based `[start, end)` span in code points, and the name that flagged it."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `secrets` column with the `scan_text` findings for each row's `text`.

    Null or empty texts have no findings, and long texts are not truncated. Rows are scanned
    independently, so duplicates get the same findings and other columns have no effect. Empty input
    returns no rows, and an existing `secrets` column is replaced.
    """
    secrets = _secrets_column(docs, min_score).alias("secrets")
    return with_struct_fields(docs, F.struct(secrets), ["secrets"])


def mask_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each character of `text` flagged by `find_secrets` with an asterisk."""

    def mask_span(text: Column, secret: Column) -> Column:
        return F.overlay(
            text, F.repeat(F.lit("*"), secret.end - secret.start), secret.start + 1
        )

    return docs.withColumn(
        "text", F.aggregate(_secrets_column(docs, min_score), F.col("text"), mask_span)
    )


def scan_text(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return findings sorted by start. Ties list `PATTERN_KINDS` first, then lexer findings.

    A lexer finding has kind `literal` if it is assigned directly to a sensitive name, or `constant`
    if it flows into one through other names.
    """
    pattern_findings = (
        Finding(kind, *match.span())
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[match.lastindex]) >= min_length
    )
    return sorted(
        [*pattern_findings, *_find_sensitive_literals(text, min_score)],
        key=lambda finding: finding.start,
    )


def _secrets_column(docs: DataFrame, min_score: float) -> Column:
    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text, min_score) for text in decode_utf8_texts(texts)],
            _FINDINGS_TYPE,
        )

    limit_arrow_batch_size(docs.sparkSession)
    return scan_batch(text_bytes())


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield the literals whose direct or propagated score is at least `min_score`.

    Constants only reference earlier ones, so a single reverse pass propagates every score.
    """
    propagated: dict[Assignment, tuple[float, str]] = {}
    for assignment in reversed(lex_assignments(text)):
        kind, score, name = (
            "literal",
            _score_assignment(assignment, text),
            assignment.name,
        )
        if score < propagated.get(assignment, (0.0, ""))[0]:
            kind, (score, name) = "constant", propagated[assignment]
        if score >= min_score:
            for source in assignment.sources:
                propagated[source] = max(
                    propagated.get(source, (0.0, "")), (score, name)
                )
            yield from (
                Finding(kind, *span, name, score) for span in assignment.literals
            )


def _score_assignment(assignment: Assignment, text: str) -> float:
    """Return a score from 0 to 1: the name's sensitivity times the value's plausibility."""
    non_placeholder_flags = (
        not _PLACEHOLDER.fullmatch(text, *span) for span in assignment.literals
    )
    if not (assignment.sources or any(non_placeholder_flags)):
        return 0.0
    normalized_name = " ".join(_NAME_WORD.findall(assignment.name)).lower()
    sensitivity = next(
        (
            value
            for pattern, value in _SENSITIVITY_RULES
            if re.search(pattern, normalized_name)
        ),
        0.0,
    )
    counts = assignment.characters
    length = assignment.characters.total()
    entropy = sum(
        n / length * (math.log2(length) - math.log2(n)) for n in counts.values()
    )
    plausibility = min(1.0, entropy * min(length, _FULL_SCORE_BITS) / _FULL_SCORE_BITS)
    is_bare_word = not assignment.quoted and all(
        char.isalpha() or char in "_." for char in counts
    )
    return sensitivity * plausibility * (_BARE_WORD_WEIGHT if is_bare_word else 1.0)
