"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.builders import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "_DOC",
    "_fields",
    "lane",
    "hash",
    "row",
    "lot",
    "_lot",
    "kept",
    "a.b c",
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from rows of ID, text and optional language and source."""
    return make_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each set to the literal "mine"."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words with almost no repeated bigrams."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(100_000)}" for _ in range(num_words)]


def replace_random_words(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced by new ones."""
    edited = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        edited[index] = f"edit{seed}-{index}"
    return edited
