"""Fuzzy matching of strings at Damerau-Levenshtein distance 1, without pairwise comparison.

Each string yields a pattern for every possible edit position: the prefix, the suffix and, for a
transposition, the unordered character pair. Two strings are one edit apart if and only if they
share a pattern. A pattern is hashed as the XOR of its character hashes, each salted with its offset
from the start (prefix) or the end (suffix). A single running XOR then yields all patterns of a
string, so the cost scales with the total character count regardless of individual string length.
Two independent 64-bit hashes make false matches practically impossible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatsieve.operators.skew import lookup_join
from heatsieve.storage.scratch import materialize

_HASH_COLUMNS = ("first_hash", "second_hash")


def find_typo_edges(texts_df: DataFrame) -> DataFrame:
    """Return edges connecting strings one insertion, deletion, substitution or transposition apart.

    Expects distinct, non-empty `text` values with a unique `id`. Strings that share a pattern are
    linked to their minimum ID rather than pairwise, which gives the same connected components.
    """
    characters_df = texts_df.select(
        "id",
        F.length("text").alias("length"),
        F.posexplode(F.split("text", "")).alias("position", "character"),
    )
    hashed_df = characters_df.select(
        "id", *(_hash_patterns(name).alias(name) for name in _HASH_COLUMNS)
    )
    patterns_df = hashed_df.select(
        "id", F.inline(F.arrays_zip(*_HASH_COLUMNS))
    ).dropna()
    patterns_df = materialize(patterns_df, "typo-patterns")
    shared_patterns_df = (
        patterns_df.groupBy(*_HASH_COLUMNS)
        .agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
        .filter(F.col("least") < F.col("greatest"))
    )
    return lookup_join(patterns_df, shared_patterns_df, _HASH_COLUMNS).select(
        "id", "least"
    )


def _hash_patterns(seed: str) -> Column:
    """Build the array of edit pattern hashes for one character position."""
    text_window = Window.partitionBy("id")
    running_window = text_window.orderBy("position")
    position = F.col("position")
    character = F.col("character")
    next_character = F.lead(character).over(running_window)

    def hash_with_seed(*columns: Column) -> Column:
        return F.xxhash64(F.lit(seed), *columns)

    prefix_char_hash = hash_with_seed(position, character)
    suffix_char_hash = hash_with_seed(position - F.col("length"), character)
    insert_at_start_hash = F.bit_xor(suffix_char_hash).over(text_window)
    insert_after_hash = insert_at_start_hash.bitwiseXOR(
        F.bit_xor(prefix_char_hash.bitwiseXOR(suffix_char_hash)).over(running_window)
    )
    deletion_hash = insert_after_hash.bitwiseXOR(prefix_char_hash)
    pair_hash = hash_with_seed(
        position,
        F.least(character, next_character),
        F.greatest(character, next_character),
    )
    transposition_hash = deletion_hash.bitwiseXOR(
        F.lead(suffix_char_hash).over(running_window)
    ).bitwiseXOR(pair_hash)
    return F.array(
        F.when(position == 0, insert_at_start_hash),
        insert_after_hash,
        deletion_hash,
        transposition_hash,
    )
