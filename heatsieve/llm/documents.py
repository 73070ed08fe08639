"""Document schema conventions and helpers for joining operator results back to documents.

A documents table has an integer `doc_id` and a `text` column. Both are nullable, and ids need not
be unique. Operators work on narrow intermediate tables keyed by `doc`, so other input columns
cannot conflict with theirs. Output columns overwrite input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_KEY_TYPE = "struct<rank: bigint, content: bigint>"

_MAX_RANK = 2**63 - 1


def doc_key() -> Column:
    """Build the `doc` key, shared by rows with the same id and text. Sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    rank = F.coalesce(doc_id, F.lit(_MAX_RANK))
    return F.struct(
        rank.alias("rank"), F.xxhash64(doc_id, "text").alias("content")
    ).alias("doc")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, whose `split()` yields exactly the `WORD_PATTERN` matches."""
    return text_or_empty().cast("binary").alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it differs from every lowercased column name."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Flatten a struct with the given field names into top-level columns.

    The fields are expanded through a generator so that a downstream filter on them cannot make
    Spark evaluate the struct twice.
    """
    temp_col = unique_column_name(df, "_fields")
    with_struct_df = df.withColumn(temp_col, struct_col).drop(*field_names)
    return with_struct_df.select("*", F.inline(F.array(temp_col))).drop(temp_col)


def join_to_texts(
    texts_df: DataFrame,
    results_df: DataFrame,
    join_keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join texts to a narrow results table with at most one row per join key.

    Results grow with the corpus, so they are never broadcast. Each results partition is small
    relative to its texts, so a shuffle hash join can stream the texts without sorting them.
    """
    return texts_df.join(results_df.hint("shuffle_hash"), join_keys, how)


def with_doc_result(
    docs: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (`doc`, value) table as `output_col`, which is null for unmatched documents."""
    key = unique_column_name(docs, "_doc")
    keyed_df = docs.withColumn(key, doc_key())
    return join_to_texts(keyed_df, results_df.toDF(key, output_col), key, "left").drop(
        key
    )


def select_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document per `doc` key in `keys_df`, shuffling the texts only once."""
    key = unique_column_name(docs, "_doc")
    # Cast to the stored key's nullable type so the join can reuse the deduplication shuffle.
    deduped_df = docs.withColumn(key, doc_key().cast(DOC_KEY_TYPE)).dropDuplicates(
        [key]
    )
    return deduped_df.join(keys_df.select(F.col("doc").alias(key)), key, "semi").drop(
        key
    )
