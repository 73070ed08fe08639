"""Exact deduplication using a tree merge of sorted digest runs. No Python runs on the executors.

Each input partition becomes a run: its distinct digests, each with the smallest id and the row
count. Every digest has a target run and is merged along a binomial tree rooted there. In shuffle
`k`, an entry moves by the `k`-th digit, in base `fan_in`, of its distance to the target. A
partition therefore merges at most `fan_in` runs at a time and receives at most that many copies of
an entry. Load stays balanced through the last level, where a single shared tree would end in one
task.

A 64-bit digest partitions and sorts the entries. It can collide, so at every level entries are
merged only if their length and SHA-256 also match. The texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatsieve.llm.documents import (
    WHITESPACE_PATTERN,
    doc_key,
    select_docs,
    text_or_empty,
)
from heatsieve.llm.stages import get_shuffle_partitions, salted_lookup_join, stored

_DEDUP_KEYS = ["digest", "length", "sha256"]


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, digest_fn: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are compared in full after collapsing each run of ASCII whitespace to a single space. Null
    text is treated as empty. Each duplicate group keeps its smallest id, with null ids ordered
    last. Duplicate rows all count towards `group_size` and get the same result. Empty input returns
    no rows, and other columns are ignored.
    """
    return _flag_duplicates(docs, fan_in, digest_fn).drop("doc")


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return one copy of each row that `find_exact_duplicates` keeps, with all its columns."""
    return select_docs(docs, _flag_duplicates(docs, fan_in, F.xxhash64).filter("kept"))


def merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """Reduce digest rows to one entry per distinct text, located in the digest's target `run`."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    num_runs = get_shuffle_partitions(digests.sparkSession)
    leaves = digests.select(
        (F.spark_partition_id() % num_runs).alias("run"),
        *_DEDUP_KEYS,
        F.struct("doc", "doc_id").alias("keeper"),
        F.lit(1).alias("group_size"),
    )
    entries, stride = _merge_entries(leaves), 1
    while stride < num_runs:
        distance = F.pmod(F.pmod("digest", num_runs) - F.col("run"), num_runs)
        next_run = (F.col("run") + distance % (stride * fan_in)) % num_runs
        shuffled = entries.withColumn("run", next_run.cast("int")).repartitionById(
            num_runs, "run"
        )
        entries = _merge_entries(shuffled)
        stride = stride * fan_in
    return entries


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Merge duplicate entries within each run. Spark uses a sort aggregate for `min` of structs."""
    return entries.groupBy("run", *_DEDUP_KEYS).agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def _flag_duplicates(
    docs: DataFrame, fan_in: int, digest_fn: Callable[[Column], Column]
) -> DataFrame:
    normalized_text = F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " ")
    digests = docs.select(doc_key(), "doc_id", normalized_text.alias("plain")).select(
        "doc",
        "doc_id",
        digest_fn(F.col("plain")).alias("digest"),
        F.octet_length("plain").alias("length"),
        F.unhex(F.sha2("plain", 256)).alias("sha256"),
    )
    digests = stored(digests, "digests")
    return salted_lookup_join(
        digests, merge_runs(digests, fan_in).drop("run"), _DEDUP_KEYS
    ).select(
        "doc",
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc") == F.col("keeper.doc")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )
