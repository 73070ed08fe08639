"""Queries that run each operator on a full corpus table with production settings.

A corpus directory contains `documents.parquet`, `embeddings.parquet` and `pages.parquet`. When an
operator's output is large, its query returns a digest instead, so that runs are easy to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.llm.documents import WHITESPACE_PATTERN, text_or_empty
from heatsieve.llm.exact_duplicates import find_exact_duplicates
from heatsieve.llm.languages import identify_languages, train_language_identifier
from heatsieve.llm.line_chunks import remove_repeated_chunks
from heatsieve.llm.minhash import MinHash
from heatsieve.llm.mixing import MixtureConfig, allocate_copies, round_robin_weights
from heatsieve.llm.near_duplicates import find_near_duplicates
from heatsieve.llm.neighbours import find_nearest_neighbours
from heatsieve.llm.repeated_passages import remove_repeated_passages
from heatsieve.llm.secret_scan import PATTERN_KINDS, find_secrets
from heatsieve.llm.tokens import encode_and_decode
from heatsieve.llm.url_filter import (
    classify_urls,
    label_by_host_words,
    train_url_classifier,
)
from heatsieve.llm.urls import ALLOW, BLOCK, UrlRule
from heatsieve.llm.vocabulary import Vocabulary

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Hostname keywords that indicate advertising, adult content, gambling or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
)

MIXTURE = MixtureConfig(round_robin_weights(5, 2, 1), volume=1.0, max_copies=3)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{str(sf_dir).rstrip('/')}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the end-of-word BPE vocabulary from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component, using a Jaccard threshold of 0.85 on 3-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, MinHash(shingle_words=3, threshold=0.85))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a tree model trained on blocked hosts."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    classifier = train_url_classifier(label_by_host_words(pages, BLOCKED_HOST_WORDS))
    return classify_urls(pages, classifier, URL_RULES).drop("url")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    token_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(
        read_table(spark, sf_dir, "documents"), load_word_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_chunk_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the multi-line chunks that occur earlier in the corpus."""
    cleaned = remove_repeated_chunks(read_table(spark, sf_dir, "documents"))
    n_chunks_removed = F.size("removed").alias("n_chunks_removed")
    return cleaned.select(
        "doc_id", "n_lines", "n_lines_removed", n_chunks_removed, "text"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of them and flagging the rest as `held_out`."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the first one with the same text, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return word counts and a digest of the rest."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=50
    )
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count under `MIXTURE`, along with its source's target."""
    allocated = allocate_copies(read_table(spark, sf_dir, "documents"), MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
