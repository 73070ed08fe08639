"""Pipeline that converts raw documents to training token ids using `heatsieve.llm` operators.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsieve.llm.exact_duplicates import drop_exact_duplicates
from heatsieve.llm.languages import drop_rejected_languages, train_language_identifier
from heatsieve.llm.minhash import MinHash
from heatsieve.llm.mixing import mix_sources
from heatsieve.llm.near_duplicates import drop_near_duplicates
from heatsieve.llm.queries import MIXTURE, read_table, load_word_vocabulary
from heatsieve.llm.stages import stored
from heatsieve.llm.tokens import encode_and_decode


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped, as are all texts if no row is
    labelled. A row's own label, null or not, is ignored when classifying it and is left unchanged.
    """
    return drop_rejected_languages(docs, train_language_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id.

    Null text is treated as empty, and null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% shingle similarity and keep the smallest id per cluster.

    Texts with no words never match, and null ids sort last.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights.

    Null counts as a source, and upsampled documents keep their original id.
    """
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and the SHA-256 of the decoded tokens.

    Null or empty text yields no tokens. Output columns overwrite input columns of the same name.
    """
    decoded_df = encode_and_decode(docs, load_word_vocabulary()).drop("text")
    with_counts_df = decoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))
    return with_counts_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's `documents.parquet`, storing each result as Parquet.

    Every stage takes texts of any length, passes other columns on and gives no rows for none.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
