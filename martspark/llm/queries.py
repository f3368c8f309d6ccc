"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) and ``benchmark``
(``item_id``, ``text``). Where an operator returns texts or ids, the query reports their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.llm import language, mixing, quality
from martspark.llm.chunks import resolve_tokenizer_path
from martspark.llm.decontamination import find_contamination
from martspark.llm.simhash import cluster_near_duplicates
from martspark.llm.substring_dedup import remove_repeated_words
from martspark.llm.suffix_dedup import remove_repeated_bytes
from martspark.llm.token_counts import count_prefix_tokens
from martspark.llm.token_files import read_tokens, write_tokens
from martspark.runtime import new_scratch_path

PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate selecting the 25% holdout split that is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language identification model on documents outside the holdout split."""
    return language.train(
        docs.filter(~held_out()), resolve_tokenizer_path(PIECE_VOCABULARY_FILE)
    )


def token_round_trip(
    docs: DataFrame, order: str | Column = "doc_id", path: str | None = None
) -> DataFrame:
    """Write token files (to shared scratch by default) and summarize each document as read back."""
    path = path or new_scratch_path(docs.sparkSession)
    write_tokens(
        docs, path, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, order
    )
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether it is in the holdout split."""
    docs = read_table(spark, folder)
    predictions_df = language.predict_language(docs, train_language_model(docs))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarize each result."""
    return remove_repeated_bytes(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality ledger and return each document's main metrics and filter results."""
    ledger = quality.write_ledger(read_table(spark, folder), new_scratch_path(spark))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes_policy(quality.BASE_POLICY)).alias("base_failed"),
        quality.passes_policy(quality.STANDARD_POLICY).alias("kept"),
        "failures",
        F.lit(quality.STANDARD_POLICY.version).alias("policy"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap and a digest of the matching item ids."""
    contamination_df = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(read_table(spark, folder))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset, length and checksum in token files ordered by ``doc_id``."""
    return token_round_trip(read_table(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_prefix_tokens(
        read_table(spark, folder), resolve_tokenizer_path(TOKENIZER_FILE)
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shuffled mixture with each source weighted by the square root of its size."""
    docs = read_table(spark, folder)
    return mixing.mix(docs, mixing.compute_source_rates(docs))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word sequences that occur in earlier documents and summarize each result."""
    normalized_text = F.trim(F.regexp_replace("kept", r"\s(?:\s++|(?<! ))", " "))
    return remove_repeated_words(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
