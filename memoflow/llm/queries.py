"""The operators applied to the tables of a folder.

Every function takes (spark, tables_dir), reads whole tables and returns one
row per document or vector.  Vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memoflow.llm import (
    byte_bpe,
    fill_middle,
    language_crf,
    near_duplicates,
    near_vectors,
    personal_data,
    piece_counts,
    quality_rules,
    secret_scan,
    source_mix,
    whitening,
    word_bpe,
)
from memoflow.llm.spans import count_kind, digest_of_kinds, spans_text

TOKEN_LIMIT = 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> bytes:
    """Content of a vocabulary file."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of every document: token count, and digests of the ids and of the decoded text."""
    found = byte_bpe.digests(_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return found.withColumnRenamed("id", "doc_id")


def _span_summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the given kinds, and all spans as text."""
    return found.select(
        F.col("id").alias("doc_id"),
        *[count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        digest_of_kinds(F.col("spans"), kinds).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    return _span_summary(personal_data.personal_data(_table(spark, tables_dir, "documents")), ("email", "ip", "card", "phone"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    return _span_summary(secret_scan.secrets(_table(spark, tables_dir, "documents")), ("assign", "access", "hex"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from training."""
    documents = _table(spark, tables_dir, "documents")
    documents = documents.select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language_crf.train(documents.where(~F.col("held_out")))
    found = language_crf.identify(documents, model)
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score", "spans")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from every document."""
    taken = source_mix.words_taken(*source_mix.mix(_table(spark, tables_dir, "documents")))
    return taken.withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counted = piece_counts.token_counts(_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return counted.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements and verdict of every document."""
    judged = quality_rules.ledger(_table(spark, tables_dir, "documents"))
    return judged.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails(F.col("failures"), quality_rules.BASE_RULES).alias("base_failed"),
        (~quality_rules.fails(F.col("failures"), quality_rules.POLICIES["v2"])).alias("kept"),
        "failures",
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def word_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BPE with word ends of every document: token count, and digests of the ids and of the decoded text."""
    found = word_bpe.digests(_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return found.withColumnRenamed("id", "doc_id")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whitening.whitened(_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def middle_filling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the example and of the text restored from it."""
    found = fill_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = fill_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
