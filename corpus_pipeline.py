"""Turn raw documents into a mixed, tokenised training corpus.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept.  All stages but the last return the columns of ``docs``.
Null and empty texts fail the quality rules; very long texts stay whole; an empty
table gives an empty corpus.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memoflow.llm import byte_bpe, near_duplicates, personal_data, quality_rules, source_mix
from memoflow.llm.checkpoints import checkpoint_folder, checkpointed
from memoflow.llm.linking import sent_if_small
from memoflow.llm.queries import vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    judged = quality_rules.ledger(rows, "row", "text")
    return judged.where(~quality_rules.fails(F.col("failures"), quality_rules.POLICIES["v2"])).select("id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat both id and text count once.  Rows that share an id or have
    none, but differ in text, are separate documents.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    shared = checkpointed(ids.where("doc_id is null or rows > 1").select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("is_shared")))
    marked = docs.join(sent_if_small(shared), docs["doc_id"].eqNullSafe(shared["shared_id"]), "left")
    columns = [docs[name] for name in docs.columns]
    own = marked.where("is_shared is null").select(*columns, docs["doc_id"].cast("long").alias("row_key"))
    others = marked.where("is_shared").select(*columns, F.xxhash64(docs["doc_id"], docs["text"]).alias("row_key"))
    keyed = own.unionByName(others.dropDuplicates(["doc_id", "text"]))
    copies = near_duplicates.near_duplicates(keyed, "row_key").where(~F.col("kept")).select(F.col("id").alias("row_key"))
    return keyed.join(sent_if_small(checkpointed(copies)), "row_key", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = docs.withColumn("text", personal_data.masked(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return source_mix.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them: (doc_id, n_tokens, ids, text)."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.encode_and_decode(docs, ranks)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("data").cast("string").alias("text"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
