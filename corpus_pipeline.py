"""Prepare a corpus for training: keep good texts, one of each group of similar ones, no test passages, no secrets, as tokens.

Every stage takes what the one before it kept and is stored before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedrift.llm import additive_model, jaccard_join, phrase_index, secret_scan, token_codec
from pricedrift.sources.summary_store import work_table
from pricedrift.sources.tables import table_path

# Texts less likely to be good than this are rejected; doubtful ones stay.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the stored labels, rejects. Without labels all stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    model = additive_model.train(docs, labels, "doc_id", "text", "quality")
    return additive_model.score(docs, model, output="_score").where(F.col("_score") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents with similar word shingles keep the one with the smallest id.

    Rows that repeat an id are copies, of which one stays. Documents without
    words are like no other.
    """
    groups = jaccard_join.similar_groups(docs, "doc_id", "text")
    others = groups.where(F.col("id") != F.col("group")).select(F.col("id").alias("doc_id")).distinct()
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    kept = docs.join(work_table(others, "similar-documents"), "doc_id", "left_anti").withColumn("_nameless", nameless)
    return kept.dropDuplicates(["doc_id", "_nameless"]).select(*docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a test item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return phrase_index.phrase_hits(docs, items).where(F.size("overlap.hits") == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark and count the characters anew."""
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, with the vocabulary in the folder that TOKENIZER_DIR names."""
    encoded = token_codec.encode_texts(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("similar_documents", keep_one_of_similar),
    ("test_passages", drop_test_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, sf_dir), name)
    return docs
