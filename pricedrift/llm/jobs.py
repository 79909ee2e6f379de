"""Ready-to-run jobs of ``(spark, tables_dir)``: each applies one operator to a whole stored table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedrift.llm import (
    additive_model,
    filter_audit,
    identifiers,
    jaccard_join,
    language_model,
    license_scan,
    main_text,
    phrase_index,
    quality_rules,
    secret_scan,
    token_codec,
    toxicity,
)
from pricedrift.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def _held_out(parts: int = 4, part: int = 2) -> Column:
    """A fixed part of the documents (a quarter), by their id, from which no model learns."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def _listed(spans: Column, *fields: str) -> Column:
    """Spans as text: fields joined by colons, spans by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", *(s[f].cast("string") for f in fields))))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules judge."""
    judged = quality_rules.apply_rules(_table(spark, tables_dir, "documents", "doc_id", "text"))
    m = F.col("measures")
    base_failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return judged.select(
        "doc_id",
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
        "failed_rules",
    )


def benchmark_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words stand in ten-word passages of the test items, and of which items.

    ``near_items`` also counts items of which a passage has an inserted word or swapped neighbours.
    """
    hits = phrase_index.phrase_hits(
        _table(spark, tables_dir, "documents", "doc_id", "text"), _table(spark, tables_dir, "benchmark", "item_id", "text"), slack=1
    )
    return hits.select(
        "doc_id",
        F.col("overlap.n_words").cast("long").alias("n_words"),
        F.size("overlap.hits").cast("long").alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
        (F.size("overlap.hits") > 0).alias("contaminated"),
        F.size("overlap.near_items").cast("long").alias("near_items"),
    )


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters of them that are not held out."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = language_model.train(docs.where(~_held_out()), "doc_id", "text", "lang")
    named = language_model.identify(docs.select("doc_id", "text"), model)
    return named.select(
        "doc_id", _held_out().alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score")
    )


def identifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal identifiers stand in every document; counts and digest cover those written plainly."""
    tagged = identifiers.tag_identifiers(_table(spark, tables_dir, "documents", "doc_id", "text"))
    tagged = tagged.withColumn("plain", F.filter("identifiers", lambda s: ~s["disguised"]))
    return tagged.select(
        "doc_id",
        *(_count(F.col("plain"), kind).alias(f"n_{kind}") for kind in identifiers.KINDS),
        F.sha2(_listed(F.col("plain"), "kind", "start", "end"), 256).alias("base_sha256"),
        _listed(F.col("identifiers"), "kind", "start", "end").alias("spans"),
    )


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in every document; the digest covers assignments, access keys and long hex strings."""
    tagged = secret_scan.tag_secrets(_table(spark, tables_dir, "documents", "doc_id", "text"))
    base = ("assign", "access", "hex")
    tagged = tagged.withColumn("base", F.filter("secrets", lambda s: s["kind"].isin(*base)))
    return tagged.select(
        "doc_id",
        *(_count(F.col("base"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(_listed(F.col("base"), "kind", "start", "end"), 256).alias("base_sha256"),
        _listed(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document: how many, and each with its place."""
    tagged = license_scan.tag_licenses(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return tagged.select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), _listed(F.col("licenses"), "license", "start", "end").alias("spans")
    )


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels of documents that are not held out."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    labels = _table(spark, tables_dir, "labels", "doc_id", "quality").where(~_held_out())
    model = additive_model.train(docs.where(~_held_out()), labels, "doc_id", "text", "quality")
    scored = additive_model.score(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    texts = main_text.extract_pages(_table(spark, tables_dir, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_digests_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to verify an encoding without storing it.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the
    folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = token_codec.encode_texts(_table(spark, tables_dir, "documents", "doc_id", "text"), "text", tokenizer)
    encoded = encoded.withColumns(
        {"n_tokens": F.octet_length("token_ids").cast("long") / 4, "ids_sha256": F.sha2("token_ids", 256)}
    )
    decoded = token_codec.decode_texts(encoded, tokenizer)
    return decoded.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more, named by the smallest id."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    groups = jaccard_join.similar_groups(docs, "doc_id", "text", jaccard_join.Similarity(words=4, percent=85))
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("group").alias("component_id"))


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters (A few words, B few different words, C much upper case, D symbols, E copies) remove in every order, per source."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "source").withColumn("source", F.coalesce("source", F.lit("")))
    judged = filter_audit.judge_texts(docs, "doc_id", "text", "source")
    labels = _table(spark, tables_dir, "labels", "doc_id", "quality", "toxic").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = judged.join(labels, judged["id"] == labels["doc_id"], "left")
    return filter_audit.audit_orders(judged, "part", dict(zip("ABCDE", filter_audit.TEXT_FILTERS, strict=True)), ["good", "toxic"])


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of the four fifths of them that are not held out."""
    docs, held_out = _table(spark, tables_dir, "documents", "doc_id", "text"), _held_out(5, 0)
    labels = _table(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out)
    model = toxicity.train(docs.where(~held_out), labels, "doc_id", "text", "toxic")
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
