"""The stages of the corpus pipeline, one after the other, on a small corpus built for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest


@pytest.fixture
def folder(spark, tmp_path):
    pick = random.Random(8)
    word = lambda: "".join(pick.choice(["an", "ter", "lo", "mi", "the", "es"]) for _ in range(pick.randrange(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    good = [prose(120) for _ in range(60)]
    item = prose(30)
    texts = good + [" ".join(w + "&&&" for w in prose(120).split()) for _ in range(60)]
    texts += [good[0], good[1] + " more", good[2] + " " + item, good[3] + ' token = "abcdef012345"', None, ""]  # a made-up credential
    rows = [(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(60)) <= set(kept["quality"]) and not set(range(60, 120)) & set(kept["quality"])
    assert set(range(60)) == {i for i in kept["similar_documents"] if i < 120 and i != 122}
    assert not {120, 121} & set(kept["similar_documents"])
    assert 122 not in kept["test_passages"] and set(range(60)) <= set(kept["test_passages"])
    assert not any("abcdef012345" in (t or "") for t in kept["secrets"].values())


def test_run_gives_tokens_and_takes_an_empty_table(spark, folder, tmp_path):
    out = corpus_pipeline.run(spark, folder)
    assert out.where("octet_length(token_ids) = 4 * n_tokens").count() == out.count() >= 60
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
