"""Toxicity scores: the label model on votes with known errors, held-out accuracy and odd texts. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricedrift.llm import jobs, toxicity


def test_label_model_finds_accuracies_and_repeated_voters():
    draw = np.random.default_rng(1)
    truth = draw.random(20_000) < 0.3
    say = lambda right, wrong: np.where(truth, draw.random(len(truth)) < right, draw.random(len(truth)) < wrong)
    votes = np.stack([say(0.5, 0.01), say(0.4, 0.05), say(0.3, 0.3)], axis=1)
    votes = np.concatenate([votes, votes[:, 2:], votes[:, 2:]], axis=1)  # the useless voter three times
    labels = say(0.9, 0.05)
    classes, accuracy, together = toxicity.posterior(votes, labels, 60)
    wanted = [truth[votes[:, j]].mean() for j in range(5)]
    assert np.allclose(accuracy, wanted, atol=0.05)
    assert together[2, 3] > 0.95 and together[2, 4] > 0.95 and together[0, 1] < 0.2
    assert np.mean((classes > 0.5) == truth) > np.mean(labels == truth)


def test_word_terms():
    texts = pa.array(["Idiot! (you)", None, "été extraordinary", ""])
    words, owner = toxicity.word_terms(*toxicity.utf8(texts))
    assert [int(w).to_bytes(8, "big") for w in words] == [b"idiot \0\0", b"you \0\0\0\0", "été ".encode() + b"\0\0", b"extraord"]
    assert owner.tolist() == [0, 0, 2, 2]


def test_held_out_documents(spark, tables_small):
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables_small}/labels.parquet").collect()}
    found = [r for r in jobs.toxicity_job(spark, tables_small).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    toxic = [r.score for r in found if truth[r.doc_id]]
    assert np.mean(toxic) > 0.6


def test_learns_insults_and_scores_odd_texts(spark, make):
    calm = ["the weather is fine today and we walk", "please read the manual before you start", "dinner is ready at seven"]
    rude = ["you nitwit can not even read", "what a nitwit wrote this", "go away nitwits all of you"]
    texts = (calm * 3 + rude) * 12 + [None]
    labels = spark.createDataFrame([(i, int(i % 12 >= 9)) for i in range(144)] + [(144, 0), (999, None)], "doc_id long, toxic int")
    model = toxicity.train(make(texts), labels, "doc_id", "text", "toxic")
    odd = [None, "", "#!?", "NITWIT", "a nitwit " * 5000, "the manual is fine " * 20_000]
    scores = [r.score for r in toxicity.score(make(odd), model).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [False, False, False, True, True, False]


def test_without_two_classes(spark, make):
    docs = make(["some text", None])
    model = toxicity.train(docs, spark.createDataFrame([(0, None), (1, 7)], "doc_id long, toxic int"), "doc_id", "text", "toxic")
    assert [r.score for r in toxicity.score(docs, model).collect()] == [0.5, 0.5]
