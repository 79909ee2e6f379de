"""Operators that look at the whole corpus, against brute force and held-out accuracy."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from pricedrift.llm import additive_model, jaccard_join, jobs, language_model, phrase_index
from pricedrift.llm.components import connected_components
from pricedrift.llm.jaccard_join import Similarity, similar_groups
from pricedrift.sources.summary_store import work_table


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def groups_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain_groups(texts, rule):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[j : j + rule.words]) for j in range(max(1, len(words) - rule.words + 1))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b])]
    root = groups_of(links, sets)
    return {i: (len(s), root[i]) for i, s in sets.items()}


def changed(words, pick, most):
    words = list(words)
    for _ in range(pick.randrange(most)):
        words[pick.randrange(len(words))] = pick.choice("xyz")
    return " ".join(words)


@pytest.mark.parametrize("rule", [Similarity(), Similarity(4, 85)])
def test_similar_groups_equal_all_pairs(make, rule):
    pick = random.Random(5)
    texts = [None, "", " ", "one", "ONE", "one two", "É one two three four five", "é one two three four five"]
    for length in (6, 9, 12, 20, 60, 300):
        for _ in range(6):
            base = [str(pick.randrange(500)) for _ in range(length)]
            texts += [changed(base, pick, 2 + length // 25) for _ in range(5)]
    # A group of near copies that is compared with a few members first.
    base = [str(pick.randrange(500)) for _ in range(150)]
    texts += [changed(base, pick, 7) for _ in range(60)]
    texts = dict(enumerate(texts, start=10))
    found = {r.id: (r.size, r.group) for r in similar_groups(make(texts), "doc_id", "text", rule).collect()}
    assert found == plain_groups(texts, rule)


def test_repeated_ids_keep_their_own_groups(spark):
    words = [str(i) for i in range(60)]
    near = " ".join([*words[:-1], "x"])
    rows = [(1, "something else entirely that no other text says"), (1, " ".join(words)), (2, near), (3, "something else again which stands alone here")]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((r.id, r.size, r.group) for r in found) == [(1, 4, 1), (1, 56, 1), (2, 56, 1), (3, 3, 3)]


def test_sets_on_both_sides_of_a_band_share_signatures():
    rule, draw = Similarity(), np.random.default_rng(2)
    for band in jaccard_join.size_bands(rule, 400):
        one = np.unique(draw.integers(0, 2**63, band.most, dtype=np.uint64))
        other = np.sort(np.append(one, np.uint64(2**63 + 5)))
        alone = [set(jaccard_join.signatures(s, np.array([0, len(s)]), rule)[1].tolist()) for s in (one, other)]
        assert alone[0] & alone[1]


def test_pairs_grow_with_a_group_not_with_its_square(make, monkeypatch):
    counted = {}

    def counting(df, name, lasting=False):
        table = work_table(df, name, lasting)
        counted[name] = counted.get(name, 0) + (table.count() if name == "candidate-pairs" else 0)
        return table

    monkeypatch.setattr(jaccard_join, "work_table", counting)
    pick = random.Random(9)
    base = [str(pick.randrange(5000)) for _ in range(900)]
    copies = [changed(base, pick, 9) for _ in range(240)]
    pairs = []
    for n in (80, 240):
        counted.clear()
        similar_groups(make(copies[:n]), "doc_id", "text").collect()
        pairs.append(counted["candidate-pairs"])
    assert pairs[1] < 7 * pairs[0]  # nine times as many if all pairs were compared


def test_copies_too_different_to_link_are_not_all_compared(make, monkeypatch):
    counted = []

    def counting(df, name, lasting=False):
        table = work_table(df, name, lasting)
        counted.append(table.count() if name == "candidate-pairs" else 0)
        return table

    monkeypatch.setattr(jaccard_join, "work_table", counting)
    pick = random.Random(4)
    base = [str(pick.randrange(50_000)) for _ in range(1500)]
    copies = []
    for _ in range(300):
        words = list(base)
        for i in pick.sample(range(1500), 26):
            words[i] = str(pick.randrange(50_000, 10**9))
        copies.append(" ".join(words))
    pairs = []
    for n in (100, 300):
        counted.clear()
        found = similar_groups(make(copies[:n]), "doc_id", "text").collect()
        assert all(r.id == r.group for r in found)
        pairs.append(sum(counted))
    assert pairs[1] < 6 * pairs[0]  # nine times as many if all pairs were compared


def test_large_neighbourhoods_meet_in_blocks(make, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MOST_TOGETHER", 7)
    pick = random.Random(3)
    base = [str(pick.randrange(500)) for _ in range(200)]
    texts = dict(enumerate(changed(base, pick, 16) for _ in range(60)))
    found = {r.id: (r.size, r.group) for r in similar_groups(make(texts), "doc_id", "text").collect()}
    assert found == plain_groups(texts, Similarity())


def test_each_pair_of_different_groups_meets_once(spark):
    neighbours = spark.createDataFrame([(-1, i) for i in range(10_000)] + [(-2, 1), (-2, 2)], "hub long, key long")
    roots = spark.createDataFrame([(i, 0) for i in range(1, 9_990)], "key long, root long")
    met = jaccard_join._meetings(neighbours, roots).where("key >= 9990 or key < 10")
    one, other = met.alias("one"), met.alias("other")
    pairs = one.join(other, "meeting").where("one.key < other.key and (one.side != other.side or one.side = 0)")
    assert pairs.count() == pairs.select("one.key", "other.key").distinct().count() == 20 * 19 // 2


def test_no_documents_no_groups(make):
    assert similar_groups(make(["a"]).limit(0), "doc_id", "text").collect() == []


def test_components(spark):
    pick = random.Random(6)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    links += [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(60)]
    pick.shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of(links, {n for link in links for n in link})
    assert found == {n: r for n, r in want.items() if n != r}


def plain_hits(texts, items):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    out = {}
    for d, text in texts.items():
        words, hits, found = words_of(text), set(), set()
        for name, item in items:
            own = words_of(item)
            width = min(10, len(own))
            for j in range(len(own) - width + 1 if own else 0):
                for i in range(len(words) - width + 1):
                    if words[i : i + width] == own[j : j + width]:
                        hits.update(range(i, i + width))
                        found.add(str(name))
        out[d] = (len(words), sorted(hits), sorted(found))
    return out


def test_phrase_hits_equal_a_plain_search(spark, make):
    pick = random.Random(7)
    phrase = lambda n: [pick.choice(["a", "b", "c", "é", "É", "Go", "1"]) for _ in range(n)]
    items = [(i, " ".join(phrase(n))) for i, n in enumerate((1, 3, 10, 12, 25, 40))] + [(6, None), (7, ""), (8, "a a a a a a a a a a a a")]
    texts = [None, "", "...", "a", "a " * 30]
    for _ in range(40):
        item = pick.choice(items[:6])[1].split()
        cut = pick.randrange(len(item))
        texts.append(", ".join(phrase(pick.randrange(15)) + item[cut : cut + pick.randrange(30)] + phrase(5)))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.overlap.n_words, r.overlap["hits"], r.overlap["items"]) for r in phrase_index.phrase_hits(make(texts), table).collect()}
    assert found == plain_hits(dict(enumerate(texts)), items)
    clean = phrase_index.phrase_hits(make(texts), table.limit(0)).collect()
    assert len(clean) == len(texts) and not any(r.overlap["hits"] for r in clean)


def plain_near(words, item, slack):
    """Whether all words of a window of the item stand at most ``slack`` places off, for some place of the item."""
    width = min(10, len(item))
    near = lambda at, w: w in words[max(0, at - slack) : max(0, at + slack + 1)]
    return any(
        all(near(p + j, item[s + j]) for j in range(width))
        for s in range(len(item) - width + 1 if item else 0)
        for p in range(-slack, len(words) + slack)
    )


def test_proximity_equals_a_plain_search(spark, make):
    pick = random.Random(8)
    phrase = lambda n: [pick.choice("abcdefgh") for _ in range(n)]
    items = [phrase(n) for n in (1, 2, 4, 10, 11, 18, 30)]
    texts = [[], ["a"], items[3][::-1]]
    for _ in range(60):
        part = pick.choice(items)
        part = part[pick.randrange(len(part)) // 2 :]
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(part))
            part = part[:at] + pick.choice([["x"], part[at : at + 2][::-1] + ["x"], [], part[at : at + 1] * 2]) + part[at + pick.randrange(2) :]
            part = part or ["x"]
        texts.append(phrase(pick.randrange(4)) + part + phrase(pick.randrange(4)))
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    for slack in (1, 2):
        found = phrase_index.phrase_hits(make([" ".join(t) for t in texts]), table, slack=slack).collect()
        exact = plain_hits({i: " ".join(t) for i, t in enumerate(texts)}, [(i, " ".join(item)) for i, item in enumerate(items)])
        assert {r.doc_id: (r.overlap.n_words, r.overlap["hits"], r.overlap["items"]) for r in found} == exact
        near = {i: [str(j) for j, item in enumerate(items) if plain_near(t, item, slack)] for i, t in enumerate(texts)}
        assert {r.doc_id: r.overlap.near_items for r in found} == near
        assert any(len(near[i]) > len(exact[i][2]) for i in near)


def test_languages_held_out(spark, tables_small):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables_small}/documents.parquet").select("doc_id", "lang").collect()}
    found = [r for r in jobs.language_job(spark, tables_small).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts(spark, make):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the house and the tree", "en"), ("das Haus und der Baum", "de")] * 30 + [(None, "en"), ("x", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_model.train(docs, "doc_id", "text", "lang")
    named = language_model.identify(make([None, "", "12 !?", "the tree", "der Baum und das Haus"]), model).orderBy("doc_id").collect()
    assert [r.language.name for r in named] == ["und", "und", "und", "en", "de"]
    assert [r.language.score for r in named[:3]] == [0, 0, 0]
    nothing = language_model.train(docs.limit(0), "doc_id", "text", "lang")
    assert language_model.identify(make(["the"]), nothing).first().language.name == "und"


def test_quality_held_out(spark, tables_small):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables_small}/labels.parquet").collect()}
    found = [r for r in jobs.quality_scores_job(spark, tables_small).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in found]) > 0.9


def test_interactions_are_learned():
    x = np.random.default_rng(0).normal(size=(4000, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)  # neither feature tells anything alone
    how = additive_model.Training(pairs=1)
    assert np.mean((additive_model.fit(x, y, how).score(x) > 0.5) == y) > 0.85


def test_quality_without_labels(spark, make):
    docs = make(["some text", None, ""])
    labels = spark.createDataFrame([(0, None), (1, 7)], "doc_id long, quality int")
    model = additive_model.train(docs, labels, "doc_id", "text", "quality")
    assert [r.score for r in additive_model.score(docs, model).collect()] == [0.5] * 3
