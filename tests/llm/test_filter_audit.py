"""The order audit of text filters against running the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from pricedrift.llm import filter_audit


def plain_fails(texts):
    """Per document the letters of the filters it fails."""
    out = {}
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((texts[j] or "") == text for j in texts if j < i),
        }
        out[i] = {f for f, failed in fails.items() if failed}
    return out


def some_texts():
    pick = random.Random(3)
    texts = [None, "", "AB", "é" * 3]
    for _ in range(60):
        words = [pick.choice(["one", "Two", "THREE", "été", "x"]) + str(pick.randrange(pick.choice([3, 400]))) for _ in range(pick.randrange(30, 80))]
        texts.append(pick.choice([" ", "\t\n"]).join(words) + pick.choice(["", "", "#", "|"]))
    return dict(enumerate(texts + pick.sample(texts, 20), start=5))


def test_text_filters(make):
    texts = some_texts()
    judged = filter_audit.judge_texts(make(texts), "doc_id", "text", "row").collect()
    found = {r.id: {letter for letter, name in zip("ABCDE", filter_audit.TEXT_FILTERS, strict=True) if r[name]} for r in judged}
    assert found == plain_fails(texts)


def test_copies_without_or_with_repeated_ids(spark):
    rows = [(None, "a"), (3, "a"), (3, "a"), (4, "a"), (None, "b"), (3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "NULL AS part")
    judged = filter_audit.judge_texts(docs, "doc_id", "text", "part").collect()
    assert sorted((r.id or 0, r.copy) for r in judged) == [(0, False), (0, True), (3, False), (3, False), (3, False), (4, True)]


def test_every_order_equals_filtering_in_turn(spark):
    pick = random.Random(4)
    names = "PQRS"
    docs = [(pick.choice(["a", "b", None]), *(pick.choice([True, False, False, None]) for _ in names), pick.random() < 0.5) for _ in range(300)]
    table = spark.createDataFrame(docs, "part string, p boolean, q boolean, r boolean, s boolean, good boolean")
    found = filter_audit.audit_orders(table, "part", dict(zip(names, "pqrs", strict=True)), ["good"]).collect()
    assert len(found) == 3 * 24 * 4
    want, total = {}, {}
    for part in ("a", "b", None):
        own = [({n for n, failed in zip(names, d[1:5], strict=True) if failed}, d[5]) for d in docs if d[0] == part]
        for order in permutations(names):
            left = own
            for step, f in enumerate(order, start=1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = sum(f in fails for fails, _ in own)
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(fails == {f} for fails, _ in own), sum(good for _, good in gone))
                total[part, f] = total.get((part, f), 0) + len(gone)
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) for r in found} == want
    assert all(r.shapley == total[r.part, r.filter_order[r.step - 1]] for r in found)


def test_nothing_to_audit(spark):
    empty = spark.createDataFrame([], "part string, p boolean")
    assert filter_audit.audit_orders(empty, "part", {"P": "p"}).collect() == []
    with pytest.raises(ValueError, match="seven"):
        filter_audit.audit_orders(empty, "part", {})
