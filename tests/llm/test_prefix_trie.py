"""The tree of conversation beginnings against a plain count. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from pricedrift.llm import prefix_trie


def plain_nodes(conversations):
    """Every beginning of conversations (lists of (role, text)) with its figures."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(o[:-1] == other for o in members if o)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def found_nodes(table):
    return sorted((tuple(r) for r in table.collect()), key=lambda r: r[:2])


def as_rows(conversations):
    return [(conv, i, role, text) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.mark.parametrize("most", [prefix_trie.SHARD_TURNS, 20])
def test_equals_a_plain_count(spark, monkeypatch, most):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", most)
    pick = random.Random(8)
    turn = lambda: (pick.choice(["user", "bot"]), pick.choice(["", "hello", "good day", "yes it is", "no"]))
    conversations = {i: [turn() for _ in range(pick.randrange(1, 6))] for i in range(150)}
    # One long conversation with many copies, and others that leave it at each turn.
    long = [turn() for _ in range(12)]
    conversations |= {i: long for i in range(200, 260)}
    conversations |= {300 + i: long[:i] + [turn()] for i in range(12)}
    rows = as_rows(conversations)
    pick.shuffle(rows)
    encoded = prefix_trie.encode_conversations(spark.createDataFrame(rows, SCHEMA))
    assert found_nodes(prefix_trie.beginnings(encoded)) == plain_nodes(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 5, "user", None), (1, 2, "", ""), (2, 0, "", "first"), (None, 1, "user", "lost")]
    encoded = prefix_trie.encode_conversations(spark.createDataFrame(rows, SCHEMA))
    want = plain_nodes({1: [("", "first"), ("", ""), ("user", "")], 2: [("", "first")]})
    assert found_nodes(prefix_trie.beginnings(encoded)) == want


def test_conversations_without_turns(spark):
    table = spark.createDataFrame([(7, []), (3, None)], "conv_id long, turns array<binary>")
    assert found_nodes(prefix_trie.beginnings(table)) == plain_nodes({7: [], 3: []})
    assert prefix_trie.beginnings(table.limit(0)).collect() == []


def test_middle_first():
    assert list(prefix_trie._medians(5)) == [2, 1, 4, 0, 3]
