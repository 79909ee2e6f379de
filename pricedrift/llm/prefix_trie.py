"""The tree of all conversation beginnings: which conversations share their first turns, and what sharing them saves.

Turns become short records that are equal for equal turns. Conversations are
sorted by their records and dealt to shards by range, so that a beginning shared
by very many of them is spread over many shards. Each shard builds a ternary
search tree and adds up its subtrees. Only beginnings on a shard's first and last
conversation can continue in another shard; these few are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedrift.sources.summary_store import work_table

# Turns of different conversations that one task holds at a time, at about 500 bytes each.
SHARD_TURNS = 1 << 19
_NOTHING = hashlib.sha256(b"").hexdigest()

_PART = "struct<conv_id:long,n_convs:long,n_children:long,n_leaves:long,saved:long,ends:string>"
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# ``shard``, ``side`` and ``depth`` are the place of a node on an edge of a shard.
_ROWS = f"{_NODE}, shard int, side int, turns array<binary>, parts array<{_PART}>"


def encode_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id`` and ``turns``: a short record for each turn, in order of ``turn``.

    ``turns`` has conv_id, turn, role and text. Equal records mean the same role and
    text (by a 128-bit digest); NULL reads as empty. A turn without a number comes
    first; turns with the same number are ordered by role, then by record. Rows
    without conv_id belong to no conversation. Texts aren't moved, only their
    records of 20 bytes; one conversation's records must fit into a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            F.col("turn").isNotNull().alias("numbered"),
            F.col("turn").alias("turn"),
            role.alias("role"),
            F.unhex(F.concat(digest, F.lpad(F.hex(words), 8, "0"))).alias("record"),
        ).alias("turn"),
    )
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn"))["record"].alias("turns"))


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle one first, then the middles of both halves, and so on."""
    waiting = [(0, n)]
    for begin, end in waiting:
        if begin < end:
            middle = (begin + end) // 2
            yield middle
            waiting += [(begin, middle), (middle + 1, end)]


class TernaryTree:
    """A ternary search tree of integer sequences: each node has smaller and larger siblings, and the tree below it. Node 0 is the empty sequence."""

    def __init__(self) -> None:
        self.code, self.less, self.more, self.below = [-1], [-1], [-1], [-1]

    def insert(self, sequence: list[int]) -> list[int]:
        """The nodes of all beginnings of ``sequence``, the empty one first."""
        code, path = self.code, [0]
        for wanted in sequence:
            links, holder = self.below, path[-1]
            while (node := links[holder]) >= 0 and code[node] != wanted:
                links, holder = self.less if wanted < code[node] else self.more, node
            if node < 0:
                node = links[holder] = len(code)
                code.append(wanted)
                for side in (self.less, self.more, self.below):
                    side.append(-1)
            path.append(node)
        return path

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """Every node but the root with the node above it and its depth, upper ones first."""
        waiting = [(self.below[0], 0, 1)]
        while waiting:
            node, above, depth = waiting.pop()
            if node >= 0:
                yield node, above, depth
                waiting += [(self.less[node], above, depth), (self.more[node], above, depth), (self.below[node], node, depth + 1)]


def _coded(turns: pa.ListArray) -> tuple[list[list[int]], list[int]]:
    """The sequences with each record as its rank among all, and the number of words of each rank."""
    records = turns.flatten().dictionary_encode()
    order = pc.sort_indices(records.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    codes = rank[records.indices.to_numpy()].tolist() if len(order) else []
    words = [int.from_bytes(r[16:], "big") for r in records.dictionary.take(pa.array(order)).to_pylist()]
    ends = np.cumsum([0, *pc.list_value_length(turns).to_pylist()]).tolist()
    return [codes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], words


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found).combine_chunks() if found else None


class _Sums:
    """What is known of each node: its smallest member, and counts that grow from the leaves to the root."""

    def __init__(self, size: int) -> None:
        self.first = [None] * size
        self.members, self.children, self.leaves, self.saved = ([0] * size for _ in range(4))
        self.ends = [_NOTHING] * size

    def add(self, node: int, first: int | None, members: int, children: int = 0, leaves: int = 0, saved: int = 0, ends: str = _NOTHING) -> None:
        if first is not None and (self.first[node] is None or first < self.first[node]):
            self.first[node] = first
        self.members[node] += members
        self.children[node] += children
        self.leaves[node] += leaves
        self.saved[node] += saved
        if ends != _NOTHING:
            self.ends[node] = ends

    def part(self, node: int) -> dict:
        names = ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")
        return dict(zip(names, (self.first[node], self.members[node], self.children[node], self.leaves[node], self.saved[node], self.ends[node]), strict=True))


def _add_up(tree: TernaryTree, sums: _Sums, words: list[int], edge: set[int]) -> list[tuple[int, int, int]]:
    """Complete all nodes but those in ``edge`` from the leaves upwards; returns the walk.

    An edge node hands its members up, but keeps the rest until it is merged.
    """
    order = list(tree.walk())
    for node, above, _ in reversed(order):
        if node in edge:
            sums.add(above, sums.first[node], sums.members[node])
            continue
        sums.leaves[node] += not sums.children[node]
        sums.saved[node] += (sums.members[node] - 1) * words[tree.code[node]]
        sums.add(above, sums.first[node], sums.members[node], 1, sums.leaves[node], sums.saved[node])
    return order


def _rows(rows: list[dict], names: str) -> Iterator[pa.RecordBatch]:
    part = pa.struct([(f, pa.string() if f == "ends" else pa.int64()) for f in ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")])
    kinds = {"ends_sha256": pa.string(), "shard": pa.int32(), "side": pa.int32(), "turns": pa.list_(pa.binary()), "parts": pa.list_(part)}
    schema = pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.int64())) for c in names.replace(_PART, "parts").split(", ")])
    for i in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[i : i + 10_000], schema)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations with equal turns, which come one after the other by conv_id, as one row.

    The digest of their ids grows as they pass, so any number of copies needs no memory.
    """
    current, first, n, ids = None, None, 0, None
    row = lambda: {"turns": current, "conv_id": first, "n": n, "ends": ids.hexdigest()}
    for batch in batches:
        done = []
        for turns, conv in zip(batch["turns"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if ids is None or turns != current:
                if ids is not None:
                    done.append(row())
                current, first, n, ids = turns, conv, 0, hashlib.sha256()
            ids.update(f",{conv}".encode() if n else str(conv).encode())
            n += 1
        yield pa.RecordBatch.from_pylist(done, _DISTINCT)
    if ids is not None:
        yield pa.RecordBatch.from_pylist([row()], _DISTINCT)


_DISTINCT = pa.schema([("turns", pa.list_(pa.binary())), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The complete nodes of a sorted shard, and its first and last conversation with what is known of their nodes."""
    rows = _whole(batches)
    if rows is None:
        return
    turns = rows["turns"].combine_chunks()
    sequences, words = _coded(turns)
    tree, paths = TernaryTree(), {}
    last = len(sequences) - 1
    given = list(zip(rows["conv_id"].to_pylist(), rows["n"].to_pylist(), rows["ends"].to_pylist(), strict=True))
    ending = [0] * len(given)
    for i in _medians(len(sequences)):
        path = tree.insert(sequences[i])
        ending[i] = path[-1]
        if i in (0, last):
            paths[i] = path
    sums = _Sums(len(tree.code))
    for node, (conv, n, ends) in zip(ending, given, strict=True):
        sums.add(node, conv, n, ends=ends)
    sides = {node: (side, depth) for side, i in ((1, last), (0, 0)) for depth, node in enumerate(paths[i])}
    shard, out = TaskContext.get().partitionId(), []
    for node, above, depth in _add_up(tree, sums, words, set(sides)):
        if node in sides:
            continue
        row = _finished(sums, node, depth)
        if above in sides:
            row |= {"shard": shard, "side": sides[above][0]}
        else:
            row["parent_conv_id"] = sums.first[above]
        out.append(row)
    unknown = _Sums(1).part(0)
    for side, i in ((0, 0), (1, last)):
        # What both paths share is told with the first one only.
        parts = [sums.part(node) if sides[node][0] == side else unknown for node in paths[i]]
        if side == 0 or last:
            out.append({"shard": shard, "side": side, "turns": turns[i].as_py(), "parts": parts})
    yield from _rows(out, _ROWS)


def _finished(sums: _Sums, node: int, depth: int) -> dict:
    return {
        "conv_id": sums.first[node],
        "depth": depth,
        "n_convs": sums.members[node],
        "n_children": sums.children[node],
        "n_leaves": sums.leaves[node],
        "saved_tokens": sums.saved[node],
        "ends_sha256": sums.ends[node],
    }


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the edges of all shards, complete, and which of them is at each place of an edge."""
    rows = _whole(batches)
    if rows is None:
        return
    sequences, words = _coded(rows["turns"].combine_chunks())
    tree, paths = TernaryTree(), {}
    for i in _medians(len(sequences)):
        paths[i] = tree.insert(sequences[i])
    sums = _Sums(len(tree.code))
    for i, parts in enumerate(rows["parts"].to_pylist()):
        for depth, (node, part) in enumerate(zip(paths[i], parts, strict=True)):
            # Members of deeper nodes on an edge are in the part already.
            sums.add(node, *(part[c] for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")))
    order = list(tree.walk())
    for node, above, _ in reversed(order):
        sums.leaves[node] += not sums.children[node]
        sums.saved[node] += (sums.members[node] - 1) * words[tree.code[node]]
        sums.add(above, None, 0, 1, sums.leaves[node], sums.saved[node])
    sums.leaves[0] += not sums.children[0]
    out = [_finished(sums, 0, 0)]
    out += [_finished(sums, node, depth) | {"parent_conv_id": sums.first[above]} for node, above, depth in order]
    for i, (shard, side) in enumerate(zip(rows["shard"].to_pylist(), rows["side"].to_pylist(), strict=True)):
        out += [{"shard": shard, "side": side, "depth": depth, "conv_id": sums.first[node]} for depth, node in enumerate(paths[i])]
    yield from _rows(out, f"{_NODE}, shard int, side int")


def beginnings(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning (node) of the conversations, from the empty one down to whole conversations.

    ``conversations`` has a distinct ``conv_id`` and ``turns``, as
    ``encode_conversations`` makes them; one without turns (or with NULL) belongs to
    the empty beginning alone. Output: ``conv_id`` (the smallest that begins so),
    ``depth`` in turns, ``parent_conv_id`` (of the beginning one turn shorter; NULL at
    the top), ``n_convs`` that begin so, ``n_children``, ``n_leaves`` below or at it,
    ``saved_tokens`` (words that needn't be processed again if each shared turn in the
    subtree is processed once) and ``ends_sha256`` (of the ids of the conversations that
    end here, ascending, joined by commas). conv_id and depth together name a node.
    No conversations give no rows.

    Copies of one conversation are merged before the trees are built. Their ids
    must pass one task in order, for the digest. The merging task holds two
    conversations per shard.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turns", F.array().cast("array<binary>")).alias("turns"))
    by_turns = rows.repartition("turns").sortWithinPartitions("turns", "conv_id")
    distinct = work_table(by_turns.mapInArrow(_distinct, "turns array<binary>, conv_id long, n long, ends string"), "distinct-conversations")
    turns = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(distinct.sparkSession.sparkContext.defaultParallelism, -(-turns // SHARD_TURNS))
    sharded = distinct.repartitionByRange(shards, "turns").sortWithinPartitions("turns")
    found = work_table(sharded.mapInArrow(_shard, _ROWS), "trie-shards")

    edges = found.where("turns IS NOT NULL").select("turns", "parts", "shard", "side").repartition(1).sortWithinPartitions("turns")
    merged = work_table(edges.mapInArrow(_merge, f"{_NODE}, shard int, side int"), "trie-edges")
    columns = [c.split()[0] for c in _NODE.split(", ")]
    inner = found.where("turns IS NULL")
    places = merged.where("shard IS NOT NULL").select("shard", "side", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("edge_conv_id"))
    below_edge = inner.where("shard IS NOT NULL").drop("parent_conv_id").join(places, ["shard", "side", "depth"])
    return (
        merged.where("shard IS NULL").select(*columns)
        .union(inner.where("shard IS NULL").select(*columns))
        .union(below_edge.withColumnRenamed("edge_conv_id", "parent_conv_id").select(*columns))
    )
