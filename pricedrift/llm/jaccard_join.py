"""Join of texts whose word shingle sets are similar, and the groups that the links form.

The join is exact. Sets whose sizes lie in one band get *partition-enumeration
signatures*: the feature domain is dealt into partitions, each again into parts,
and every choice of all but a few parts of a partition gives one signature. Two
sets that are similar enough differ in so few shingles that at least one
partition holds few differences, and some choice of its parts holds none: they
share that signature. Sets that share one meet in the neighbourhood of a common
hub, where they are compared once however many signatures they share: by parity
sketches, which never reject a similar pair, and the survivors shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedrift.llm.arrow_text import blocks, mix, utf8, word_hashes
from pricedrift.llm.components import connected_components
from pricedrift.sources.summary_store import temporary_tables, work_table

_STEP = np.uint64(0xD6E8FEB86659FD93)
SKETCH_BITS = 512
# Pairs compared, and 64-bit words of their sketches read, in one step; bound the memory of a task.
PAIRS_AT_ONCE = 1 << 18
WORDS_AT_ONCE = 1 << 20
# Larger neighbourhoods are dealt into blocks of about so many members, which meet two at a time.
MOST_TOGETHER = 4096


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles link at a Jaccard similarity of ``percent`` / 100 or more."""

    words: int = 5
    percent: int = 80

    def most_apart(self, sizes):
        """Most shingles that two linked sets with ``sizes`` members together can have in one of them only."""
        return (100 - self.percent) * sizes // (100 + self.percent)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one text after the other, and the n + 1 offsets of the texts.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    hashes, ends = word_hashes(data, bounds)
    shingles = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for j in range(words):
        shingles = shingles * _STEP + hashes[j : j + len(shingles)]
    shingles = mix(shingles)
    sets = []
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if b - a >= words:
            own = np.sort(shingles[a : b - words + 1])
            fresh = np.empty(len(own), dtype=bool)
            fresh[0] = True
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            sets.append(own[fresh])
        elif b > a:
            powers = np.multiply.accumulate(np.full(b - a, _STEP))
            sets.append(mix((hashes[a:b] * powers).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(hashes[:0])
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return np.concatenate(sets) if sets else hashes[:0], np.concatenate([[0], np.cumsum(sizes)])


def set_keys(members: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(members))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def wide_sketches(members: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Per set, the parity of the number of members in each of many classes, as bits.

    Every bit that differs between two sketches stands for at least one shingle
    that only one of the sets has. There are two to four bits per member, at
    least 512: a power of two, so that sketches fold onto each other.
    """
    sizes = np.diff(offsets)
    bits = np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    place = np.repeat(ends - bits, sizes) + (members & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(place, minlength=int(bits.sum())) & 1).astype(np.uint8)).tobytes()
    return [packed[(end - n) // 8 : end // 8] for end, n in zip(ends.tolist(), bits.tolist(), strict=True)]


def _sketch_words(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a column of wide sketches and the n + 1 offsets of its rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] // 8
    return np.frombuffer(data, dtype=np.uint64, count=int(bounds[-1])), bounds


def least_apart(one: tuple, a: np.ndarray, other: tuple, b: np.ndarray) -> np.ndarray:
    """At least how many members only one of two sets has, for the sketches in rows ``a`` of ``one`` and ``b`` of ``other``."""
    apart = np.zeros(len(a), dtype=np.int64)
    widths = np.stack([np.diff(one[1])[a], np.diff(other[1])[b]], axis=1)
    kinds, kind = np.unique(widths, axis=0, return_inverse=True)
    for k, (*wide, least) in enumerate((x, y, min(x, y)) for x, y in kinds.tolist()):
        alike, step = np.flatnonzero(kind == k), max(1, WORDS_AT_ONCE // max(wide))
        for at in (alike[i : i + step] for i in range(0, len(alike), step)):
            folded = []
            for (words, bounds), rows, width in zip((one, other), (a, b), wide, strict=True):
                own = words[bounds[rows[at], None] + np.arange(width)]
                folded.append(own if width == least else np.bitwise_xor.reduce(own.reshape(len(at), -1, least), axis=1))
            apart[at] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1, dtype=np.int64)
    return apart


@dataclass(frozen=True)
class Band:
    """Sizes ``least`` to ``most``, and how their domain is dealt: ``partitions`` of ``parts``, of which ``skipped`` may differ.

    Linked sets agree in more than ``spare`` partitions. So a set with no more
    partitions than that in which it has no members to agree on need not sign them.
    """

    number: int
    least: int
    most: int
    partitions: int
    parts: int
    skipped: int
    spare: int


def _spare(rule: Similarity, least: int, partitions: int, parts: int) -> int:
    """How many partitions a set of ``least`` members may at most be expected to lack all members in, but for one of ``parts``."""
    own, spare = rule.most_apart(least + 100 * least // rule.percent) // 2 + 1, 0
    for _ in range(4):
        bare = parts * exp(-(parts - 1) * least / (parts * (partitions + spare)))
        spare = ceil((own + spare) * bare + 3 * sqrt((own + spare) * bare))
    return min(spare, partitions)


def size_bands(rule: Similarity, longest: int) -> list[Band]:
    """Bands of set sizes up to ``longest``, from the smallest size that can link to a different set."""
    least = next(n for n in range(1, 10_000) if 100 * n >= rule.percent * (n + 1))
    bands = []
    while not bands or bands[-1].most < longest:
        most = max(least + 1, 100 * least // rule.percent)  # the span of sizes that can link
        apart = rule.most_apart(2 * most)
        # Few differences: one partition in which any of them may fall. More: partitions with one difference each.
        skipped, parts, partitions, spare = apart, (1, 3, 5, 6)[min(apart, 3)], 1, 0
        if apart > 3:
            skipped, parts, partitions = 1, 3, apart // 2 + 1
            spare = _spare(rule, rule.percent * least // 100, partitions, parts)
        bands.append(Band(len(bands), least, most, partitions + spare, parts, skipped, spare))
        least = most + 1
    return bands


def signatures(members: np.ndarray, offsets: np.ndarray, rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and signatures of all sets; sets that link, unless equal, share at least one.

    A set also takes part in the next band if its size can link to one there.
    It gives only as many partitions as its own largest distance needs. Parts in
    which a set has no members say little: very many unrelated sets agree on them.
    They are signed only by sets that have too many of them to do without.
    """
    sizes = np.diff(offsets)
    reach = 100 * sizes // rule.percent  # the largest partner
    # Which bands there are may not depend on what else is in the batch.
    bands = size_bands(rule, int(reach.max(initial=0)))
    smallest = bands[0].least
    rows, out = [], []
    for band in bands:
        picked = np.flatnonzero((sizes <= band.most) & (reach >= band.least) & (sizes >= smallest))
        if not len(picked):
            continue
        n = sizes[picked]
        apart = rule.most_apart(n + np.minimum(reach[picked], band.most))
        given = np.minimum(band.partitions, apart // (band.skipped + 1) + 1 + band.spare)
        base = np.repeat(offsets[picked] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
        own = members[np.arange(len(base)) + base]
        cells = band.partitions * band.parts
        cell = np.repeat(np.arange(len(picked)) * cells, n) + ((own >> np.uint64(24)) % np.uint64(cells)).astype(np.int64)
        sums = np.zeros(len(picked) * cells, dtype=np.uint64)
        np.add.at(sums, cell, mix(own ^ _STEP))
        sums = sums.reshape(len(picked) * band.partitions, band.parts)
        partition = np.tile(np.arange(band.partitions), len(picked))
        used = partition < np.repeat(given, band.partitions)
        sums, partition, place = sums[used], partition[used].astype(np.uint64), np.repeat(np.arange(len(picked)), band.partitions)[used]
        bare = (sums == 0).sum(axis=1) >= band.parts - band.skipped
        few = np.bincount(place, weights=bare, minlength=len(picked)) <= band.spare
        for j, chosen in enumerate(combinations(range(band.parts), band.parts - band.skipped)):
            tag = mix(partition * np.uint64(comb(band.parts, band.skipped)) + np.uint64(j) + np.uint64((band.number + 1) << 40))
            told = ~(few[place] & (sums[:, chosen] == 0).all(axis=1))
            out.append(mix(sums[:, chosen].sum(axis=1, dtype=np.uint64) + tag)[told])
            rows.append(picked[place[told]])
    if not rows:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(rows), np.concatenate(out).view(np.int64)


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                members, offsets = shingle_sets(*utf8(part["text"]), words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        pa.array(np.diff(offsets)),
                        pa.array(set_keys(members, offsets)),
                        pa.array(wide_sketches(members, offsets), pa.binary()),
                    ],
                    names=["id", "size", "key", "wide"],
                )

    return run


def _sign(rule: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()  # copies within a task are signed once
        for batch in batches:
            for part in blocks(batch, "text"):
                members, offsets = shingle_sets(*utf8(part["text"]), rule.words)
                keys = set_keys(members, offsets)
                fresh = np.zeros(len(keys), dtype=bool)
                for i, key in enumerate(keys.tolist()):
                    fresh[i] = key not in given
                    given.add(key)
                sizes = np.diff(offsets)
                members = members[np.repeat(fresh, sizes)]
                offsets = np.concatenate([[0], np.cumsum(sizes[fresh])])
                rows, found = signatures(members, offsets, rule)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(keys[fresh][rows])], names=["signature", "key"])

    return run


def _whole_buckets(batches: Iterator[pa.RecordBatch], by: str = "signature") -> Iterator[pa.Table]:
    """Regroup a stream sorted by the column ``by`` so that no bucket is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        at = table[by].to_numpy()
        cut = int(np.searchsorted(at, at[-1]))
        if cut:
            yield table.slice(0, cut).combine_chunks()
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest.combine_chunks()


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep what shares its signature with another set; copies from different tasks count once."""
    for table in _whole_buckets(batches):
        signature, key = table["signature"].to_numpy(), table["key"].to_numpy()
        fresh = np.ones(len(key), dtype=bool)
        fresh[1:] = (signature[1:] != signature[:-1]) | (key[1:] != key[:-1])
        signature, key = signature[fresh], key[fresh]
        _, where, counts = np.unique(signature, return_inverse=True, return_counts=True)
        many = counts[where] > 1
        yield pa.RecordBatch.from_arrays([pa.array(signature[many]), pa.array(key[many])], names=["signature", "key"])


def _neighbours(shared: DataFrame) -> DataFrame:
    """Each set, by ``key``, with the ``hub`` of every bucket it is in: the member that is in most buckets.

    Sets that share a bucket share its hub. Near copies are in very many buckets
    together, but these have the same few hubs.
    """
    common = shared.groupBy("key").agg(F.count("*").alias("buckets"))
    hubs = shared.join(common, "key").groupBy("signature").agg(F.max(F.struct("buckets", "key"))["key"].alias("hub"))
    return shared.join(hubs, "signature").where("hub != key").select("hub", "key").distinct()


def _meetings(neighbours: DataFrame, roots: DataFrame) -> DataFrame:
    """The neighbourhoods whose members are in different groups so far, as blocks that meet: ``meeting``, ``side``, ``key`` and ``root``.

    Two blocks meet as sides 1 and 2; a block meets itself as side 0.
    """
    met = neighbours.join(roots, "key", "left").select("hub", "key", F.coalesce("root", "key").alias("root"))
    divided = met.groupBy("hub").agg(F.count("*").alias("members"), (F.min("root") != F.max("root")).alias("differ")).where("differ")
    blocks_of = F.ceil(F.col("members") / MOST_TOGETHER)
    met = met.join(divided.select("hub", blocks_of.alias("blocks")), "hub").withColumn("own", F.pmod(F.xxhash64("key"), "blocks"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return met.select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), side.alias("side"), "key", "root")


def _across_groups(rule: Similarity):
    """All pairs of sets that meet, are in different groups so far and may link by their sketches."""

    def pairs(table: pa.Table, a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
        a, b = np.concatenate(a), np.concatenate(b)
        size, key, sketches = table["size"].to_numpy(), table["key"].to_numpy(), _sketch_words(table["wide"])
        near = least_apart(sketches, a, sketches, b) <= rule.most_apart(size[a] + size[b])
        x, y = key[a[near]], key[b[near]]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches, "meeting"):
            meeting, roots, sides, sizes = (table[name].to_numpy() for name in ("meeting", "root", "side", "size"))
            starts = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1]]))
            left, right, waiting = [], [], 0
            for begin, end in zip(starts, [*starts[1:], len(meeting)], strict=True):
                root, side, size = roots[begin:end], sides[begin:end], sizes[begin:end]
                names, counts = np.unique(root, return_counts=True)
                largest = root == names[counts.argmax()]
                # Each member outside the largest group meets all members of other groups.
                for i in np.flatnonzero(~largest):
                    others = (root != root[i]) & (largest | (np.arange(len(root)) > i)) & ((side != side[i]) | (side[i] == 0))
                    others = np.flatnonzero(others & (np.abs(size - size[i]) <= rule.most_apart(size + size[i])))
                    left.append(np.full(len(others), begin + i))
                    right.append(begin + others)
                    waiting += len(others)
                    if waiting > PAIRS_AT_ONCE:
                        yield pairs(table, left, right)
                        left, right, waiting = [], [], 0
            if waiting:
                yield pairs(table, left, right)

    return run


def _still_near(rule: Similarity):
    """Candidate pairs that the wide sketches allow to link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = rule.most_apart(batch["size_a"].to_numpy() + batch["size_b"].to_numpy())
            rows = np.arange(len(batch))
            apart = least_apart(_sketch_words(batch["wide_a"]), rows, _sketch_words(batch["wide_b"]), rows)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= most))

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                members, offsets = shingle_sets(*utf8(part["text"]), words)
                listed = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(members.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(set_keys(members, offsets)), listed], names=["key", "members"])

    return run


def similar_groups(docs: DataFrame, id_column: str, text_column: str, rule: Similarity = Similarity()) -> DataFrame:
    """For each text its shingle count and its group: ``id``, ``size`` and ``group``.

    Texts link if their shingle sets reach the similarity of ``rule``; a group is
    what links connect, named by its smallest id. Words are runs without ASCII
    white space, with A-Z in lower case. A text without words, or NULL, has size 0
    and is a group of its own; a text of fewer words than a shingle has its whole
    word sequence as its one shingle. Rows with a repeated id are kept, each with
    the group of its own text; ids must be integers. An empty table gives none.

    Shingles are compared by 64-bit hashes. Equal sets are joined by a hash of the
    whole set and take part in the comparison once, however many copies there are.
    Each set is compared with the hubs of its buckets first; only neighbours of a hub
    that this leaves in different groups are compared with each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = work_table(
        texts.mapInArrow(_describe(rule.words), "id long, size long, key long, wide binary"), "shingle-sketches"
    )
    sets = described.where("size > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.min("size").alias("size"), F.min("wide").alias("wide")
    )
    with temporary_tables(spark):
        buckets = texts.mapInArrow(_sign(rule), "signature long, key long").repartition("signature").sortWithinPartitions("signature", "key")
        shared = work_table(buckets.mapInArrow(_shared, "signature long, key long"), "shared-signatures")
        neighbours = work_table(_neighbours(shared), "neighbours")
        candidates = neighbours.select(F.least("hub", "key").alias("a"), F.greatest("hub", "key").alias("b")).distinct()
        links, members = _verified(texts, sets, candidates, rule)

        roots = connected_components(links).withColumnRenamed("node", "key")
        meetings = _meetings(neighbours, roots).join(sets.select("key", "size", "wide"), "key")
        further = meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_across_groups(rule), "a long, b long").distinct()
        links = links.union(_verified(texts, sets, further, rule, members)[0])
        groups = work_table(_named(links, sets), "similar-groups", lasting=True)
    alone = described.where("size > 0").groupBy("key").agg(F.min("id").alias("least"))
    grouped = described.select("id", "size", "key").join(alone, "key", "left").join(groups, "key", "left")
    return grouped.select("id", "size", F.coalesce("group", "least", "id").alias("group"))


def _verified(
    texts: DataFrame, sets: DataFrame, candidates: DataFrame, rule: Similarity, known: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The candidate pairs (of set keys) that link, and the members of the sets compared for it.

    Narrows the pairs down by wide sketches, then counts common shingles. Members
    of sets in ``known`` are not worked out again.
    """
    side = lambda df, name: df.select(*(F.col(c).alias(f"{c}_{name}") for c in df.columns))
    both = lambda pairs, df: pairs.join(side(df, "a"), F.col("a") == F.col("key_a")).join(side(df, "b"), F.col("b") == F.col("key_b"))
    near = both(work_table(candidates, "candidate-pairs"), sets.select("key", "size", "wide"))
    near = work_table(near.select("a", "b", "size_a", "size_b", "wide_a", "wide_b").mapInArrow(_still_near(rule), "a long, b long"), "near-pairs")

    needed = near.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    if known is not None:
        needed = needed.join(known.select("key"), "key", "left_anti")
    needed = work_table(needed.join(sets.select("key", "id", "size"), "key"), "compared-sets")
    # An id may have several texts; the key of each tells which of them is meant.
    members = texts.join(needed.select("id").distinct(), "id").select("text").mapInArrow(_sets(rule.words), "key long, members array<long>")
    members = work_table(members.dropDuplicates(["key"]).join(needed.select("key", "size"), "key"), "compared-members")
    if known is not None:
        members = known.unionByName(members)
    common = F.size(F.array_intersect("members_a", "members_b"))
    linked = both(near, members).where(100 * common >= rule.percent * (F.col("size_a") + F.col("size_b") - common))
    return work_table(linked.select("a", "b"), "links"), members


def _named(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set that links to another one, by ``key``, with the smallest id of its group."""
    roots = connected_components(links)
    everyone = roots.union(roots.select("root", "root").distinct()).toDF("key", "root").join(sets.select("key", "id"), "key")
    return everyone.join(everyone.groupBy("root").agg(F.min("id").alias("group")), "root").select("key", "group")
