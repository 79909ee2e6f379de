"""What text filters remove when they run one after another, in every order they could run in.

Each document gets one truth value per filter. Documents of one part that fail
the same filters are counted together, so a part is a small table of 2 x 2 x ...
counts with one axis per filter. A filter's effect at any place of any order is a
contraction of that table: filters before it are passed, it fails itself, and the
rest may be either. The texts are therefore read once, not once per order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedrift.llm.arrow_text import blocks, utf8, word_hashes
from pricedrift.sources.summary_store import work_table

_PASS, _FAIL, _EITHER = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])


@dataclass(frozen=True)
class TextLimits:
    """What a text may be: percentages are of its words (``distinct``) or its characters (``upper``)."""

    least_words: int = 50
    least_distinct: int = 65
    most_upper: int = 5
    symbols: bytes = b"#$%&*|"


TEXT_FILTERS = ("few_words", "few_distinct", "much_upper", "symbols", "copy")


def _measure(limits: TextLimits):
    upper, symbol, starts = (np.zeros(256, dtype=bool) for _ in range(3))
    upper[65:91] = True
    symbol[list(limits.symbols)] = True
    starts[:128] = starts[192:] = True  # the first byte of each character

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                data, bounds = utf8(rows["text"])
                count = lambda of: np.diff(np.concatenate([[0], np.cumsum(of[data], dtype=np.int64)])[bounds])
                hashes, ends = word_hashes(data, bounds, lower=False)
                words = np.diff(ends)
                distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(ends[:-1], ends[1:], strict=True)], dtype=np.int64)
                keys = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                fails = [
                    words < limits.least_words,
                    100 * distinct < limits.least_distinct * words,
                    100 * count(upper) > limits.most_upper * count(starts),
                    count(symbol) > 0,
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], rows["part"], *map(pa.array, fails), pa.array(keys, pa.binary())], names=["id", "part", *TEXT_FILTERS[:4], "same"]
                )

    return run


def judge_texts(docs: DataFrame, id_column: str, text_column: str, part_column: str, limits: TextLimits = TextLimits()) -> DataFrame:
    """Which of ``TEXT_FILTERS`` each document fails: ``id``, ``part`` and one boolean per filter.

    A text is a ``copy`` if a document with a smaller id has exactly the same
    text; rows that repeat an id with its text are judged alike, and rows without
    an id are copies of every equal text that has one. NULL reads as the empty
    text. Words are runs without ASCII white space and differ by case.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.col(part_column).cast("string").alias("part"))
    flags = ", ".join(f"{name} boolean" for name in TEXT_FILTERS[:4])
    judged = work_table(rows.mapInArrow(_measure(limits), f"id long, part string, {flags}, same binary"), "judged-texts")
    # Matched by text and id together, so a text with very many copies isn't dealt to one task.
    firsts = judged.groupBy("same").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    matched = judged.alias("j").join(firsts.alias("f"), F.expr("j.same = f.same AND j.id <=> f.id"), "left")
    return matched.select("j.id", "j.part", *(f"j.{name}" for name in TEXT_FILTERS[:4]), F.col("f.first").isNull().alias("copy"))


def _contract(names: Sequence[str], losses: Sequence[str]):
    k, orders = len(names), list(permutations(range(len(names))))
    axes = "".join(chr(ord("a") + i) for i in range(k))
    formula = f"zm{axes},{','.join(axes)}->zm"

    def effects(part: pa.Array, cells: list[list[dict]]) -> pa.RecordBatch:
        counts = np.zeros((len(cells), 1 + len(losses), 2**k), dtype=np.int64)
        for i, found in enumerate(cells):
            for cell in found:
                counts[i, :, cell["failed"]] = cell["counts"]
        # Bit j of a pattern belongs to filter j, so filter 0 is the last axis at first.
        table = counts.reshape(len(cells), 1 + len(losses), *[2] * k).transpose(0, 1, *range(k + 1, 1, -1))
        pick = lambda choice: np.einsum(formula, table, *choice)
        failing = [pick([_FAIL if i == f else _EITHER for i in range(k)])[:, 0] for f in range(k)]
        alone = [pick([_FAIL if i == f else _PASS for i in range(k)])[:, 0] for f in range(k)]
        kept, removed, places = [], [], [(order, step, f) for order in orders for step, f in enumerate(order, start=1)]
        for _, step, f in places:
            choice = [_EITHER] * k if step == 1 else choice
            choice[f] = _FAIL
            removed.append(pick(choice))
            choice[f] = _PASS
            kept.append(pick(choice)[:, 0])
        total = [sum(r[:, 0] for r, (_, _, f) in zip(removed, places, strict=True) if f == own) for own in range(k)]
        joined = lambda values: pa.array(np.concatenate(values))
        columns = {
            "part": pa.chunked_array([part] * len(places)).combine_chunks(),
            "filter_order": pa.array([name for order, _, _ in places for name in ["".join(names[i] for i in order)] * len(cells)], pa.string()),
            "step": pa.array(np.repeat(np.array([step for _, step, _ in places], dtype=np.int32), len(cells))),
            "kept": joined(kept),
            "removed": joined([r[:, 0] for r in removed]),
            "redundant": joined([failing[f] - r[:, 0] for r, (_, _, f) in zip(removed, places, strict=True)]),
            "unique_fails": joined([alone[f] for _, _, f in places]),
            **{f"{name}_lost": joined([r[:, 1 + j] for r in removed]) for j, name in enumerate(losses)},
            "shapley": joined([total[f] for _, _, f in places]),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 16):
                rows = batch.slice(i, 16)
                yield effects(rows["part"], rows["cells"].to_pylist())

    return run


def audit_orders(judged: DataFrame, part_column: str, filters: dict[str, str], losses: Sequence[str] = ()) -> DataFrame:
    """The effect of every filter at every step of every order, per part of the documents.

    ``filters`` maps the short name of each filter, as used in ``filter_order``, to
    its boolean column of ``judged``, true where a document fails. ``losses`` are
    boolean columns that mark documents whose removal is to be counted. NULL counts
    as false; documents without a part form the part NULL. Up to seven filters.

    One row per part, order and step: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing, but removed before), ``unique_fails`` (failing nothing
    else), one ``..._lost`` for each of ``losses``, and ``shapley``, what the filter
    removes summed over all orders. An empty table gives no rows.
    """
    names = list(filters)
    if not 1 <= len(names) <= 7:
        raise ValueError(f"between one and seven filters can be audited, not {len(names)}")
    failed = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << j) for j, c in enumerate(filters.values())), F.lit(0))
    rows = judged.select(F.col(part_column).cast("string").alias("part"), failed.alias("failed"), *(F.col(c).alias(f"loss{j}") for j, c in enumerate(losses)))
    counts = rows.groupBy("part", "failed").agg(F.array(F.count("*"), *(F.count_if(f"loss{j}") for j in range(len(losses)))).alias("counts"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "counts")).alias("cells"))
    numbers = ", ".join(f"`{c}` long" for c in ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in losses), "shapley"])
    return parts.mapInArrow(_contract(names, losses), f"part string, filter_order string, step int, {numbers}")
