"""A generalised additive model with pairwise interactions, for text quality.

Every feature has a lookup table over its bins, and a few pairs of features have
a two-dimensional one. Training goes round the features again and again and adds
a small tree of few leaves to each table, fitted to what the model still gets
wrong. A score is the sum of the looked-up values, so it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedrift.llm.arrow_text import blocks
from pricedrift.llm.text_features import FEATURES, text_features


@dataclass(frozen=True)
class Training:
    """``most_rows``: labelled texts that are fitted at most, drawn by a hash; more labels are not needed for so few features."""

    most_rows: int = 40_000
    bins: int = 32
    pair_bins: int = 8
    pairs: int = 6
    rounds: int = 150
    pair_rounds: int = 60
    rate: float = 0.1
    penalty: float = 5.0
    least_gain: float = 1e-3


@dataclass
class AdditiveModel:
    """Lookup tables per feature and pair; without any, every text scores the share of good labels."""

    bias: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of a good text, from 0 to 1, for rows of features."""
        total = np.full(len(x), self.bias)
        for j, (cuts, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            total += table[np.searchsorted(cuts, x[:, j], side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[tuple(np.searchsorted(self.pair_cuts[j], x[:, j], side="right") for j in (a, b))]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _cuts(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(gradient: np.ndarray, weight: np.ndarray, penalty: float, least_gain: float, depth: int = 2) -> np.ndarray:
    """The step of each bin: the best cuts of the row of bins, two deep, with one value per leaf."""
    total, mass = gradient.sum(), weight.sum()
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if depth and len(g):
        gain = g**2 / (h + penalty) + (total - g) ** 2 / (mass - h + penalty) - total**2 / (mass + penalty)
        best = int(gain.argmax())
        if gain[best] > least_gain:
            halves = (slice(0, best + 1), slice(best + 1, None))
            return np.concatenate([_tree(gradient[s], weight[s], penalty, least_gain, depth - 1) for s in halves])
    return np.full(len(gradient), total / (mass + penalty))


def _grid_tree(gradient: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """The best cut of both axes of a grid into four leaves, and what it gains."""
    corner = lambda v: np.cumsum(np.cumsum(v, 0), 1)
    g, h = corner(gradient), corner(weight)
    leaf = lambda v: np.stack([v[:-1, :-1], v[:-1, -1:] - v[:-1, :-1], v[-1:, :-1] - v[:-1, :-1], v[-1, -1] - v[:-1, -1:] - v[-1:, :-1] + v[:-1, :-1]])
    g4, h4 = leaf(g), leaf(h)
    gain = (g4**2 / (h4 + penalty)).sum(0) - g[-1, -1] ** 2 / (h[-1, -1] + penalty)
    a, b = np.unravel_index(gain.argmax(), gain.shape)
    values = g4[:, a, b] / (h4[:, a, b] + penalty)
    step = np.empty_like(gradient)
    step[: a + 1, : b + 1], step[: a + 1, b + 1 :], step[a + 1 :, : b + 1], step[a + 1 :, b + 1 :] = values
    return step, float(gain[a, b])


def fit(x: np.ndarray, y: np.ndarray, how: Training = Training()) -> AdditiveModel:
    """Fit features ``x`` to labels ``y`` (0 or 1). One class alone gives a constant score near it, no rows one of a half."""
    good = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(bias=float(np.log(good / (1 - good))))
    if len(np.unique(y)) < 2:
        return model
    model.cuts = [_cuts(x[:, j], how.bins) for j in range(x.shape[1])]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    at = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(model.cuts)]
    total = np.full(len(y), model.bias)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(how.rounds):
        for j, table in enumerate(model.tables):
            g, h = residual()
            step = how.rate * _tree(
                np.bincount(at[j], g, len(table)), np.bincount(at[j], h, len(table)), how.penalty, how.least_gain
            )
            table += step
            total += step[at[j]]

    model.pair_cuts = [_cuts(x[:, j], how.pair_bins) for j in range(x.shape[1])]
    coarse = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(model.pair_cuts)]

    def grids(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        return tuple(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in residual())

    possible = [p for p in combinations(range(x.shape[1]), 2) if all(len(model.pair_cuts[j]) for j in p)]
    model.pairs = sorted(possible, key=lambda p: -_grid_tree(*grids(*p), how.penalty)[1])[: how.pairs]
    model.pair_tables = [np.zeros((len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1)) for a, b in model.pairs]
    for _ in range(how.pair_rounds):
        for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
            step = how.rate * _grid_tree(*grids(a, b), how.penalty)[0]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def _with_features(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                x = text_features(part["text"])
                features = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["id"], features], names=["id", "features"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, features array<double>")


def train(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, how: Training = Training()) -> AdditiveModel:
    """Fit a model to the texts of ``docs`` that ``labels`` marks with 0 or 1; other and NULL labels are ignored.

    At most about ``how.most_rows`` labelled texts are used, chosen by a hash of
    their id over the whole table. Only their features reach the driver.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    n = marked.count()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if n > how.most_rows:  # before any text is read
        drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * how.most_rows / n)
        marked, texts = marked.where(drawn), texts.where(drawn)
    rows = _with_features(texts, "id", "text").join(marked, "id").toArrow().sort_by("id")
    x = np.array(rows["features"].to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows["label"].to_numpy(), how)


def score(docs: DataFrame, model: AdditiveModel, text_column: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of good quality; NULL and empty texts are scored as texts without words.

    An existing column named ``output`` is replaced.
    """

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        scores = [model.score(text_features(part["text"])) for part in blocks(batch, "text")]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return docs.withColumn(output, judge(F.col(text_column)))
