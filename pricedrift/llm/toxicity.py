"""Toxicity scores by weak supervision: many unreliable voters, a model of how far each is to be trusted, and a classifier.

Voters are a lexicon of word beginnings that insulting texts use more often, found
in the training texts, and patterns of angry writing. Each only says "toxic" or
abstains. A generative model with the true class as its hidden variable estimates
by expectation maximisation how accurate every voter is and which of them vote
alike, so that voters that repeat each other count once. The stored labels take
part as one more voter that may err. A linear classifier then learns the
posterior classes from how often each voter's terms occur, and judges any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedrift.llm.arrow_text import blocks, utf8

# Word beginnings of these many bytes are terms, and so are whole words of fewer than eight, which end in a space.
PREFIXES = (4, 5, 6, 7, 8)
PATTERNS = ("shouting", "exclamations", "masked_words")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True


@dataclass(frozen=True)
class Training:
    """``most_rows``: labelled texts that are learned from at most, drawn by a hash.

    A term belongs in the lexicon if ``least_texts`` toxic texts or more use it for
    ``least_share`` of their words, that is ``least_lift`` times as many of them as of
    the other texts, and if telling the classes apart by it gains ``least_gain`` in
    log-likelihood; of those, the best ``most_terms``.
    """

    most_rows: int = 20_000
    most_terms: int = 150
    least_texts: int = 3
    least_share: float = 0.003
    least_lift: float = 8.0
    least_gain: float = 8.0
    rounds: int = 40
    penalty: float = 0.02


@dataclass
class ToxicityModel:
    """Terms (as ``word_terms`` gives them) and the classifier's weights; without terms every text gets the same score."""

    terms: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(PATTERNS)))
    bias: float = 0.0

    def score(self, column: pa.Array) -> np.ndarray:
        x = features(column, self.terms)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights, -30, 30)))


def word_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first eight bytes of every word as one integer, A-Z in lower case, and the text each word is in.

    Words are runs of letters and digits. A shorter word is followed by a space and zeros.
    """
    inside = np.concatenate([_LETTER[data], [False]])
    before = np.concatenate([[False], inside[:-1]])
    before[bounds] = False
    starts = np.flatnonzero(inside & ~before)
    out, going = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    last = bounds[owner + 1]
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    for i in range(8):
        at = starts + i
        now = going & (at < last) & _LETTER[padded[at]]
        byte = np.where(now, _LOWER[padded[at]], np.where(going, np.uint64(32), np.uint64(0)))
        out |= byte << np.uint64(56 - 8 * i)
        going = now
    return out, owner


def _beginnings(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms of ``length`` bytes, and which words are long enough to have one."""
    cut = np.uint64(64 - 8 * length)
    short = words >> cut << cut
    byte = (words >> cut) & np.uint64(255)
    return short, (byte != 0) & (byte != 32)


def features(column: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Per text, the words per hundred that each of the sorted ``terms`` matches, at most ten, and the measures of ``PATTERNS``; all 0 without words."""
    data, bounds = utf8(column)
    n = len(bounds) - 1
    words, owner = word_terms(data, bounds)
    found = np.zeros((n, len(terms)))
    if len(terms) and len(words):
        for key, fits in [(words, np.ones(len(words), dtype=bool)), *(_beginnings(words, k) for k in PREFIXES[:-1])]:
            at = np.minimum(np.searchsorted(terms, key), len(terms) - 1)
            hit = fits & (terms[at] == key)
            np.add.at(found, (owner[hit], at[hit]), 1)
    total = np.maximum(np.bincount(owner, minlength=n), 1)
    share = lambda flags, of: 100 * np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds]) / np.maximum(of, 1)
    letters = np.diff(np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])[bounds])
    again = np.zeros(len(data), dtype=bool)
    again[1:] = (data[1:] == 33) & (data[:-1] == 33)
    masked = np.zeros(len(data), dtype=bool)
    masked[2:] = (data[2:] == 42) & (data[1:-1] == 42) & _LETTER[data[:-2]]
    patterns = np.stack([share(_UPPER[data], letters) / 10, share(again, total), share(masked, total)], axis=1)
    return np.minimum(np.concatenate([100 * found / total[:, None], patterns], axis=1), 10.0)


def _count_terms(how: Training):
    """Of toxic and of other texts in each block, how many use a term for a notable share of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                words, owner = word_terms(*utf8(rows["text"]))
                total = np.bincount(owner, minlength=rows.num_rows)
                kept = []
                for key, fits in [(words, (words & np.uint64(255)) == 0), *(_beginnings(words, k) for k in PREFIXES)]:
                    pairs, times = np.unique(np.stack([owner[fits].astype(np.uint64), key[fits]]), axis=1, return_counts=True)
                    often = times >= how.least_share * total[pairs[0].astype(np.int64)]
                    kept.append(pairs[:, often])
                owner, key = np.concatenate(kept, axis=1)
                toxic = rows["toxic"].to_numpy(zero_copy_only=False)[owner.astype(np.int64)]
                terms, where = np.unique(key, return_inverse=True)
                hits = np.bincount(where, weights=toxic, minlength=len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(hits), pa.array(np.bincount(where, minlength=len(terms)) - hits)], names=["term", "toxic", "other"])

    return run


def _gain(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """The log-likelihood that separate rates in both classes gain over one common rate."""
    part = lambda k, n, p: k * np.log(np.maximum(p, 1e-12)) + (n - k) * np.log(np.maximum(1 - p, 1e-12))
    common = (toxic + other) / (n_toxic + n_other)
    return part(toxic, n_toxic, toxic / n_toxic) + part(other, n_other, other / n_other) - part(toxic, n_toxic, common) - part(other, n_other, common)


def _related(a: int, b: int) -> bool:
    """Whether one term begins with the other."""
    a, b = (t.to_bytes(8, "big").rstrip(b"\0") for t in (a, b))
    return a.startswith(b) or b.startswith(a)


def choose_terms(terms: np.ndarray, toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int, how: Training) -> np.ndarray:
    """The lexicon, sorted: the terms that tell the classes apart best, of which none begins with another.

    Of equally good ones the longest is taken, and a beginning before a whole word.
    """
    lift = (toxic / n_toxic) / ((other + 0.5) / n_other)
    gain = np.where(lift >= how.least_lift, _gain(toxic, other, n_toxic, n_other), 0)
    chosen: list[int] = []
    word = np.any([(terms >> np.uint64(8 * i)) & np.uint64(255) == 32 for i in range(8)], axis=0)
    for i in np.lexsort([~terms, word, -gain]):
        if gain[i] < how.least_gain or len(chosen) == how.most_terms:
            break
        if not any(_related(int(terms[i]), t) for t in chosen):
            chosen.append(int(terms[i]))
    return np.sort(np.array(chosen, dtype=np.uint64))


def posterior(votes: np.ndarray, labels: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the probability of the toxic class, per voter its accuracy, and the correlations of the voters.

    ``votes`` is true where a voter says "toxic"; else it abstains, which is weak
    evidence too, as are the ``labels``. A voter's accuracy is the share of toxic
    texts among those that it votes for. Voters that go together within a class more
    than chance has it are correlated, and share their weight.
    """
    v = votes.astype(float)
    p = np.where(labels > 0, 0.9, 0.1)
    for _ in range(rounds):
        inside, outside = p.sum() + 2, (1 - p).sum() + 2
        rate = lambda x: ((p @ x + 0.1) / inside, ((1 - p) @ x + 0.1) / outside)
        a, b = rate(v)
        label = rate(labels.astype(float))
        # Correlation left within the classes.
        left = np.sqrt(p)[:, None] * (v - a), np.sqrt(1 - p)[:, None] * (v - b)
        covariance = (left[0].T @ left[0] + left[1].T @ left[1]) / len(v)
        spread = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        together = np.clip(covariance / spread[:, None] / spread, 0, 1)
        np.fill_diagonal(together, 1)
        together[together < 0.1] = 0
        weight = 1 / together.sum(axis=1)
        logit = np.log(inside / outside) + v @ (weight * np.log(a / b)) + (1 - v) @ (weight * np.log((1 - a) / (1 - b)))
        logit += np.where(labels > 0, np.log(label[0] / label[1]), np.log((1 - label[0]) / (1 - label[1])))
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    accuracy = (p @ v + 0.1) / (v.sum(axis=0) + 0.2)
    return p, accuracy, together


def fit(x: np.ndarray, classes: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on classes given as probabilities, by Newton's method."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w, shrink = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    shrink[-1] = 1e-6
    loss = lambda w: np.logaddexp(0, x @ w).sum() - classes @ (x @ w) + shrink @ w**2 / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink + 1e-9), x.T @ (classes - p) - shrink * w)
        size = 1.0
        while size > 1e-4 and loss(w + size * step) > loss(w):
            size /= 2
        w = w + size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, how: Training = Training()) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks with 1 (toxic) or 0; other and NULL labels are ignored.

    At most about ``how.most_rows`` labelled texts are used, chosen by a hash of
    their id over the whole table. Only counts of terms and the features of these
    texts reach the driver. With one class alone every text gets the same score.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id")).agg((F.max(label_column) == 1).alias("toxic"))
    n, n_toxic = marked.agg(F.count("*"), F.count_if("toxic")).first()
    share = (n_toxic + 1) / (n + 2)
    if not 0 < n_toxic < n:
        return ToxicityModel(bias=float(np.log(share / (1 - share))))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if n > how.most_rows:  # before any text is read
        drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * how.most_rows / n)
        marked, texts = marked.where(drawn), texts.where(drawn)
    # No more than the drawn ids and their labels are sent to all tasks; the texts stay where they are.
    rows = texts.join(F.broadcast(marked), "id").select("id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    n, n_toxic = rows.agg(F.count("*"), F.count_if("toxic")).first()
    if not 0 < n_toxic < n:
        return ToxicityModel(bias=float(np.log(share / (1 - share))))

    counts = rows.mapInArrow(_count_terms(how), "term long, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    least = F.greatest(F.lit(how.least_texts), F.lit(how.least_lift * n_toxic / (n - n_toxic)) * F.col("other"))
    found = counts.where(F.col("toxic") >= least).toArrow()
    number = lambda column: found[column].to_numpy()
    terms = choose_terms(number("term").view(np.uint64), number("toxic"), number("other"), n_toxic, n - n_toxic, how)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                x = features(part["text"], terms)
                listed = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["id"], part["toxic"], listed], names=["id", "toxic", "x"])

    kind = rows.schema["id"].dataType.simpleString()
    table = rows.mapInArrow(measure, f"id {kind}, toxic boolean, x array<double>").toArrow().sort_by("id")
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    given = table["toxic"].to_numpy().astype(float)
    least = np.array([100 * how.least_share] * len(terms) + [3.0, 1.0, 1.0])  # a third in capitals; one in a hundred words
    classes, _, _ = posterior(x >= least, given, how.rounds)
    weights, bias = fit(x, classes, how.penalty)
    return ToxicityModel(terms, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of being toxic; NULL and empty texts are scored as texts without words.

    An existing column named ``output`` is replaced.
    """

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        scores = [model.score(part["text"]) for part in blocks(batch, "text")]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return docs.withColumn(output, judge(F.col(text_column)))
