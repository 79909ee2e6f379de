"""Language identification by sparse logistic regression on character n-grams.

Texts are read as letters and single spaces, in lower case. Their n-grams of one
to three characters are hashed into a fixed number of classes and weighted by
TF-IDF, with document frequencies counted over the whole training table. The
weights are learned by follow-the-regularised-leader with an elastic-net penalty,
which leaves most of them at zero, and a temperature fitted on texts set aside
makes the scores honest probabilities.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedrift.llm.arrow_text import blocks, utf8

CLASSES = 1 << 16
UNDETERMINED = "und"
# TF-IDF values of a text add up to a few hundred, so that weights stay near one.
_SCALE = 100.0


@dataclass(frozen=True)
class Training:
    """``rows_per_language``: about how many texts of each language are fitted at most, drawn by a hash of their id."""

    rows_per_language: int = 1500
    passes: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.5
    set_aside: float = 0.2


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything but letters and their marks."""
    table = np.full(sys.maxunicode + 1, 32, dtype=np.uint32)
    for i in range(0x20000):
        c = chr(i)
        if c.isalpha() or unicodedata.category(c)[0] == "M":
            table[i] = ord(low) if len(low := c.lower()) == 1 else i
    table[0x20000:0x40000] = np.arange(0x20000, 0x40000)  # further ideographs
    return table


_table: list[np.ndarray] = []


def ngram_classes(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash classes of the 1-, 2- and 3-grams that begin at each letter or space, and the n + 1 offsets of the texts.

    Texts are surrounded by spaces; n-grams never cross from one text to the next.
    """
    if not _table:
        _table.append(_letters())
    data, bounds = utf8(column)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    firsts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    # A space in front of every text and one behind the last.
    letters = np.full(len(points) + len(firsts), 32, dtype=np.uint32)
    letters[np.arange(len(points)) + np.repeat(np.arange(1, len(firsts)), np.diff(firsts))] = _table[0][points]
    firsts = firsts + np.arange(len(firsts))
    keep = np.ones(len(letters), dtype=bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    keep[firsts] = True
    letters, offsets = letters[keep], np.concatenate([[0], np.cumsum(keep)])[firsts]
    a = letters[:-1]
    b = letters[1:]
    c = np.append(letters[2:], np.uint32(32))
    shift = np.uint32(16)
    one = a * np.uint32(2654435761)
    two = (one ^ np.uint32(0x5BD1E995)) * np.uint32(31) + b * np.uint32(2246822519)
    three = (two ^ np.uint32(0x1B873593)) * np.uint32(31) + c * np.uint32(3266489917)
    return [((x ^ (x >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> shift for x in (one, two, three)], offsets


def _has_letters(grams: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
    """A text without letters is one or two spaces."""
    space = ngram_classes(pa.array([""]))[0][0]
    blank = grams[0] == (space[0] if len(space) else -1)
    letters = np.concatenate([[0], np.cumsum(~blank)])
    return np.diff(letters[offsets]) > 0


@dataclass
class LanguageModel:
    """``weights``: per n-gram class and language, with the document frequencies multiplied in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, grams: list[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        some = np.flatnonzero(np.diff(offsets))
        for g in grams:
            for k in range(len(self.languages)):
                values = self.weights[k][g]
                sums[some, k] += np.add.reduceat(values, offsets[:-1][some], dtype=np.float64) if len(some) else 0
        return _SCALE * sums / np.maximum(np.diff(offsets), 1)[:, None] + self.bias

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters or languages."""
        grams, offsets = ngram_classes(column)
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        p = _softmax(self.logits(grams, offsets) / self.temperature)
        known = _has_letters(grams, offsets)
        best = p.argmax(axis=1)
        return [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)], np.where(known, p.max(axis=1), 0.0)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray, str]], frequency: np.ndarray, n_texts: int, how: Training = Training()) -> LanguageModel:
    """Fit (n-gram classes, their shares, language) examples, given in how many of ``n_texts`` texts each class occurs."""
    languages = sorted({language for *_, language in texts})
    idf = np.log((1 + n_texts) / (1 + frequency)) + 1
    k = len(languages)
    z, n, w = np.zeros((CLASSES, k)), np.zeros((CLASSES, k)), np.zeros((CLASSES, k))
    bias = np.zeros(k)
    order = np.random.default_rng(0).permutation(len(texts))
    aside = order[: int(len(texts) * how.set_aside)] if len(texts) >= 20 else order[:0]
    fitted = order[len(aside) :]
    truth = {language: i for i, language in enumerate(languages)}
    for _ in range(how.passes if k > 1 else 0):
        for i in fitted:
            at, share, language = texts[i]
            x = _SCALE * share * idf[at]
            own = w[at]
            error = _softmax(x @ own + bias)
            error[truth[language]] -= 1
            gradient = x[:, None] * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / how.alpha * own
            n[at] = squares
            shrunk = np.sign(z[at]) * how.l1 - z[at]
            w[at] = np.where(np.abs(z[at]) > how.l1, shrunk / ((how.beta + np.sqrt(squares)) / how.alpha + how.l2), 0.0)
            bias -= 0.01 * error
    model = LanguageModel(languages, np.ascontiguousarray((w * idf[:, None]).T.astype(np.float32)), bias)
    if k > 1 and len(aside):
        held = np.stack([_SCALE * texts[i][1] * idf[texts[i][0]] @ w[texts[i][0]] + bias for i in aside])
        right = np.array([truth[texts[i][2]] for i in aside])
        loss = lambda t: -np.log(np.maximum(_softmax(held / t)[np.arange(len(right)), right], 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.25, 16, 60), key=loss))
    return model


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            grams, offsets = ngram_classes(part["text"])
            known = _has_letters(grams, offsets)
            classes, shares = [], []
            for a, b, ok in zip(offsets[:-1], offsets[1:], known, strict=True):
                at, counts = np.unique(np.concatenate([g[a:b] for g in grams]), return_counts=True) if ok else (grams[0][:0], [])
                classes.append(at.astype(np.int32))
                shares.append(np.asarray(counts, dtype=float) / max(b - a, 1))
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["language"], pa.array(classes, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))],
                names=["id", "language", "classes", "shares"],
            )


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each class occurs, one row per class and task."""
    total, n = np.zeros(CLASSES, dtype=np.int64), 0
    seen = np.zeros(CLASSES, dtype=bool)
    for batch in batches:
        for part in blocks(batch, "text"):
            grams, offsets = ngram_classes(part["text"])
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                for g in grams:
                    seen[g[a:b]] = True
                total += seen
                seen[:] = False
            n += part.num_rows
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], n))], names=["class", "texts"])


def train(docs: DataFrame, id_column: str, text_column: str, language_column: str, how: Training = Training()) -> LanguageModel:
    """Learn the languages of ``docs``; rows without a language are ignored.

    Document frequencies come from all rows. The weights are fitted on a sample
    of bounded size per language, so a language that holds most rows weighs no
    more than others; only the sample's n-gram shares reach the driver.
    """
    rows = docs.where(F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
    )
    drawn = F.lit(False)
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    for language, count in rows.groupBy("language").count().collect():  # one row per language
        share = min(1.0, how.rows_per_language / count)
        drawn = drawn | ((F.col("language") == language) & (place < int(share * (1 << 30))))
    id_type = rows.schema["id"].dataType.simpleString()
    sample = rows.where(drawn).mapInArrow(
        _examples, f"id {id_type}, language string, classes array<int>, shares array<double>"
    )
    sample = sample.toArrow().sort_by("id")
    frequency, n_texts = np.zeros(CLASSES), 0
    found = rows.select("text").mapInArrow(_frequencies, "class long, texts long").groupBy("class").agg(F.sum("texts").alias("texts"))
    for at, texts in found.collect():
        if at < 0:
            n_texts = texts
        else:
            frequency[at] = texts
    lists = lambda name: [np.asarray(v.values) for v in sample[name]]
    texts = [t for t in zip(lists("classes"), lists("shares"), sample["language"].to_pylist(), strict=True) if len(t[0])]
    return fit(texts, frequency, n_texts, how)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", output: str = "language") -> DataFrame:
    """``docs`` with a struct of the ``name`` of each whole text's language and its probability, ``score``.

    NULL texts and those without letters are ``und`` with score 0. An existing
    column named ``output`` is replaced.
    """

    @F.arrow_udf("struct<name:string,score:double>")
    def judge(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for part in blocks(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            found, probability = model.predict(part["text"])
            names += found
            scores.append(probability)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], names=["name", "score"])

    return docs.withColumn(output, judge(F.col(text_column)))
