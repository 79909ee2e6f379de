"""Numeric features of texts, computed on whole Arrow batches with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricedrift.llm.arrow_text import mix, utf8, word_hashes

FEATURES = (
    "log_words",
    "mean_word_bytes",
    "upper_share",
    "digit_share",
    "symbol_share",
    "stop_share",
    "punctuation_share",
    "distinct_share",
    "stutter_share",
    "top_word_share",
    "line_words",
    "repeated_line_share",
)


def _mask(*codes: int) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(codes)] = True
    return out


_UPPER, _DIGIT, _LINE = _mask(*range(65, 91)), _mask(*range(48, 58)), _mask(10)
_SYMBOL = _mask(*b"#*$%&|<>=~^_\\{}[]@+")
_STOP = _mask(*b".,;:?")
_PUNCTUATION = _mask(*b"!\"'()-/`")
_SPACE = _mask(0x20, *range(0x09, 0x0E))


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds]).astype(float)


def _shares(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the number of different values and how often its most frequent one occurs."""
    keys = np.sort(mix(values ^ mix(owner.astype(np.uint64) + np.uint64(1))) & ~np.uint64(0xFFFFF) | (owner.astype(np.uint64) & np.uint64(0xFFFFF)))
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=int)
    row = (keys[starts] & np.uint64(0xFFFFF)).astype(np.int64)
    top = np.zeros(n)
    np.maximum.at(top, row, np.diff(np.append(starts, len(keys))).astype(float))
    return np.bincount(row, minlength=n).astype(float), top


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; all are 0 for NULL, empty and blank texts.

    Counts and shares of the whole text, so that length alone does not move them:
    only ``log_words`` and, slowly, ``distinct_share`` grow with it.
    """
    data, bounds = utf8(column)
    n = len(bounds) - 1
    hashes, ends = word_hashes(data, bounds)
    words, size = np.diff(ends).astype(float), np.diff(bounds).astype(float)
    owner = np.repeat(np.arange(n), np.diff(ends))
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    distinct, top = _shares(hashes, owner, n)
    # A line counts as repeated if its sum of word hashes has been there before.
    breaks = np.flatnonzero(_LINE[data])
    lines = _per_row(_LINE[data], bounds) + 1
    chars = np.maximum(size - _per_row(_SPACE[data], bounds), 1)
    some = np.maximum(words, 1)
    share = lambda mask: _per_row(mask[data], bounds) / chars
    line_sums = _line_keys(data, bounds, breaks)
    different, _ = _shares(line_sums[0], line_sums[1], n)
    out = np.stack(
        [
            np.log1p(words),
            chars / some,
            share(_UPPER),
            share(_DIGIT),
            share(_SYMBOL),
            share(_STOP),
            share(_PUNCTUATION),
            # Long texts repeat more words: compare with what their length lets expect.
            distinct / some**0.8,
            np.bincount(owner, weights=again, minlength=n) / some,
            top / some,
            np.log1p(words / lines),
            1 - different / lines,
        ],
        axis=1,
    )
    out[words == 0] = 0
    return out


def _line_keys(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key per line, equal for equal lines of a text, and the row of each line."""
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    width = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, width).astype(np.uint64)
    sums = np.add.reduceat(mix((place << np.uint64(8)) + data) * ~_LINE[data], starts)
    return sums, np.searchsorted(bounds, starts, side="right") - 1
