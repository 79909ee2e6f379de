"""Vectorised word hashing over the UTF-8 buffers of Arrow string columns.

Python strings are never built: words are found and hashed with numpy on the
bytes of a whole batch, so the cost per document stays close to that of reading
it. Work is done in blocks of bounded size, cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the temporary arrays to about 50 times as much.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# One more than the byte so that no byte counts as zero; _LOWER takes A-Z as a-z.
_EXACT = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)

_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers one to one (an xor-shift multiply finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= BLOCK_BYTES:
        if not _tables:
            _tables[0] = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)
        return _tables[0]
    return _powers(_BASE, n), _powers(_INVERSE, n)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a string column and the n + 1 offsets of its rows; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hash_block(data: np.ndarray, begins: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of a block; no word crosses an offset in ``begins``."""
    inside = _IN_WORD[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[begins] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[begins[begins > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after)
    power, inverse = _power_tables(len(data))
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(values[data] * power[: len(data)], out=sums[1:])
    return starts, mix((sums[ends + 1] - sums[starts]) * inverse[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z lower-cased if ``lower``) and the n + 1 offsets of each row's.

    Equal words have equal hashes; different words have different ones but for
    chance collisions of 64-bit hashes.
    """
    hashes, starts = [], []
    at, size = 0, len(data)
    while at < size:
        end = min(size, at + BLOCK_BYTES)
        while end < size:  # cut behind white space or a row
            gaps = np.flatnonzero(~_IN_WORD[data[at:end]])
            row = bounds[np.searchsorted(bounds, end, side="right") - 1]
            cut = max(at + gaps[-1] + 1 if len(gaps) else at, row)
            if cut > at:
                end = cut
                break
            end = min(size, end + 4 * BLOCK_BYTES)
        rows = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)]
        s, h = _hash_block(data[at:end], rows - at, _LOWER if lower else _EXACT)
        starts.append(s + at)
        hashes.append(h)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def blocks(batch: pa.RecordBatch, column: str, most: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes together; a longer text gets a slice of its own."""
    bounds = utf8(batch.column(batch.schema.get_field_index(column)))[1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
