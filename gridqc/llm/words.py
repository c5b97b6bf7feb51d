"""Words of whole texts as 64-bit hashes, computed on the bytes of Arrow batches with NumPy.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span, from differences of one running polynomial sum."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _powers_of(_BASE, len(data)), out=sums[1:], dtype=np.uint64)
    spans = (sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; NULL is empty."""
    wide = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def row_chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes; a longer row is a range of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


def words_by_row(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, word hashes, start bytes, end bytes) of every row, in order."""
    data, bounds = text_bytes(texts)
    for first, last in row_chunks(bounds):
        origin = bounds[first]
        part = _LOWER[data[origin:bounds[last]]]
        edges = bounds[first:last + 1] - origin
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = _IS_WORD[part]
        cut = np.zeros(len(part) + 1, bool)
        cut[edges] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
        hashes = _hash_spans(part, starts, ends)
        split = np.searchsorted(starts, edges)
        for i in range(last - first):
            a, b = split[i], split[i + 1]
            yield first + i, hashes[a:b], starts[a:b] - edges[i], ends[a:b] - edges[i]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:len(words) - size + 1 + i]
    return mix(total + np.uint64(size))
