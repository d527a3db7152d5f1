"""Words and word shingles of many texts at once, as 64-bit fingerprints.

A word is a run of bytes outside ``\\x20`` and ``\\x09-\\x0D``; A-Z count as
a-z. The functions work on the buffers of an Arrow string column, so the cost
for each byte is a few vector operations and memory is bounded by the slice
size (or the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once.
SLICE_BYTES = 1 << 20

LOWER = bytes(range(256)).lower()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(20_260_504)
#: A random odd value for each byte; then with A-Z equal to a-z.
EXACT = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = EXACT[np.frombuffer(LOWER, np.uint8)]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``limit`` bytes.

    Yields (first row, row after the last, bytes, offsets); null is empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1 + column.offset)[column.offset :]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each text has."""
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    solid = ~_SPACE[data]
    before = np.empty(len(data), dtype=bool)
    before[:1], before[1:] = False, solid[:-1]
    after = np.empty(len(data), dtype=bool)
    after[-1:], after[:-1] = False, solid[1:]
    starts = np.flatnonzero(solid & (~before | edges[:-1]))
    ends = np.flatnonzero(solid & (~after | edges[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def range_hashes(data: np.ndarray, table: np.ndarray):
    """A function that gives 64-bit fingerprints of byte ranges, the same
    wherever equal ranges stand. ``table`` has an odd value for each byte."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(table[data] * _powers_of(_BASE, len(data)), out=total[1:])
    back = _powers_of(_INVERSE, len(data) + 1)

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    return hashes


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each word, upper and lower case alike."""
    return range_hashes(data, _BYTE)(starts, ends)


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``width`` words, and how many each text has.

    A text with fewer words, but at least one, has its whole sequence as one.
    """
    first = np.concatenate(([0], np.cumsum(counts)))
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
    last = first[text + 1]
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    for k in range(width):
        word = padded[at + k]
        if (counts < width).any():
            word = np.where(at + k < last, word, np.uint64(0))
        out = mix(out + word + np.uint64(k + 1))
    return out, runs
