"""Texts as numpy arrays: blocks of rows, code points, and hashes of words and shingles.

Hashes are 64-bit. A word's hash is a polynomial over random byte values, taken
from running sums, so a block of texts is hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters or bytes of text worked on at once; one longer text makes a block of its own.
BLOCK_SIZE = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, size: int) -> np.ndarray:
    """base**0 ... base**(size-1) modulo 2**64, kept for the next block."""
    have = _powers.get(int(base))
    if have is None or len(have) < size:
        steps = np.full(max(size, BLOCK_SIZE + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 8 * BLOCK_SIZE:
            _powers[int(base)] = have
    return have[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def blocks(sizes: np.ndarray, limit: int = BLOCK_SIZE) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes total at most ``limit``, or one row."""
    first, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if i > first and total + n > limit:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(sizes):
        yield first, len(sizes)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run values[start:end] of 64-bit integers."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(_BASE, n), out=sums[1:])
    h = (sums[ends] - sums[starts]) * powers(_INVERSE, n + 1)[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words before each text).

    ``bounds`` are the texts' byte offsets into ``data``. ``fold`` maps each byte
    to the byte it counts as, or to -1 where it separates words.
    """
    folded = fold[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded >= 0
    change = inside[1:] != inside[:-1]
    begins, ends = change & inside[1:], change & inside[:-1]
    cut = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]  # a word of one text touches a word of the next
    begins[cut] = ends[cut] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    return (run_hashes(_BYTE_VALUES[folded], starts, stops),
            np.searchsorted(starts, bounds, side="left"))


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``width`` words, number of shingles before each text).

    ``first`` is the number of words before each text. A text of fewer words has
    one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(first)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(shingles)])
    starts = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], shingles)
    ends = np.minimum(starts + width, np.repeat(first[1:], shingles))
    return run_hashes(words, starts, ends), before


def _folding(separators: bytes | None) -> np.ndarray:
    fold = np.arange(256, dtype=np.int16)
    fold[65:91] += 32  # A-Z
    if separators is None:  # every ASCII character but letters and digits
        fold[[b for b in range(128) if not chr(b).isalnum()]] = -1
    else:
        fold[list(separators)] = -1
    return fold


# A-Z lower-cased; words are separated by white space, or by anything but letters and digits.
SPACED_WORDS = _folding(b" \t\n\x0b\x0c\r")
PLAIN_WORDS = _folding(None)
