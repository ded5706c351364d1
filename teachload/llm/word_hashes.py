"""Vectorised hashing of words and stretches of text, over Arrow's own buffers.

A hash of bytes i to j is a polynomial in an odd base modulo 2^64, taken from running sums, so any
stretch costs the same. Every byte value enters with its own random number.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = BYTE.copy()
LOWER[65:91] = LOWER[97:123]  # A to Z as a to z
MARKS = np.isin(np.arange(256), list(b"!\"'()*,.:;?[]_`{}"))
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
BLOCK = 1 << 21
LONG_WORD = 128


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (one more for the end).

    Nulls take no bytes.
    """
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK + 4096)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers[0], _powers[1]


class Hasher:
    """Hashes of stretches of one byte array."""

    def __init__(self, data: np.ndarray, table: np.ndarray = BYTE):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end: stretches without the space or the control characters 9 to 13."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(word[1:] != word[:-1])
    return edges[::2], edges[1::2]


def punctuation(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to quote marks, brackets, dashes or marks that end or part sentences."""
    marks = MARKS[data]
    two = np.flatnonzero((data[:-1] == 0xC2) & np.isin(data[1:], [0xA1, 0xAB, 0xBB, 0xBF]))  # ¡ « » ¿
    three = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80) & (data[2:] >= 0x90) & (data[2:] <= 0xA7))  # U+2010 to U+2027
    for at, size in ((two, 2), (three, 3)):
        for k in range(size):
            marks[at + k] = True
    return marks


def bare_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds without the punctuation at both ends; words of punctuation alone stay whole."""
    start, end = word_bounds(data)
    plain = np.concatenate([[0], np.cumsum(~punctuation(data))])  # other bytes before each place
    at = np.flatnonzero(np.diff(plain))
    some = plain[end] > plain[start]
    start[some], end[some] = at[plain[start[some]]], at[plain[end[some]] - 1] + 1
    return start, end


def words_hashed(data: np.ndarray, table: np.ndarray = LOWER, bounds=word_bounds) -> np.ndarray:
    """A hash for each word of one text, in order. Very long texts are handled in blocks.

    Words of 128 bytes and more get a standard digest, since sums modulo 2^64 can be equal for
    different long words of regular patterns.
    """
    start, end = bounds(data)
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = len(start) if len(data) <= BLOCK else max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        a = start[i]
        out[i:j] = Hasher(data[a : end[j - 1]], table)(start[i:j] - a, end[i:j] - a)
        i = j
    for i in np.flatnonzero(end - start >= LONG_WORD):
        word = data[start[i] : end[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word.lower() if table is LOWER else word, digest_size=8).digest(), "little")
    return out


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted hashes; fewer words make one run of them all."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    h = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        h = mix(h + words[k : n - width + 1 + k])
    return np.unique(h)
