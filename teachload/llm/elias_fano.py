"""Elias-Fano coding of sorted numbers: about 2 + log2(largest / count) bits each, with selection.

Each number is cut into low bits, stored side by side, and a high part, stored as a set bit at
position ``high + index``. The i-th number is found from the place of the i-th set bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 64  # bytes of high bits between two stored counts


@dataclass
class EliasFano:
    n: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` are non-negative and never decrease."""
        v = np.asarray(values, np.uint64)
        n = len(v)
        if n == 0:
            return cls(0, 0, b"", b"")
        low_bits = max(0, int(v[-1]).bit_length() - n.bit_length())
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((v[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        places = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(n, low_bits, pack(low.ravel()), pack(high))

    def _joined(self, places: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Numbers from the places of their set bits."""
        out = (places - index).astype(np.uint64) << np.uint64(self.low_bits)
        low = np.frombuffer(self.low, np.uint8)
        for k in range(self.low_bits):
            bit = index * self.low_bits + k
            out |= ((low[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(np.uint64) << np.uint64(k)
        return out.astype(np.int64)

    def decode(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return self._joined(places, np.arange(self.n))

    def selector(self):
        """A function from i to the i-th number, after one pass that counts bits by block."""
        high = np.frombuffer(self.high, np.uint8)
        blocks = np.add.reduceat(np.bitwise_count(high).astype(np.int64), np.arange(0, max(len(high), 1), SAMPLE)) if self.n else np.zeros(0, np.int64)
        before = np.concatenate([[0], np.cumsum(blocks)])

        def select(i: int) -> int:
            if not 0 <= i < self.n:
                raise IndexError(i)
            b = int(np.searchsorted(before, i, "right")) - 1
            bits = np.unpackbits(high[b * SAMPLE : (b + 1) * SAMPLE], bitorder="little")
            place = b * SAMPLE * 8 + int(np.flatnonzero(bits)[i - before[b]])
            return int(self._joined(np.array([place]), np.array([i]))[0])

        return select
