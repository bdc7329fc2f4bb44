"""Rising sequences of whole numbers in little more than two bits each, beyond
their low bytes (Elias-Fano), searched many at a time."""

from __future__ import annotations

import numpy as np


class EliasFano:
    """A strictly rising sequence: low bytes as they are, high parts in unary.

    Number i with high part h sets bit h + i of ``bits``; ``ones`` counts the
    set bits before each 64-bit word. All three arrays may be memory-mapped."""

    def __init__(self, low: np.ndarray, bits: np.ndarray, ones: np.ndarray) -> None:
        self.low, self.bits, self.ones = low, bits, ones
        self.shift = np.uint64(8 * low.dtype.itemsize)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        spread = int(values[-1]) // len(values) if len(values) else 1
        low = values.astype(np.uint8 if spread < 1 << 12 else np.uint16 if spread < 1 << 20 else np.uint32)
        high = (values >> np.uint64(8 * low.dtype.itemsize)).astype(np.int64) + np.arange(len(values))
        flags = np.zeros((int(high[-1]) // 64 + 2) * 64 if len(values) else 64, dtype=bool)
        flags[high] = True
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]])
        return cls(low, bits, ones)

    def __len__(self) -> int:
        return len(self.low)

    def _place(self, k: np.ndarray, zeros: bool) -> np.ndarray:
        """Position of the k-th (from 0) set bit, or clear bit."""
        before = 64 * np.arange(len(self.ones)) - self.ones if zeros else self.ones
        word = np.minimum(np.searchsorted(before, k, side="right") - 1, len(self.bits) - 1)
        content = ~self.bits[word] if zeros else self.bits[word]
        flags = np.unpackbits(content.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        reached = np.cumsum(flags, axis=1, dtype=np.uint8) > (k - before[word])[:, None]
        return 64 * word + reached.argmax(axis=1)

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given indices."""
        high = (self._place(index, zeros=False) - index).astype(np.uint64)
        return ((high << self.shift) | self.low[index].astype(np.uint64)).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1: a search among those with its high part."""
        if not len(self) or not len(values):
            return np.full(len(values), -1)
        high = (values.astype(np.uint64) >> self.shift).astype(np.int64)
        known = high < 64 * len(self.bits) - len(self)  # as many clear bits as there are
        high = np.where(known, high, 0)
        first = np.where(high > 0, self._place(np.maximum(high - 1, 0), zeros=True) - high + 1, 0)
        last = np.minimum(self._place(high, zeros=True) - high, len(self))
        low, end = values.astype(self.low.dtype), last.copy()
        while (open_ := first < last).any():
            middle = (first + last) // 2
            below = open_ & (self.low[np.minimum(middle, len(self) - 1)] < low)
            first, last = np.where(below, middle + 1, first), np.where(open_ & ~below, middle, last)
        hit = known & (first < end) & (self.low[np.minimum(first, len(self) - 1)] == low)
        return np.where(hit, first, -1)
