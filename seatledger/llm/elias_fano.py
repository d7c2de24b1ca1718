"""Ascending integers in near-minimal space (Elias-Fano), with a select structure.

Each value's low bits are stored as they are, its high part in unary: value i
sets bit ``high + i``. Selecting the i-th set bit gives the value back. The
position of every 512th set bit is kept as a 32-bit number, so a select reads
only a short run of bits.
"""

from __future__ import annotations

import struct

import numpy as np

_EVERY = 512
_HEAD = struct.Struct("<qqBqq")


def encode(values: np.ndarray) -> bytes:
    """Encode ascending (not strictly) 64-bit integers."""
    n = len(values)
    least = int(values[0]) if n else 0
    offsets = values.astype(np.uint64) - np.uint64(least & ((1 << 64) - 1))
    span = int(offsets[-1]) if n else 0
    low = max(0, (span // n).bit_length() - 1) if n else 0
    ones = (offsets >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    bits = ((offsets[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    lows, highs = np.packbits(bits, bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()
    return _HEAD.pack(n, least, low, len(lows), len(highs)) + lows + highs + ones[::_EVERY].astype("<u4").tobytes()


class Reader:
    """Reads single values, or all, from the encoded bytes."""

    def __init__(self, data: bytes):
        self.n, self.least, self.low, lows, highs = _HEAD.unpack_from(data)
        at = _HEAD.size
        self._lows = np.frombuffer(data, np.uint8, lows, at)
        self._highs = np.frombuffer(data, np.uint8, highs, at + lows)
        self._marks = np.frombuffer(data, "<u4", -(-self.n // _EVERY), at + lows + highs)

    def _value(self, i: np.ndarray, ones: np.ndarray) -> np.ndarray:
        value = (ones - i).astype(np.uint64) << np.uint64(self.low)
        for bit in range(self.low):
            at = i * self.low + bit
            value |= ((self._lows[at >> 3] >> (at & 7)) & 1).astype(np.uint64) << np.uint64(bit)
        return (value + np.uint64(self.least & ((1 << 64) - 1))).astype(np.int64)

    def select(self, i: int) -> int:
        """The i-th value."""
        mark = int(self._marks[i // _EVERY])
        left, at = i % _EVERY, mark >> 3
        skip = mark & 7
        while True:
            bits = np.flatnonzero(np.unpackbits(self._highs[at : at + 256], bitorder="little")[skip:])
            if left < len(bits):
                ones = at * 8 + skip + int(bits[left])
                return int(self._value(np.array([i]), np.array([ones]))[0])
            left, at, skip = left - len(bits), at + 256, 0

    def values(self) -> np.ndarray:
        """All values, in order."""
        ones = np.flatnonzero(np.unpackbits(self._highs, bitorder="little"))
        return self._value(np.arange(self.n), ones)
