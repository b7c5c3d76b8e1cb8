"""Elias-Fano coding of a non-decreasing sequence of integers, with select.

n values up to u take about n * (2 + log2(u / n)) bits. The low bits of all values are packed; the high
bits are a bit vector in which the i-th set bit stands at ``high + i``. Every 256th of those positions is
kept, so that ``select`` looks at a short stretch of the vector only.
"""

from __future__ import annotations

import struct

import numpy as np

_STRIDE = 256
_HEAD = struct.Struct("<qqqq")


def _pack(values: np.ndarray, width: int) -> bytes:
    bits = (values[:, None] >> np.arange(width, dtype=np.int64)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def _unpack(data: np.ndarray, first: int, count: int, width: int) -> np.ndarray:
    if not width:
        return np.zeros(count, dtype=np.int64)
    begin, end = first * width, (first + count) * width
    bits = np.unpackbits(data[begin // 8:(end + 7) // 8], bitorder="little")[begin % 8:begin % 8 + count * width]
    return bits.reshape(count, width).astype(np.int64) @ (np.int64(1) << np.arange(width, dtype=np.int64))


def encode(values: np.ndarray) -> bytes:
    """The coded sequence; ``values`` must be sorted."""
    values = np.asarray(values, dtype=np.int64)
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0, 0)
    base = int(values[0])
    values = values - base
    width = max(0, (int(values[-1]) // n).bit_length() - 1)
    places = (values >> width) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1, dtype=np.uint8)
    high[places] = 1
    low = b"".join(_pack(values[at:at + 65536], width) for at in range(0, n, 65536)) if width else b""
    return _HEAD.pack(n, base, width, len(high)) + places[::_STRIDE].astype("<i8").tobytes() + np.packbits(high, bitorder="little").tobytes() + low


class Sequence:
    """Reads single values or ranges of a coded sequence without decoding the rest."""

    def __init__(self, data: bytes):
        self.n, self.base, self.width, self.high_bits = _HEAD.unpack_from(data)
        samples = -(-self.n // _STRIDE)
        self._samples = np.frombuffer(data, dtype="<i8", count=samples, offset=_HEAD.size)
        rest = np.frombuffer(data, dtype=np.uint8, offset=_HEAD.size + 8 * samples)
        self._high, self._low = rest[:-(-self.high_bits // 8)], rest[-(-self.high_bits // 8):]

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The i-th value."""
        return int(self.range(i, i + 1)[0])

    def range(self, begin: int, end: int) -> np.ndarray:
        """Values ``begin`` to ``end - 1``."""
        if begin >= end:
            return np.zeros(0, dtype=np.int64)
        block, last = begin // _STRIDE, (end - 1) // _STRIDE + 1
        start = int(self._samples[block])
        stop = int(self._samples[last]) if last < len(self._samples) else self.high_bits
        bits = np.unpackbits(self._high[start // 8:(stop + 7) // 8], bitorder="little")
        places = np.flatnonzero(bits[start % 8:]) + start
        places = places[begin - block * _STRIDE:end - block * _STRIDE]
        high = places - np.arange(begin, end)
        return (high << self.width) + _unpack(self._low, begin, end - begin, self.width) + self.base
