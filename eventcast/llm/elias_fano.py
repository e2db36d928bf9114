"""Ascending numbers in little more space than information theory asks for, with random access.

The low bits of each number are stored as they are. The high bits are stored in unary: number
``i`` with high part ``h`` sets bit ``h + i``. Finding the ``i``-th set bit (a *select*) therefore
gives the high part back; the place of every 256th set bit is kept, so a select reads only a few
bytes. ``n`` numbers up to ``u`` take about ``2 + log2(u / n)`` bits each instead of 64.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

EVERY = 256
HEADER = struct.Struct("<QQQQ")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: np.ndarray      # packed low bits
    high: np.ndarray     # packed unary high bits
    samples: np.ndarray  # where every 256th set bit of ``high`` stands

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        """Store ``values``, unsigned and ascending; they may repeat."""
        values, n = values.astype(np.uint64), len(values)
        share = int(values[-1]) // n if n else 0
        bits = max(0, share.bit_length() - 1)
        low = values[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, bool)
        high[ones] = True
        return cls(n, bits, np.packbits(low.astype(bool).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::EVERY].astype("<u4" if n < 1 << 30 else "<u8"))

    def select(self, i: int) -> int:
        """The ``i``-th number, from 0."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.samples[i // EVERY]), i % EVERY
        byte, width = at // 8, 64
        part = self.high[byte:byte + width].copy()
        part[0] &= 0xFF << at % 8 & 0xFF
        while (ones := np.cumsum(np.bitwise_count(part), dtype=np.int64))[-1] <= left:
            byte, left, width = byte + len(part), left - int(ones[-1]), width * 2
            part = self.high[byte:byte + width]
        inside = int(np.searchsorted(ones, left, side="right"))
        left -= int(ones[inside - 1]) if inside else 0
        bit = np.flatnonzero(np.unpackbits(part[inside:inside + 1], bitorder="little"))[left]
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8:first // 8 + 9].tobytes(), "little")
        low = window >> first % 8 & (1 << self.low_bits) - 1
        return (8 * (byte + inside) + int(bit) - i << self.low_bits) | low

    def values(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        low = bits.reshape(self.count, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)
        return high.astype(np.uint64) << np.uint64(self.low_bits) | low.sum(1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        return b"".join([HEADER.pack(self.count, self.low_bits, len(self.high), self.samples.itemsize),
                         self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()])

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """Read what :meth:`to_bytes` wrote at the start of ``data``; also returns its size."""
        count, bits, high, item = HEADER.unpack_from(data)
        sizes = np.cumsum([HEADER.size, -(-count * bits // 8), high, -(-count // EVERY) * item])
        low, high, samples = (np.frombuffer(data[a:b], kind) for a, b, kind
                              in zip(sizes, sizes[1:], (np.uint8, np.uint8, f"<u{item}")))
        return cls(count, bits, low, high, samples), int(sizes[-1])
