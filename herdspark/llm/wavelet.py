"""Wavelet matrix: a sequence of integers as bit-planes that answer questions without being unpacked.

The plane of the highest bit comes first. After each plane the numbers whose bit is 0 are moved before
those whose bit is 1, both in their old order; the next plane is written in that new order. With counts
of the ones before each 512th bit, reading one place, counting a value before a place and finding its
k-th occurrence each take one step for each plane.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

RANK_BYTES = 64
MAGIC = b"WVM1"
HEADER = struct.Struct("<4sBQ")


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], zeros: list[int], size: int):
        self.planes, self.zeros, self.size = planes, zeros, size
        self._ones: list[np.ndarray | None] = [None] * len(planes)

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        """``values`` are unsigned integers below 2^bits."""
        planes, zeros = [], []
        for bit in reversed(range(bits)):
            one = (values & values.dtype.type(1 << bit)).astype(bool)
            low = values[~one]
            planes.append(np.packbits(one))
            zeros.append(len(low))
            values = np.concatenate((low, values[one]))
        return cls(planes, zeros, len(values))

    def to_bytes(self) -> bytes:
        """The content of one compressed file."""
        body = b"".join([np.array(self.zeros, "<u8").tobytes(), *(p.tobytes() for p in self.planes)])
        return HEADER.pack(MAGIC, len(self.planes), self.size) + zstandard.ZstdCompressor(level=1).compress(body)

    @classmethod
    def from_bytes(cls, content: bytes) -> WaveletMatrix:
        magic, bits, size = HEADER.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix file")
        body = np.frombuffer(zstandard.ZstdDecompressor().decompress(memoryview(content)[HEADER.size :]), np.uint8)
        width = -(-size // 8)
        planes = [body[8 * bits + i * width : 8 * bits + (i + 1) * width] for i in range(bits)]
        return cls(planes, body[: 8 * bits].view("<u8").tolist(), size)

    def to_array(self) -> np.ndarray:
        """The whole sequence again."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = np.unpackbits(plane, count=self.size).view(bool)
            earlier = np.empty_like(values)
            earlier[~one] = values[:zeros]
            earlier[one] = values[zeros:] | values.dtype.type(1 << bit)
            values = earlier
        return values

    def _rank(self, level: int, place: int) -> int:
        """Ones in the plane before ``place``."""
        if self._ones[level] is None:
            counts = np.bitwise_count(self.planes[level]).astype(np.int64)
            self._ones[level] = np.concatenate(([0], np.cumsum(np.add.reduceat(counts, np.arange(0, len(counts), RANK_BYTES))))) if len(counts) else np.zeros(1, np.int64)
        whole, rest = divmod(place, 8)
        block = whole // RANK_BYTES
        ones = int(self._ones[level][block]) + int(np.bitwise_count(self.planes[level][block * RANK_BYTES : whole]).sum())
        return ones + (int(self.planes[level][whole]) >> (8 - rest)).bit_count() if rest else ones

    def _select(self, level: int, bit: int, k: int) -> int:
        """The place of the k-th (from 0) such bit in the plane, by bisection over ranks."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, place: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, place)
            bit = self._rank(level, place + 1) - ones
            value = value * 2 + bit
            place = zeros + ones if bit else place - ones
        return value

    def _range(self, value: int, place: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``place`` stand behind the last plane."""
        low, high = 0, place
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, low), self._rank(level, high)
            low, high = (zeros + a, zeros + b) if value >> (len(self.zeros) - 1 - level) & 1 else (low - a, high - b)
        return low, high

    def count(self, value: int, place: int | None = None) -> int:
        """Occurrences of ``value`` before ``place``, or in all."""
        low, high = self._range(value, self.size if place is None else place)
        return high - low

    def find(self, value: int, k: int = 0) -> int | None:
        """The place of the k-th (from 0) occurrence of ``value``; None where there are fewer."""
        low, high = self._range(value, self.size)
        if not 0 <= k < high - low:
            return None
        place = low + k
        for level in reversed(range(len(self.zeros))):
            bit = value >> (len(self.zeros) - 1 - level) & 1
            place = self._select(level, bit, place - self.zeros[level] if bit else place)
        return place
