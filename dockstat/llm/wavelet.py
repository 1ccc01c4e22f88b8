"""A wavelet matrix over token ids: one bit-plane per binary digit, with
access, counting and occurrence lookup on the packed planes.

Level by level, from the highest digit down, ids whose digit is 0 move in
front of those whose digit is 1, each group keeping its order.  A position
is followed through the levels by counting the ones before it.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"WMX1"
BLOCK = 64  # bytes of a plane between two stored counts


def build(ids: np.ndarray) -> bytes:
    """Serialize ``ids`` (non-negative integers)."""
    levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    now = ids.astype(np.uint16 if levels <= 16 else np.uint32)
    parts = [MAGIC, struct.pack("<QI", len(ids), levels)]
    for level in reversed(range(levels)):
        ones = (now & now.dtype.type(1 << level)) != 0
        parts.append(np.packbits(ones, bitorder="little").tobytes())
        # "clip" spares numpy a check of places that are always within bounds.
        now = np.concatenate([now.take(np.flatnonzero(kind), mode="clip") for kind in (~ones, ones)])
    return b"".join(parts)


class WaveletMatrix:
    """Reads what :func:`build` wrote."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        self.n, self.levels = struct.unpack_from("<QI", data, 4)
        width = -(-self.n // 8)
        self.planes = [np.frombuffer(data, np.uint8, width, 16 + i * width)
                       for i in range(self.levels)]
        self._counts: list[np.ndarray] | None = None

    def __len__(self) -> int:
        return self.n

    def decode(self) -> np.ndarray:
        """All ids, in order."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        now = np.zeros(self.n, kind)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            before = np.empty(self.n, kind)
            front, back = np.flatnonzero(~ones), np.flatnonzero(ones)
            before[front] = now[:len(front)]
            before[back] = now[len(front):] | kind(1 << level)
            now = before
        return now.astype(np.uint32)

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.n:
            raise IndexError(position)
        value = 0
        for level in range(self.levels):
            bit = int(self.planes[level][position >> 3]) >> (position & 7) & 1
            ones = self._rank(level, position)
            position = self._zeros(level) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (all, if None)."""
        low, high = self._range(token, self.n if end is None else min(end, self.n))
        return high - low

    def locate(self, token: int) -> list[int]:
        """All positions of ``token``, ascending."""
        low, high = self._range(token, self.n)
        return [self._back(token, place) for place in range(low, high)]

    def _range(self, token: int, high: int) -> tuple[int, int]:
        if token < 0 or token >> self.levels:
            return 0, 0
        low = 0
        for level in range(self.levels):
            ones_low, ones_high = self._rank(level, low), self._rank(level, high)
            if token >> (self.levels - 1 - level) & 1:
                low, high = self._zeros(level) + ones_low, self._zeros(level) + ones_high
            else:
                low, high = low - ones_low, high - ones_high
        return low, high

    def _back(self, token: int, place: int) -> int:
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            place = self._select(level, bit, place - bit * self._zeros(level))
        return place

    def _directory(self) -> list[np.ndarray]:
        if self._counts is None:
            starts = np.arange(0, max(1, -(-self.n // 8)), BLOCK)
            self._counts = []
            for plane in self.planes:
                own = (np.add.reduceat(np.bitwise_count(plane).astype(np.int64), starts)
                       if len(plane) else np.zeros(1, np.int64))
                self._counts.append(np.concatenate([[0], np.cumsum(own)]))
        return self._counts

    def _zeros(self, level: int) -> int:
        return self.n - int(self._directory()[level][-1])

    def _rank(self, level: int, position: int) -> int:
        """Ones before ``position`` in a plane."""
        block = (position >> 3) // BLOCK
        start, plane = block * BLOCK, self.planes[level]
        ones = int(self._directory()[level][block])
        ones += int(np.bitwise_count(plane[start:position >> 3]).sum())
        if position & 7:
            ones += (int(plane[position >> 3]) & (1 << (position & 7)) - 1).bit_count()
        return ones

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th (from 0) ``bit`` in a plane."""
        ones = self._directory()[level]
        seen = ones if bit else np.arange(len(ones)) * BLOCK * 8 - ones
        block = int(np.searchsorted(seen, k, side="right")) - 1
        own = np.unpackbits(self.planes[level][block * BLOCK:(block + 1) * BLOCK],
                            bitorder="little")
        return block * BLOCK * 8 + int(np.flatnonzero(own == bit)[k - int(seen[block])])
