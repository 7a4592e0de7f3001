"""Compressed bitmaps for sparse sets over a very large range of positions."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from faretrail.llm.arrays import run_offsets


@dataclass(frozen=True)
class Bitmap:
    """A sparse bitmap, stored as its nonzero bytes (`octets`) and their sorted byte indices (`places`)."""

    places: np.ndarray
    octets: np.ndarray

    @classmethod
    def of(cls, positions: np.ndarray) -> "Bitmap":
        """Build a bitmap from the sorted positions of its set bits."""
        return cls._merged(
            positions >> 3, np.uint8(1) << (positions.astype(np.uint8) & 7)
        )

    @classmethod
    def union(cls, bitmaps: Iterable["Bitmap"]) -> "Bitmap":
        """Return the bitwise OR of the bitmaps without decompressing them."""
        bitmaps = [EMPTY_BITMAP, *bitmaps]
        byte_indices = np.concatenate([bitmap.places for bitmap in bitmaps])
        order = np.argsort(byte_indices, kind="stable")
        return cls._merged(
            byte_indices[order],
            np.concatenate([bitmap.octets for bitmap in bitmaps])[order],
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Bitmap":
        if not data:
            return EMPTY_BITMAP
        octets = np.frombuffer(data, np.uint8)
        level = cls(np.zeros(1, np.int64), octets[1:2])
        remaining = octets[2:]
        for _ in range(data[0] - 1):
            byte_indices = level.positions()
            level = cls(byte_indices, remaining[: len(byte_indices)])
            remaining = remaining[len(byte_indices) :]
        return level

    def to_bytes(self) -> bytes:
        """Serialize as a hierarchical bitmap, prefixed with the number of levels.

        Each level's byte indices are stored as another bitmap, recursively, up to a single root byte.
        """
        if not len(self.places):
            return b""
        levels = [self]
        while levels[-1].places[-1] > 0:
            levels.append(Bitmap.of(levels[-1].places))
        return b"".join(
            [
                bytes([len(levels)]),
                *(level.octets.tobytes() for level in reversed(levels)),
            ]
        )

    def positions(self) -> np.ndarray:
        bits = np.flatnonzero(np.unpackbits(self.octets, bitorder="little").view(bool))
        return (self.places << 3)[bits >> 3] | bits & 7

    def popcounts(self, row_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Treat the bitmap as rows of `2 ** row_bits` bits and return each non-empty row's index and popcount."""
        rows = self.places >> row_bits - 3
        starts = run_offsets(rows)[:-1]
        return rows[starts], np.add.reduceat(
            np.bitwise_count(self.octets), starts, dtype=np.int64
        )

    @classmethod
    def _merged(cls, byte_indices: np.ndarray, octets: np.ndarray) -> "Bitmap":
        starts = run_offsets(byte_indices)[:-1]
        return cls(byte_indices[starts], np.bitwise_or.reduceat(octets, starts))


EMPTY_BITMAP = Bitmap(np.empty(0, np.int64), np.empty(0, np.uint8))


def to_bit_planes(positions: np.ndarray, counts: np.ndarray) -> list[Bitmap]:
    """Encode positive counts at sorted positions as bit planes, where plane k holds bit k of each count."""
    planes = []
    while len(counts):
        planes.append(Bitmap.of(positions[np.flatnonzero(counts & 1 == 1)]))
        remaining = np.flatnonzero(counts > 1)
        positions = positions[remaining]
        counts = counts[remaining] >> 1
    return planes
