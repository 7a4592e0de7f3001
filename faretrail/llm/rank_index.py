"""A learned index over ascending offsets, using a piecewise linear model and a one-byte residual per offset."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from faretrail.llm.arrays import counts_to_offsets

_SLOPE_BITS = 16
_MAX_SEGMENT_LENGTH = 2048
_RESIDUAL_DTYPE = np.int8


@dataclass(frozen=True)
class RankIndex:
    """Exact two-way mapping between ranks and offsets that uses just over one byte per offset.

    Each linear segment has a starting rank (`first_ranks`), a starting offset (`bases`) and a fixed-point slope.
    """

    first_ranks: np.ndarray
    bases: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, chunks: Iterable[np.ndarray], max_error: int) -> "RankIndex":
        """Fit an index to strictly ascending offsets, streamed in chunks to avoid loading them all into memory."""
        if not 0 <= max_error <= np.iinfo(_RESIDUAL_DTYPE).max:
            raise ValueError(f"An error of {max_error} does not fit into a residual")
        fitted_chunks = [(*[np.empty(0, np.int64)] * 3, np.empty(0, _RESIDUAL_DTYPE))]
        num_offsets = 0
        for offsets in filter(len, chunks):
            first_ranks, slopes, residuals = _fit_segments(offsets, max_error)
            fitted_chunks.append(
                (first_ranks + num_offsets, offsets[first_ranks], slopes, residuals)
            )
            num_offsets += len(offsets)
        return cls(*map(np.concatenate, zip(*fitted_chunks, strict=True)))

    def __len__(self) -> int:
        return len(self.residuals)

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Estimate the offset of each rank to within the `max_error` passed to `fit`."""
        segments = np.searchsorted(self.first_ranks, ranks, side="right") - 1
        return self.bases[segments] + (
            (ranks - self.first_ranks[segments]) * self.slopes[segments] >> _SLOPE_BITS
        )

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self.predict(ranks) + self.residuals[ranks]

    def ranks(self, offsets: np.ndarray) -> np.ndarray:
        """Count the indexed offsets below each given offset, using binary search within a single segment."""
        boundaries = np.concatenate([[0], self.first_ranks, [len(self)]])
        segments_below = np.searchsorted(self.bases, offsets)
        low = boundaries[segments_below]
        high = boundaries[segments_below + 1]
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            is_below = self.offsets(middle) < offsets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _fit_segments(
    offsets: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit linear segments to the offsets and return their first ranks, slopes and residuals.

    Segments whose error exceeds `max_error` are split in half. This terminates because two points always fit exactly.
    """
    first_ranks = np.arange(0, len(offsets), _MAX_SEGMENT_LENGTH)
    sizes = np.diff(first_ranks, append=len(offsets))
    residuals = np.empty(len(offsets), _RESIDUAL_DTYPE)
    accepted = []
    while len(first_ranks):
        slopes = (
            offsets[first_ranks + sizes - 1] - offsets[first_ranks] << _SLOPE_BITS
        ) // np.maximum(sizes - 1, 1)
        starts = counts_to_offsets(sizes)
        steps = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
        ranks = steps + np.repeat(first_ranks, sizes)
        errors = (
            offsets[ranks]
            - np.repeat(offsets[first_ranks], sizes)
            - (steps * np.repeat(slopes, sizes) >> _SLOPE_BITS)
        )
        residuals[ranks] = errors

        fits = np.maximum.reduceat(np.abs(errors), starts[:-1]) <= max_error
        accepted.append((first_ranks[fits], slopes[fits]))
        first_ranks, sizes, half_sizes = (
            first_ranks[~fits],
            sizes[~fits],
            sizes[~fits] // 2,
        )
        first_ranks = np.concatenate([first_ranks, first_ranks + half_sizes])
        sizes = np.concatenate([half_sizes, sizes - half_sizes])
    first_ranks, slopes = map(np.concatenate, zip(*accepted, strict=True))
    order = np.argsort(first_ranks)
    return first_ranks[order], slopes[order], residuals
