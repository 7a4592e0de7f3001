"""A block-max inverted index for exact top-k inner product search that skips most rows.

Rows are numbered and split into blocks. The index stores each term's maximum weight per block, which gives
an upper bound on the score of any row in that block (Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes", 2011).
"""

import numpy as np

from faretrail.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

_INITIAL_BLOCKS = 4
# Prevents floating-point rounding from pushing a block's upper bound below the score of one of its rows.
_BOUND_TOLERANCE = 1e-12
_MIN_SCORE = np.finfo(float).tiny


class BlockMaxIndex:
    """Indexes sparse rows with positive weights, given as flat terms and weights with row offsets."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        term_count: int,
        block: int = 64,
    ):
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        rows = offsets_to_row_indices(offsets)[order]
        self._rows = rows.astype(np.int32)
        self._weights = weights[order]
        self._row_count = len(offsets) - 1
        self._block_count = -(-(len(offsets) - 1) // block)
        # A cell holds the postings of one term in one block. Only non-empty cells are stored.
        self._cell_offsets = run_offsets(terms, rows // block).astype(np.int32)
        cell_starts = self._cell_offsets[:-1]
        self._cell_blocks = self._rows[cell_starts] // block
        self._maxima = np.maximum.reduceat(self._weights, cell_starts)
        self._term_cells = np.searchsorted(
            terms[cell_starts], np.arange(term_count + 1)
        ).astype(np.int32)

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows with a positive inner product and their scores, best first, ties by lowest row index."""
        first_cells = self._term_cells[terms]
        cell_counts = self._term_cells[terms + 1] - first_cells
        cells = concat_ranges(first_cells, cell_counts)
        weights = weights.repeat(cell_counts)
        blocks = self._cell_blocks[cells]
        upper_bounds = np.bincount(
            blocks, weights * self._maxima[cells], self._block_count
        )
        is_initial = np.zeros(self._block_count, dtype=bool)
        is_initial[upper_bounds.argsort()[-_INITIAL_BLOCKS:]] = True

        # Score the blocks with the highest upper bounds first to get a threshold, then prune those that cannot reach it.
        scores = self._products(cells, weights, is_initial[blocks])
        is_candidate = ~is_initial & (
            upper_bounds + _BOUND_TOLERANCE >= _top_k_threshold(scores, k)
        )
        scores = scores + self._products(cells, weights, is_candidate[blocks])
        rows = np.flatnonzero(scores >= _top_k_threshold(scores, k))
        top_rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
        return top_rows, scores[top_rows]

    def _products(
        self, cells: np.ndarray, weights: np.ndarray, cell_mask: np.ndarray
    ) -> np.ndarray:
        """Return exact inner products for the rows in the blocks selected by `cell_mask`, and 0 for all other rows."""
        cells = cells[cell_mask]
        starts = self._cell_offsets[cells]
        sizes = self._cell_offsets[cells + 1] - starts
        postings = concat_ranges(starts, sizes)
        products = weights[cell_mask].repeat(sizes) * self._weights[postings]
        return np.bincount(self._rows[postings], products, self._row_count)


def _top_k_threshold(scores: np.ndarray, k: int) -> float:
    """Return the minimum positive score a row needs to rank in the top `k`."""
    return max(np.partition(scores, -k)[-k] if len(scores) >= k else 0, _MIN_SCORE)
