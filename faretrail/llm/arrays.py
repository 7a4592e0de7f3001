"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
# Polynomial hashes modulo 2^64 collide on some long, regular sequences, so longer spans use xxHash instead.
_MAX_POLYNOMIAL_LENGTH = 256
_HASH_WINDOW = 1 << 20
_PREFILTER_MASK = np.uint64((1 << 18) - 1)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def value_counts_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their row offsets, and their counts within the row."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    runs = run_offsets(values, offsets_to_row_indices(offsets))
    return values[runs[:-1]], np.searchsorted(runs[:-1], offsets), np.diff(runs)


def merge_value_counts(
    value_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more (sorted keys, counts) pairs, summing the counts per key."""

    def merge(
        left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        keys, counts = map(np.concatenate, zip(left, right, strict=True))
        order = np.argsort(keys, kind="stable")
        run_starts = run_offsets(keys[order])[:-1]
        return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)

    return reduce(merge, value_counts)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and their row offsets."""
    return value_counts_per_row(values, offsets)[:2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    return np.cumprod(
        np.full(_HASH_WINDOW + _MAX_POLYNOMIAL_LENGTH, base, dtype=np.uint64)
    )


class SpanHasher:
    """Computes 64-bit hashes of spans of an unsigned integer sequence, using prefix sums over one window at a time."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        self._window_start, self._sums = None, None

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each span. Spans must be sorted by start offset."""
        hashes = np.empty(len(starts), dtype=np.uint64)
        for window_start in range(0, len(self._symbols) + 1, _HASH_WINDOW):
            window_spans = slice(
                *np.searchsorted(starts, [window_start, window_start + _HASH_WINDOW])
            )
            hashes[window_spans] = self._in_window(
                window_start, starts[window_spans], ends[window_spans]
            )
        return hashes

    def _in_window(
        self, window_start: int, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if window_start != self._window_start:
            symbols = self._symbols[
                window_start : window_start + _HASH_WINDOW + _MAX_POLYNOMIAL_LENGTH
            ]
            self._window_start, self._sums = window_start, np.zeros(
                len(symbols) + 1, dtype=np.uint64
            )
            np.multiply(
                symbols, _powers(_HASH_BASE)[: len(symbols)], out=self._sums[1:]
            )
            np.cumsum(self._sums, out=self._sums)
        local_starts = starts - window_start
        lengths = ends - starts
        sums = (
            self._sums.take(local_starts + lengths, mode="clip")
            - self._sums[local_starts]
        )
        hashes = mix64(sums * _powers(_INVERSE_HASH_BASE)[local_starts])
        hashes += lengths.astype(np.uint64)
        for span in np.flatnonzero(lengths > _MAX_POLYNOMIAL_LENGTH):
            hashes[span] = xxhash.xxh3_64_intdigest(
                self._symbols[starts[span] : ends[span]].tobytes()
            )
        return hashes


class Vocabulary:
    """A fixed set of 64-bit keys, each assigned an id in ascending key order."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `keys` that are in the vocabulary, and their vocabulary ids."""
        prefilter = np.zeros(int(_PREFILTER_MASK) + 1, dtype=bool)
        prefilter[self.keys & _PREFILTER_MASK] = True
        indices = np.flatnonzero(prefilter[(keys & _PREFILTER_MASK).view(np.int64)])
        vocab_ids = np.minimum(np.searchsorted(self.keys, keys[indices]), len(self) - 1)
        is_match = self.keys[vocab_ids] == keys[indices]
        return indices[is_match], vocab_ids[is_match]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, which must not contain nulls."""
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row of a matrix to a binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def from_binary(rows: pa.BinaryArray, dtype: type) -> np.ndarray:
    """Deserialize binary rows into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        len(rows), -1
    )


def to_structs(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
