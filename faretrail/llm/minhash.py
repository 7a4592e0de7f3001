"""MinHash signatures, LSH bands and odd sketches for shingle sets.

An odd sketch hashes each MinHash sample to a bit position and flips that bit. Samples shared by two
sets cancel out in the XOR of their sketches, so its popcount depends only on the samples that differ.
This makes the estimate most accurate at high similarities (Mitzenmacher, Pagh and Pham, "Efficient
Estimation for High Similarities using Odd Sketches", 2014).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from faretrail.llm.arrays import (
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    to_binary,
    to_lists,
)
from faretrail.llm.tasks import Columns, map_text_column
from faretrail.llm.text import Words

SIGNATURE_SCHEMA = "fingerprint binary, bands array<long>, sketch binary"


def parity_bitmaps(
    hashes: np.ndarray, offsets: np.ndarray, num_words: int
) -> np.ndarray:
    """Build a bitmap of `num_words` 64-bit words for each row of hashes, flipping one bit per hash."""
    bitmaps = np.zeros((len(offsets) - 1) * num_words, dtype=np.uint64)
    word_indices = offsets_to_row_indices(offsets) * num_words + (
        (hashes >> np.uint64(6)) % np.uint64(num_words)
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (hashes & np.uint64(63)))
    return bitmaps.reshape(-1, num_words)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH parameters for finding sets with a Jaccard similarity of at least `threshold`.

    For a pair exactly at the threshold, `miss_rate` bounds both the probability of sharing no band and
    the probability of being rejected by the sketch filter. Both drop sharply as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 256
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or (1 - self.threshold) ** self.samples > self.miss_rate
        ):
            raise ValueError(
                f"{self.samples} samples cannot find a similarity of {self.threshold} reliably"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def sketch_bits(self) -> int:
        return 64 * math.ceil(self.samples / 32)

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The (band count, samples per band) that meets `miss_rate`, preferring wider and then fewer bands."""
        return next(
            (num_bands, band_width)
            for band_width in range(self.samples, 0, -1)
            for num_bands in range(1, self.samples // band_width + 1)
            if (1 - self.threshold**band_width) ** num_bands <= self.miss_rate
        )

    @cached_property
    def sketch_cutoff(self) -> int:
        """The sketch Hamming distance that a similar pair exceeds with probability at most `miss_rate`.

        Each sample differs with probability 1 - threshold, in which case it flips two random bits of
        the XOR. Applying this once per sample gives the exact distribution of the popcount.
        """
        set_bit_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
                pmf * set_bit_fraction, -1
            )

        pmf = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            pmf = self.threshold * pmf + (1 - self.threshold) * flip_random_bit(
                flip_random_bit(pmf)
            )
        return int(np.flatnonzero(np.cumsum(pmf[::-1])[::-1] > self.miss_rate)[-1])

    def estimate(self, distance: np.ndarray | int) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        bit_correlation = np.maximum(
            1 - 2 * np.asarray(distance) / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(bit_correlation), 0
        )

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of sketches could meet the threshold, allowing for estimation error."""
        return self.estimate(hamming_distance(left, right)) >= self.estimate(
            self.sketch_cutoff
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> Columns:
        """Compute the 128-bit fingerprint, band keys and odd sketch of each set. Sets must be non-empty."""
        starts = offsets[:-1]
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        # Shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        samples = mix64(np.column_stack(min_hashes) + seeds)

        num_bands, band_width = self.banding
        band_keys = (
            samples[:, : num_bands * band_width].reshape(-1, band_width).sum(axis=1)
        )
        hash_sums = [
            np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))
        ]
        sample_offsets = counts_to_offsets(np.full(len(starts), self.samples))
        return {
            "fingerprint": to_binary(np.column_stack(hash_sums)),
            "bands": to_lists(
                band_keys.view(np.int64), np.arange(len(offsets)) * num_bands
            ),
            "sketch": to_binary(
                parity_bitmaps(samples.ravel(), sample_offsets, self.sketch_bits // 64)
            ),
        }

    def shingle_set(self, text: Column) -> Column:
        """Return the 64-bit hashes of each text's distinct shingles.

        A text shorter than `shingle_words` yields one shingle, and a text with no words yields none.
        """

        def hash_shingles(texts: list[bytes]) -> pa.ListArray:
            shingles, offsets = Words.between_spaces(texts).shingle_sets(
                self.shingle_words
            )
            return to_lists(shingles.view(np.int64), offsets)

        return map_text_column(hash_shingles, "array<long>", text)
