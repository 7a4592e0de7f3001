"""Vectorized representations of text blocks as arrays of characters and word hashes."""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import regex

from faretrail.llm.arrays import (
    SpanHasher,
    distinct_per_row,
    counts_to_offsets,
    concat_ranges,
)

NEWLINE = ord("\n")
WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"

_SLICE_BYTES = 1 << 19
_WHITE_SPACE = re.compile(rb"\s")


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table marking the code points that match a single-character pattern."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    matches = np.zeros(len(all_chars), dtype=bool)
    for run in regex.finditer(f"{pattern}+", all_chars):
        matches[run.start() : run.end()] = True
    return matches


@cache
def folding(pattern: str) -> np.ndarray:
    """Return a lookup table that maps code points matching the pattern to lowercase and all others to 0."""
    folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for codepoint in np.flatnonzero(character_class(r"[\p{Lu}\p{Lt}]")):
        folded[codepoint] = ord(chr(codepoint).lower()[0])
    return folded * character_class(pattern)


def iter_slices(
    texts: list[bytes], delimiter: re.Pattern = _WHITE_SPACE
) -> Iterator[list[bytes]]:
    """Yield the block unchanged or, if it is a single long text, yield each slice of it as its own block.

    Per-character arrays are many times larger than the text. Processing slices and merging the results
    bounds memory usage, unless the text has no delimiter to split after.
    """
    start = 0
    while len(texts) == 1 and (
        boundary := delimiter.search(texts[0], start + _SLICE_BYTES)
    ):
        yield [texts[0][start : boundary.end()]]
        start = boundary.end()
    yield [texts[0][start:]] if start else texts


def code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, with a newline after each text, and the text offsets."""
    decoded = [text.decode(errors="replace") for text in texts]
    codepoints = np.frombuffer(
        "\n".join([*decoded, ""]).encode("utf-32-le"), dtype="<u4"
    )
    return codepoints, counts_to_offsets([len(text) + 1 for text in decoded])


def phrases(
    hasher: SpanHasher, span_starts: np.ndarray, span_ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and per-span offsets of the `size`-word n-grams. A shorter, non-empty span is one n-gram."""
    counts = np.maximum(span_ends - span_starts - size + 1, span_ends > span_starts)
    starts = concat_ranges(span_starts, counts)
    return hasher(
        starts, np.minimum(starts + size, np.repeat(span_ends, counts))
    ), counts_to_offsets(counts)


@dataclass
class Words:
    """The words in a block of texts, stored as spans over the block's `symbols` array."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(
        cls, word_mask: np.ndarray, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Build words from runs of True in `word_mask`, which must be False at the last symbol of each text."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(symbols, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def between_spaces(cls, texts: list[bytes]) -> "Words":
        """Split the texts on ASCII whitespace and lowercase A-Z. The symbols are bytes."""
        data = np.frombuffer(b"\n".join([*texts, b""]).lower(), dtype=np.uint8)
        word_mask = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        return cls.where(
            word_mask, data, counts_to_offsets([len(text) + 1 for text in texts])
        )

    @classmethod
    def alphanumeric(cls, codepoints: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Split the output of `code_points` into lowercased runs of letters, marks and digits."""
        folded = folding(WORD_CHARACTERS).take(codepoints)
        return cls.where(folded != 0, folded, text_offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return SpanHasher(self.symbols)(self.starts, self.ends)

    @cached_property
    def phrase_hashes(self) -> SpanHasher:
        """A hasher for word spans, given as half-open `[start, end)` ranges of word indices."""
        return SpanHasher(self.hashes)

    def phrases(
        self, span_starts: np.ndarray, span_ends: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return phrases(self.phrase_hashes, span_starts, span_ends, size)

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct `size`-word shingle hashes of each text."""
        return distinct_per_row(
            *self.phrases(self.offsets[:-1], self.offsets[1:], size)
        )
