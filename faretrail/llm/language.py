"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a text or a language, most frequent first.
A text is assigned the language whose profile has the smallest out-of-place distance to its own (Cavnar and
Trenkle, "N-Gram-Based Text Categorization", 1994).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import top_n_per_key
from faretrail.llm.arrays import (
    Vocabulary,
    merge_value_counts,
    concat_ranges,
    run_offsets,
    to_structs,
)
from faretrail.llm.tasks import Columns, map_texts, map_text_column
from faretrail.llm.text import character_class, code_points, folding, iter_slices

UNDETERMINED = "und"

# Letters and marks, except variation selectors, have code points below 2^18. An n-gram packs up to three
# of them into 54 bits, which leaves 10 bits for the index of its text within a block.
_LETTER_PATTERN = r"(?V1)[[\p{L}\p{M}]--\p{Variation_Selector}]"
_CODE_POINT_BITS = np.uint64(18)
_NGRAM_BITS = np.uint64(54)
_NGRAM_MASK = np.uint64((1 << 54) - 1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The rank of every known n-gram in every language; -1 where it is not in the profile."""

    languages: list[str]
    grams: Vocabulary
    ranks: np.ndarray
    profile_size: int
    text_profile_size: int

    def identify(self, text: Column) -> Column:
        """Return a struct of the nearest `language` and its `score`, computed over the whole text.

        The score is one minus the normalized distance, so it is 0 if the text shares no n-gram with any
        profile. Ties are broken alphabetically by language. The result is `und` with score 0 if the text
        is null or has no letters, or if no languages were trained. A very long text is processed in
        slices to keep memory usage close to the size of the text.
        """
        return map_text_column(
            self._identify, "struct<language: string, score: double>", text
        )

    def _identify(self, texts: list[bytes]) -> pa.StructArray:
        if not self.languages:
            return to_structs(
                language=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        text_indices, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        is_letter = (ngrams >> _CODE_POINT_BITS == 0) & character_class(r"\p{L}").take(
            ngrams.view(np.int64), mode="clip"
        )
        has_letter = np.bincount(text_indices[is_letter], minlength=len(texts)) > 0
        text_indices, ngrams, ranks = _build_text_profiles(
            text_indices, ngrams, counts, self.text_profile_size
        )
        positions, vocab_indices = self.grams.find(ngrams)
        similarity = np.zeros((len(self.languages), len(texts)))
        for language_index, profile in enumerate(self.ranks):
            rank_distance = np.minimum(
                np.abs(profile[vocab_indices] - ranks[positions]), self.profile_size
            )
            ngram_scores = np.where(
                profile[vocab_indices] < 0, 0, self.profile_size - rank_distance
            )
            similarity[language_index] = np.bincount(
                text_indices[positions], ngram_scores, len(texts)
            )
        max_distance = (
            np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
            * self.profile_size
        )
        nearest = np.where(has_letter, similarity.argmax(axis=0), len(self.languages))
        return to_structs(
            language=pa.array([*self.languages, UNDETERMINED]).take(nearest),
            score=has_letter * similarity.max(axis=0) / max_distance,
        )


def train_language_profiles(
    documents: DataFrame, profile_size: int = 1000, text_profile_size: int = 400
) -> LanguageProfiles:
    """Count the n-grams of every `text` with a non-null `lang`, and keep each language's most frequent.

    Ties are broken by n-gram length, shortest first, then by code point. Duplicate rows are each counted.
    At most `profile_size` rows per language are collected to the driver.
    """
    labelled_df = documents.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    partial_counts_df = map_texts(
        labelled_df,
        _count_ngrams_by_language,
        "lang string, gram long, occurrences long",
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )
    top_ngrams = top_n_per_key(
        counts_df, ["lang"], [F.desc("occurrences"), "gram"], profile_size, "rank"
    ).toArrow()

    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy().astype(np.uint64), return_inverse=True
    )
    ranks = np.full((len(languages), len(ngrams)), -1, dtype=np.int32)
    ranks[language_indices, ngram_indices] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), Vocabulary(ngrams), ranks, profile_size, text_profile_size
    )


def _count_ngrams_by_language(
    texts: list[bytes], rows: pa.RecordBatch
) -> Iterator[Columns]:
    languages = rows["lang"].dictionary_encode()
    language_indices, ngrams, counts = _count_ngrams(
        texts, languages.indices.to_numpy()
    )
    yield {
        "lang": languages.dictionary.take(language_indices),
        "gram": ngrams.view(np.int64),
        "occurrences": counts,
    }


def _count_ngrams(
    texts: list[bytes], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group id, n-gram and count arrays, in that order, for the 1- to 3-grams of space-padded words."""
    keys, counts = merge_value_counts(
        _count_packed_ngrams(block, group_ids) for block in iter_slices(texts)
    )
    return (keys >> _NGRAM_BITS).view(np.int64), keys & _NGRAM_MASK, counts


def _count_packed_ngrams(
    texts: list[bytes], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chars, offsets = code_points(texts)
    normalized = np.pad(
        np.maximum(folding(_LETTER_PATTERN).take(chars), _SPACE),
        1,
        constant_values=_SPACE,
    )
    is_letter = normalized != _SPACE
    normalized = normalized.astype(np.uint64)
    group_bits = np.repeat(group_ids.astype(np.uint64) << _NGRAM_BITS, np.diff(offsets))
    bigrams = normalized[:-2] << _CODE_POINT_BITS | normalized[1:-1]
    keys = np.concatenate(
        [
            (group_bits | normalized[1:-1])[is_letter[1:-1]],
            (group_bits | bigrams)[is_letter[:-2] | is_letter[1:-1]],
            (group_bits | bigrams << _CODE_POINT_BITS | normalized[2:])[
                is_letter[1:-1]
            ],
        ]
    )
    keys.sort()
    key_offsets = run_offsets(keys)
    return keys[key_offsets[:-1]], np.diff(key_offsets)


def _build_text_profiles(
    text_indices: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, n-gram and zero-based rank of each text's `size` most frequent n-grams."""
    by_frequency = np.argsort((text_indices << 32) - counts, kind="stable")
    text_offsets = run_offsets(text_indices)
    lengths = np.minimum(np.diff(text_offsets), size)
    top_indices = by_frequency[concat_ranges(text_offsets[:-1], lengths)]
    return (
        text_indices[top_indices],
        ngrams[top_indices],
        concat_ranges(np.zeros_like(lengths), lengths),
    )
