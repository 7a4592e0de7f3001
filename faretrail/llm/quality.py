"""Text quality classifier using regularised quadratic discriminant analysis on text statistics.

High-quality text is fairly homogeneous while low-quality text varies widely, so each class has its own
covariance matrix. Both are shrunk towards the pooled covariance and towards a spherical covariance
(Friedman, "Regularized Discriminant Analysis", 1989). The features need no vocabulary, so they work for
any whitespace-delimited language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm.arrays import (
    SpanHasher,
    distinct_per_row,
    counts_to_offsets,
    run_offsets,
    sigmoid,
)
from faretrail.llm.corpus import labelled_sample
from faretrail.llm.tasks import Columns, map_texts, map_text_column
from faretrail.llm.text import (
    NEWLINE,
    WORD_CHARACTERS,
    Words,
    character_class,
    code_points,
    iter_slices,
    phrases,
)

_PUNCTUATION_PATTERN = r"[.,;:。，、]"
_SYMBOL_PATTERN = r"[^\p{L}\p{M}\p{N}\s.,;:。，、]"
_CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", _PUNCTUATION_PATTERN, _SYMBOL_PATTERN)
_SHORT_WORD_LENGTH = 3
# Smoothing term added to every ratio's denominator, so one unusual character cannot dominate a very short text.
_RATIO_PRIOR_WEIGHT = 8
_MIN_VARIANCE = 1e-6


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Compute one feature row per text: log-transformed sizes and arcsine-square-root-transformed ratios."""
    counts, hashes, line_bounds = _extract_word_features(texts)
    char_count, word_count, *class_counts = counts
    offsets = counts_to_offsets(word_count)
    line_offsets = np.searchsorted(line_bounds[:-1], offsets)
    line_count = np.diff(line_offsets)
    span_hasher = SpanHasher(hashes)

    def count_duplicates(values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        return np.diff(row_offsets) - np.diff(distinct_per_row(values, row_offsets)[1])

    equals_next_word = np.append(hashes[1:] == hashes[:-1], False)[: len(hashes)]
    equals_next_word[offsets[1:][word_count > 0] - 1] = False
    sizes = [
        word_count,
        char_count / np.maximum(word_count, 1),
        word_count / np.maximum(line_count, 1),
    ]
    ratios = [
        *((count, char_count) for count in class_counts[: len(_CHARACTER_CLASSES)]),
        *((count, word_count) for count in class_counts[len(_CHARACTER_CLASSES) :]),
        (np.diff(counts_to_offsets(equals_next_word)[offsets]), word_count),
        (count_duplicates(hashes, offsets), word_count),
        (
            count_duplicates(*phrases(span_hasher, offsets[:-1], offsets[1:], 3)),
            word_count,
        ),
        (
            count_duplicates(
                span_hasher(line_bounds[:-1], line_bounds[1:]), line_offsets
            ),
            line_count,
        ),
    ]
    return np.column_stack(
        [
            *np.log1p(sizes),
            *(
                np.arcsin(np.sqrt(count / (total + _RATIO_PRIOR_WEIGHT)))
                for count, total in ratios
            ),
        ]
    )


def _extract_word_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the counts from `_compute_text_counts`, all word hashes, and the line offsets into those hashes."""
    counts = 0
    hashes = []
    line_numbers = []
    base_line_number = 0
    for text_slice in iter_slices(texts):
        chars, offsets = code_points(text_slice)
        words = Words.where(character_class(r"\S").take(chars), chars, offsets)
        newline_positions = np.flatnonzero(chars == NEWLINE)
        counts += _compute_text_counts(words, offsets)
        hashes.append(words.hashes)
        line_numbers.append(
            base_line_number + np.searchsorted(newline_positions, words.starts)
        )
        base_line_number += len(newline_positions) - 1
    return counts, np.concatenate(hashes), run_offsets(np.concatenate(line_numbers))


def _compute_text_counts(words: Words, offsets: np.ndarray) -> np.ndarray:
    """Compute character and word counts for each text.

    In order: characters within words, words, characters in each of `_CHARACTER_CLASSES`, short words,
    words starting with a non-word character, and words ending with a symbol.
    """
    chars = words.symbols
    word_lengths = words.ends - words.starts

    def count_matching_chars(pattern: str) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(character_class(pattern).take(chars)), offsets
            )
        )

    def sum_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[words.offsets])

    return np.array(
        [
            sum_over_words(word_lengths),
            np.diff(words.offsets),
            *map(count_matching_chars, _CHARACTER_CLASSES),
            sum_over_words(word_lengths <= _SHORT_WORD_LENGTH),
            sum_over_words(~character_class(WORD_CHARACTERS)[chars[words.starts]]),
            sum_over_words(character_class(_SYMBOL_PATTERN)[chars[words.ends - 1]]),
        ]
    )


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior. `whitening` is the inverse Cholesky factor of the covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square(
            np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def score(self, text: Column) -> Column:
        """Return the probability that each full text is good quality. Null is scored as an empty string.

        Very long texts are processed in slices, retaining only the word hashes from each slice.
        """
        return map_text_column(
            lambda texts: pa.array(self.chances(text_statistics(texts))), "double", text
        )

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    pooling: float = 0.2,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on at most `max_examples` documents that `labels` marks as good (1) or poor (0).

    `pooling` is the weight of the pooled covariance in each class covariance, and `shrinkage` is the
    weight of a spherical covariance in standardised units. Moments are aggregated in Spark, and only the
    totals are collected to the driver. If either class has no examples, every text is scored with the
    smoothed fraction of good examples, which is 0.5 when there are no examples at all. Duplicate document
    rows count as separate examples, while duplicate labels count once.
    """
    examples = labelled_sample(documents, labels, max_examples)
    batch_moments = map_texts(
        examples, _partial_moments, "label int, cell int, total double"
    )
    matrix_size = text_statistics([b""]).shape[1] + 1
    moments = np.zeros((2, matrix_size * matrix_size))
    for label, cell, total in (
        batch_moments.groupBy("label", "cell").agg(F.sum("total")).collect()
    ):
        moments[label, cell] = total
    return _fit_from_moments(
        moments.reshape(2, matrix_size, matrix_size), pooling, shrinkage
    )


def _partial_moments(texts: list[bytes], rows: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each label's flattened Gram matrix of (1, features), which holds the count, sums and second moments."""
    design_matrix = np.column_stack([np.ones(len(texts)), text_statistics(texts)])
    for label in (0, 1):
        class_rows = design_matrix[rows["label"].to_numpy() == label]
        totals = (class_rows.T @ class_rows).ravel()
        yield {
            "label": np.full(len(totals), label),
            "cell": np.arange(len(totals)),
            "total": totals,
        }


def _fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    num_features = moments.shape[1] - 1
    if not counts.all():
        return QualityModel(
            *(
                ClassDensity.of(np.zeros(num_features), np.eye(num_features), prior)
                for prior in priors
            )
        )

    def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
    densities = []
    for mean, class_cov, prior in zip(means, covariances, priors):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        shrinkage_target = variances * np.mean(np.diag(blended_cov) / variances)
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * shrinkage_target + _MIN_VARIANCE
        )
        densities.append(ClassDensity.of(mean, covariance, prior))
    return QualityModel(*densities)
