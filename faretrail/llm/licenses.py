"""Licence detection: a classifier predicts each paragraph's licence families, and template matching confirms them.

Each family has a one-vs-rest logistic regression on binary word unigram and bigram features, so a paragraph can
have several labels. Positives are augmented copies of the family's notices; negatives are other families, negated
grants, other licences and corpus paragraphs. A paragraph is `unknown` if no calibrated probability reaches 0.5.
A finding is confirmed if the paragraph also contains most of the bigrams of one of the family's templates.
"""

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm import license_templates as templates
from faretrail.llm.arrays import (
    Vocabulary,
    from_lists,
    mix64,
    concat_ranges,
    run_offsets,
    sigmoid,
    to_lists,
    to_structs,
)
from faretrail.llm.corpus import labelled_sample
from faretrail.llm.tasks import map_text_column
from faretrail.llm.text import NEWLINE, Words, character_class, code_points, iter_slices

UNKNOWN = "unknown"
FAMILIES = sorted({*templates.LICENSE_NAMES, *templates.NOTICES})
MIN_TEMPLATE_OVERLAP = 0.8

_FINDINGS_TYPE = "array<struct<start: int, end: int, family: string, chance: double, overlap: double, confirmed: boolean>>"
# Any other line break may come from hard wrapping at an arbitrary width, so it does not end the paragraph.
_PARAGRAPH_END = re.compile(rb"[.!?\n]\r?\n")
_EXAMPLES_PER_KIND = 200
_NEGATION_SALT = np.uint64(0x5DEECE66D)

_Example = tuple[set[str], str]


@dataclass
class _Paragraphs:
    """The paragraphs in a block of texts: source text index (`owners`), span within that text, and word hashes."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "_Paragraphs":
        chars, offsets = code_points(texts)
        words = Words.alphanumeric(chars, offsets)
        newlines = np.flatnonzero(chars == NEWLINE)
        prev_chars = chars[newlines - 1 - (chars[newlines - 1] == ord("\r"))]
        next_chars = chars.take(
            newlines + 1 + (chars.take(newlines + 1, mode="clip") == ord("\r")),
            mode="clip",
        )
        bounds = np.union1d(
            newlines[
                np.isin(prev_chars, [*map(ord, ".!?\n")]) | (next_chars == NEWLINE)
            ]
            + 1,
            offsets,
        )
        text_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        starts = bounds[:-1] - offsets[text_indices]
        ends = bounds[1:] - 1 - offsets[text_indices]
        word_offsets = np.searchsorted(words.starts, bounds)
        return cls(
            text_indices,
            starts,
            ends,
            _mark_negated_words(words, word_offsets),
            word_offsets,
        )

    def grams(self, known_words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and hash of each unigram and bigram made up of known words."""
        positions, _ = known_words.find(self.words)
        paragraph_indices = (
            np.searchsorted(self.word_offsets, positions, side="right") - 1
        )
        adjacent = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(paragraph_indices) == 0)
        )
        bigrams = (
            mix64(self.words[positions[adjacent]]) + self.words[positions[adjacent] + 1]
        )
        return np.concatenate(
            [paragraph_indices, paragraph_indices[adjacent]]
        ), np.concatenate([self.words[positions], bigrams])


@cache
def _hash_words(phrase: str) -> np.ndarray:
    return Words.alphanumeric(*code_points([phrase.encode()])).hashes


def _positions_after_phrases(phrases: list[str], hashes: np.ndarray) -> np.ndarray:
    """Return the word position immediately after each occurrence of any of the phrases."""
    match_ends = []
    for phrase_hashes in map(_hash_words, phrases):
        positions = np.flatnonzero(
            hashes[: len(hashes) - len(phrase_hashes) + 1] == phrase_hashes[0]
        )
        for offset in range(1, len(phrase_hashes)):
            positions = positions[hashes[positions + offset] == phrase_hashes[offset]]
        match_ends.append(positions + len(phrase_hashes))
    return np.concatenate(match_ends)


def _mark_negated_words(words: Words, paragraph_offsets: np.ndarray) -> np.ndarray:
    """Return the word hashes, salting those between a negation and the end of its clause."""
    clause_ends = np.flatnonzero(
        character_class(r"[.,;:!?]")[words.symbols[words.ends]]
    )
    clause_ends = clause_ends[words.symbols[words.ends[clause_ends] + 1] <= ord(" ")]
    scope_ends = np.sort(
        np.concatenate(
            [
                clause_ends + 1,
                _positions_after_phrases(templates.NEGATION_TERMINATORS, words.hashes),
                paragraph_offsets,
            ]
        )
    )
    scope_starts = _positions_after_phrases(templates.NEGATIONS, words.hashes)
    clause_indices, first_indices = np.unique(
        np.searchsorted(scope_ends, np.sort(scope_starts)), return_index=True
    )
    scope_starts = np.sort(scope_starts)[first_indices]
    hashes = words.hashes.copy()
    hashes[
        concat_ranges(scope_starts, scope_ends[clause_indices] - scope_starts)
    ] ^= _NEGATION_SALT
    return hashes


@dataclass(frozen=True)
class _Features:
    """A sparse binary matrix with one row per paragraph and one column per n-gram."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        result = np.zeros((self.height, matrix.shape[1]), matrix.dtype)
        row_starts = run_offsets(self.rows)[:-1]
        result[self.rows[row_starts]] = np.add.reduceat(
            matrix[self.columns], row_starts
        )
        return result

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> "_Features":
        return cls(
            np.repeat(np.arange(len(rows)), [*map(len, rows)]),
            np.concatenate(rows),
            len(rows),
        )

    def by_row(self) -> list[np.ndarray]:
        return np.split(
            self.columns, np.searchsorted(self.rows, np.arange(1, self.height))
        )

    def take(self, row_indices: np.ndarray) -> "_Features":
        mask = np.isin(self.rows, row_indices)
        return _Features(
            np.searchsorted(row_indices, self.rows[mask]),
            self.columns[mask],
            len(row_indices),
        )

    def transposed(self, num_columns: int) -> "_Features":
        order = np.argsort(self.columns, kind="stable")
        return _Features(self.columns[order], self.rows[order], num_columns)


@dataclass(frozen=True)
class _GramSpace:
    words: Vocabulary
    grams: Vocabulary

    @classmethod
    def of(cls, paragraphs: _Paragraphs) -> "_GramSpace":
        words = Vocabulary(paragraphs.words)
        # An identifier may be an ordinary word in some language, so like a stop word it only counts in bigrams.
        stop_words = _hash_words(templates.STOP_WORDS)
        identifiers = _hash_words(" ".join(templates.LICENSE_IDENTIFIERS))
        excluded_ngrams = np.concatenate(
            [
                identifiers,
                stop_words,
                np.add.outer(mix64(stop_words), stop_words).ravel(),
            ]
        )
        return cls(
            words, Vocabulary(np.setdiff1d(paragraphs.grams(words)[1], excluded_ngrams))
        )

    def features(self, paragraphs: _Paragraphs) -> _Features:
        rows, ngrams = paragraphs.grams(self.words)
        positions, columns = self.grams.find(ngrams)
        flat_indices = np.sort(rows[positions] * len(self.grams) + columns)
        return _Features(
            *np.divmod(flat_indices[run_offsets(flat_indices)[:-1]], len(self.grams)),
            len(paragraphs.owners),
        )

    def of_one_paragraph(self, texts: list[bytes]) -> pa.ListArray:
        """Return the features of one paragraph per text, selected deterministically by the text's length."""
        paragraphs = _Paragraphs.of(texts)
        paragraph_offsets = np.searchsorted(
            paragraphs.owners, np.arange(len(texts) + 1)
        )
        sampled = self.features(paragraphs).take(
            paragraph_offsets[:-1]
            + np.array([*map(len, texts)]) % np.diff(paragraph_offsets)
        )
        return to_lists(
            sampled.columns, np.searchsorted(sampled.rows, np.arange(len(texts) + 1))
        )


@dataclass(frozen=True)
class _Templates:
    """Each template's licence family and normalized n-gram weights (`shares`)."""

    families: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, space: _GramSpace) -> "_Templates":
        family_grant_pairs = product(
            templates.LICENSE_IDENTIFIERS, templates.MULTI_LICENSE_TEMPLATES
        )
        multi_license_examples = [
            ({family}, grant.format("another", family))
            for family, grant in family_grant_pairs
        ]
        labels, texts = zip(*_template_examples(["{}"]), *multi_license_examples)
        features = space.features(_as_paragraphs(texts))
        ngram_mask = np.zeros((len(space.grams), len(texts)))
        ngram_mask[features.columns, features.rows] = 1
        bigram_mask = ngram_mask * ~np.isin(space.grams.keys, space.words.keys)[:, None]
        match_mask = np.where(bigram_mask.any(axis=0), bigram_mask, ngram_mask)
        return cls(
            np.array([FAMILIES.index(family) for (family,) in labels]),
            match_mask / match_mask.sum(axis=0),
        )


@dataclass(frozen=True)
class LicenseScanner:
    space: _GramSpace
    templates: _Templates
    weights: np.ndarray
    biases: np.ndarray

    def findings(self, text: Column) -> Column:
        """Return the licence families detected across the whole text, ordered by paragraph and then alphabetically.

        A paragraph ends at a blank line or at a line that ends a sentence. Each finding has `start` and `end`
        character offsets, the `family`, its calibrated probability (`chance`), the `overlap` with the family's
        closest template, and whether that overlap `confirmed` it. A null or empty text has no findings. A very
        long text is processed in slices of whole paragraphs.
        """
        return map_text_column(self._findings, _FINDINGS_TYPE, text)

    def _findings(self, texts: list[bytes]) -> pa.ListArray:
        text_indices, findings, slice_offset = [], [], 0
        for paragraphs in map(_Paragraphs.of, iter_slices(texts, _PARAGRAPH_END)):
            features = self.space.features(paragraphs)
            log_odds = features @ self.weights + self.biases
            paragraph_indices, family_indices = np.nonzero(log_odds >= 0)
            matched_paragraphs, inverse_indices = np.unique(
                paragraph_indices, return_inverse=True
            )
            overlaps = (features.take(matched_paragraphs) @ self.templates.shares)[
                inverse_indices
            ]
            overlap = (
                (overlaps * (self.templates.families == family_indices[:, None]))
                .max(axis=1)
                .round(6)
            )
            span = {
                "start": slice_offset + paragraphs.starts[paragraph_indices],
                "end": slice_offset + paragraphs.ends[paragraph_indices],
            }
            prediction = {
                "family": pa.array(FAMILIES).take(family_indices),
                "chance": sigmoid(log_odds[paragraph_indices, family_indices]),
            }
            findings.append(
                to_structs(
                    **span,
                    **prediction,
                    overlap=overlap,
                    confirmed=overlap >= MIN_TEMPLATE_OVERLAP,
                )
            )
            text_indices.append(paragraphs.owners[paragraph_indices])
            slice_offset += paragraphs.ends[-1]
        return to_lists(
            pa.concat_arrays(findings),
            np.searchsorted(np.concatenate(text_indices), np.arange(len(texts) + 1)),
        )


def scan_licenses(documents: DataFrame, scanner: LicenseScanner) -> DataFrame:
    """Return `doc_id`, the confirmed `families` and all `findings` for every row, including duplicates.

    `license` is the family of the most probable confirmed finding, with ties broken alphabetically, and
    `chance` is its probability. They default to `unknown` and 0 if no finding is confirmed.
    """
    scanned_df = documents.select(
        "doc_id", scanner.findings(F.col("text")).alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    sort_keys = F.transform(
        confirmed,
        lambda finding: F.struct(
            (-finding.chance).alias("doubt"), finding.family.alias("family")
        ),
    )
    best = F.array_min(sort_keys)
    return scanned_df.select(
        "doc_id",
        F.coalesce(best.family, F.lit(UNKNOWN)).alias("license"),
        F.coalesce(-best.doubt, F.lit(0.0)).alias("chance"),
        F.sort_array(F.array_distinct(confirmed.family)).alias("families"),
        "findings",
    )


def train_license_scanner(
    documents: DataFrame, max_background: int = 2000
) -> LicenseScanner:
    """Train a scanner, using one paragraph from each of at most `max_background` documents as background text.

    Only their features are collected to the driver, so documents may be of any length. Every fifth example is
    held out to calibrate the probabilities, which also sets the rate of `unknown` predictions.
    """
    labels, texts = zip(*_generate_training_examples())
    space = _GramSpace.of(
        _as_paragraphs(
            [
                *texts,
                *(text for _, text in _template_examples(templates.GRANT_TEMPLATES)),
            ]
        )
    )
    known_templates = _Templates.of(space)
    background = _sample_background_features(documents, space, max_background)
    background = [
        row
        for row in background
        if known_templates.shares[row].sum(axis=0).max() < MIN_TEMPLATE_OVERLAP
    ]

    rows = space.features(_as_paragraphs(texts)).by_row()
    augmented_rows = list(map(np.union1d, rows[: len(rows) // 3], background))
    features = _Features.of(augmented_rows + rows[len(augmented_rows) :] + background)
    targets = np.zeros((features.height, len(FAMILIES)), np.float32)
    targets[: len(labels)] = [
        [family in label_set for family in FAMILIES] for label_set in labels
    ]
    train_indices, holdout_indices = (
        np.flatnonzero((np.arange(len(targets)) % 5 == 0) == is_holdout)
        for is_holdout in (False, True)
    )
    weights, biases = _fit_logistic_regression(
        features.take(train_indices), targets[train_indices], len(space.grams)
    )
    scale, shift = _fit_calibration(
        features.take(holdout_indices) @ weights + biases, targets[holdout_indices]
    )
    return LicenseScanner(
        space, known_templates, scale * weights, scale * biases + shift
    )


def _as_paragraphs(texts: Sequence[str]) -> _Paragraphs:
    return _Paragraphs.of([text.encode() for text in texts])


def _sample_background_features(
    documents: DataFrame, space: _GramSpace, limit: int
) -> list[np.ndarray]:
    sample_df = labelled_sample(
        documents, documents.select("doc_id", F.lit(0).alias("label")), limit
    )
    features = map_text_column(
        space.of_one_paragraph, "array<long>", F.col("text")
    ).alias("features")
    feature_table = (
        sample_df.select("doc_id", features)
        .distinct()
        .orderBy("doc_id", "features")
        .limit(limit)
        .toArrow()
    )
    columns, offsets = from_lists(feature_table["features"].combine_chunks())
    return np.split(columns, offsets[1:])[:-1]


def _template_examples(grants: list[str]) -> list[_Example]:
    """Return a labelled example for every notice, every short form, and every licence name in each of `grants`."""
    return [
        ({family}, text)
        for family in FAMILIES
        for text in [
            *templates.NOTICES.get(family, []),
            *(
                form.format(family)
                for form in templates.SHORT_FORM_TEMPLATES
                if family in templates.LICENSE_IDENTIFIERS
            ),
            *(
                grant.format(name)
                for name in templates.LICENSE_NAMES.get(family, [])
                for grant in grants
            ),
        ]
    ]


def _generate_training_examples() -> list[_Example]:
    """Generate examples labelled with zero, one or two families, roughly balanced by category, with word dropout."""
    rng = random.Random(0)
    single_label_examples = [
        *_template_examples(templates.GRANT_TEMPLATES),
        *_template_examples([]) * 3,
    ]
    names = [
        (family, name)
        for family, family_names in templates.LICENSE_NAMES.items()
        for name in family_names
    ]
    names += [(family, family) for family in templates.LICENSE_IDENTIFIERS] * 4
    grants = [
        grant
        for grant in templates.GRANT_TEMPLATES
        if "All rights reserved" not in grant
    ]
    distractors = [
        grant.format(name) for name in templates.DISTRACTOR_NAMES for grant in grants
    ] + templates.DISTRACTOR_SENTENCES * 3

    def sample_dual_license_grant() -> _Example:
        families, sampled_names = zip(*rng.sample(names, 2))
        return set(families), rng.choice(templates.MULTI_LICENSE_TEMPLATES).format(
            *sampled_names
        )

    def sample_concatenated_grants() -> _Example:
        (first_labels, first_text), (second_labels, second_text) = rng.sample(
            single_label_examples, 2
        )
        return first_labels | second_labels, f"{first_text} {second_text}"

    categories = [
        [example for example in single_label_examples if example[0] == {family}]
        for family in FAMILIES
    ]
    categories += [[(set(), text) for text in distractors], [(set(), "")]] * 2
    categories += [
        [
            (set(), negated_grant.format(name))
            for negated_grant in templates.NEGATED_GRANT_TEMPLATES
            for _, name in names
        ]
    ]
    categories += [
        [sampler() for _ in range(_EXAMPLES_PER_KIND)]
        for sampler in (sample_dual_license_grant, sample_concatenated_grants) * 2
    ]
    examples = []
    for category in categories:
        for i in range(_EXAMPLES_PER_KIND):
            families, text = category[i % len(category)]
            words = text.split()
            examples.append(
                (
                    families,
                    " ".join(
                        word for word in words if len(words) < 12 or rng.random() > 0.03
                    ),
                )
            )
    rng.shuffle(examples)
    return examples


def _fit_logistic_regression(
    features: _Features,
    targets: np.ndarray,
    num_features: int,
    steps: int = 120,
    learning_rate: float = 0.5,
    l2_penalty: float = 2e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularized weights and biases with AdaGrad, whose adaptive steps suit both rare and common n-grams."""
    transposed_features = features.transposed(num_features)
    parameters, squared_gradient_sums = np.zeros(
        (2, num_features + 1, targets.shape[1]), dtype=np.float32
    )
    # Initialize the biases from the base rates so that the weights of frequent words do not absorb the intercept.
    parameters[-1] = np.log(targets.mean(axis=0))
    for _ in range(steps):
        errors = (sigmoid(features @ parameters[:-1] + parameters[-1]) - targets) / len(
            targets
        )
        gradient = np.vstack(
            [
                transposed_features @ errors + l2_penalty * parameters[:-1],
                errors.sum(axis=0),
            ]
        )
        squared_gradient_sums += gradient * gradient
        parameters -= learning_rate * gradient / (np.sqrt(squared_gradient_sums) + 1e-4)
    return parameters[:-1], parameters[-1]


def _fit_calibration(log_odds: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the log-odds scale and shift (Platt scaling) that minimize log loss on held-out examples."""

    def log_loss(params: tuple[float, float]) -> float:
        return np.logaddexp(
            0, (1 - 2 * targets) * (params[0] * log_odds + params[1])
        ).sum()

    return min(product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=log_loss)
