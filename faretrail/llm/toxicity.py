"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

Every word is a dimension. Toxicity usually comes from a few words that topic words would otherwise
outweigh, so terms associated with the toxic label ("leaning" terms) are boosted. These terms can also be
word prefixes, which match the inflections of a stem.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key
from faretrail.llm import arrays
from faretrail.llm.arrays import SpanHasher, Vocabulary
from faretrail.llm.block_max import BlockMaxIndex
from faretrail.llm.corpus import bounded_sample, labelled_sample
from faretrail.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    map_batches,
    map_texts,
    iter_text_blocks,
    map_text_column,
)
from faretrail.llm.text import Words, code_points, iter_slices
from faretrail.scratch import materialize

STEM_LENGTHS = (4, 5, 6)
# A toxic term's weight is multiplied by `1 + LEANING_GAIN * toxic_share**LEANING_POWER`.
LEANING_GAIN, LEANING_POWER = 10.0, 4
# A term is selected as toxic if its use, or its heavy use, is at least this many times as common in toxic
# examples as in clean ones, and the difference is statistically significant.
MIN_LIFT = 5.0
# Heavy use means that a term is repeated in a text and makes up at least this fraction of its terms.
HEAVY_USE_RATIO = 0.001
# G-test critical values. Many terms occur in a few toxic texts by chance, so occurrence alone must be
# significant at the 0.001% level. Heavy use is much rarer, so the 1% level is enough.
USE_SIGNIFICANCE = 19.51
HEAVY_USE_SIGNIFICANCE = 6.63

_PREDICTION_SCHEMA = "struct<score: double, evidence: array<struct<example_id: long, similarity: double, is_toxic: boolean>>>"
_MAX_EVIDENCE_EXAMPLES = 3
# Added to a neighbour's cosine distance so that an exact match has a finite weight.
_DISTANCE_SMOOTHING = 0.05
# Prior clean vote, so distant neighbours alone cannot flag a text. Equals a neighbour with similarity of about 0.6.
_CLEAN_PRIOR_WEIGHT = 1.4
_VOTE_DIGITS = 3


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: concatenated dimensions and weights, with per-text offsets."""

    dimensions: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TermSpace:
    """The vocabulary of indexed words and toxic terms, with the boosted IDF weight of each in `scales`.

    An out-of-vocabulary word matches no example. It only contributes to a text's norm, weighted by
    `other_scale`, the IDF of a word that occurs in one document.
    """

    terms: Vocabulary
    scales: np.ndarray
    other_scale: float
    leaning: Vocabulary

    def vectors(self, texts: list[bytes]) -> SparseVectors:
        """Return the in-vocabulary components of the L2-normalized `(1 + log(count)) * scale` vectors."""
        hashes, offsets, counts = _count_terms(texts, self.leaning)
        positions, dimensions = self.terms.find(hashes)
        scales = np.full(len(hashes), self.other_scale)
        row_indices = arrays.offsets_to_row_indices(offsets)
        scales[positions] = self.scales[dimensions]
        weights = (1 + np.log(counts)) * scales
        weights /= np.sqrt(np.bincount(row_indices, weights * weights))[row_indices]
        return SparseVectors(
            dimensions, weights[positions], np.searchsorted(positions, offsets)
        )


@dataclass(frozen=True)
class ToxicityModel:
    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def judge(self, text: Column) -> Column:
        """Return a struct of `score`, the calibrated probability that the whole text is toxic, and `evidence`.

        The evidence lists the nearest examples with their cosine similarity; a neighbour must share at least
        one term. Ties are broken by index order, which puts clean examples first. A text without neighbours,
        such as a null or empty one, gets the score of a unanimous clean vote. Identical texts get identical
        predictions. Terms of very long texts are counted in slices.
        """
        return map_text_column(self._judge, _PREDICTION_SCHEMA, text)

    def votes_of_others(self, texts: list[bytes], doc_ids: pa.Array) -> pa.Array:
        """Return the leave-one-out vote for each labelled document."""
        votes = []
        for (rows, similarities), doc_id in zip(
            self._nearest(texts, self.neighbours + 1), doc_ids.to_pylist(), strict=True
        ):
            other_indices = np.flatnonzero(self.example_ids[rows] != doc_id)[
                : self.neighbours
            ]
            votes.append(self._vote(rows[other_indices], similarities[other_indices]))
        return pa.array(votes)

    def _judge(self, texts: list[bytes]) -> pa.StructArray:
        nearest = self._nearest(texts, self.neighbours)
        votes = np.array([self._vote(*matches) for matches in nearest])
        rows, similarities = (
            np.concatenate([matches[i][:_MAX_EVIDENCE_EXAMPLES] for matches in nearest])
            for i in (0, 1)
        )
        evidence_structs = arrays.to_structs(
            example_id=self.example_ids[rows],
            similarity=similarities,
            is_toxic=self.is_toxic[rows],
        )
        evidence = arrays.to_lists(
            evidence_structs,
            arrays.counts_to_offsets(
                [
                    min(len(match_rows), _MAX_EVIDENCE_EXAMPLES)
                    for match_rows, _ in nearest
                ]
            ),
        )
        return arrays.to_structs(
            score=arrays.sigmoid(self.slope * votes + self.intercept), evidence=evidence
        )

    def _nearest(
        self, texts: list[bytes], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        dimensions, weights, offsets = self.space.vectors(texts)
        return [
            self.index.top(dimensions[start:end], weights[start:end], k)
            for start, end in pairwise(offsets)
        ]

    def _vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        """Return the toxic share of the neighbours, each weighted by cosine similarity divided by cosine distance."""
        weights = similarities / (1 - similarities + _DISTANCE_SMOOTHING)
        return weights @ self.is_toxic[rows] / (weights.sum() + _CLEAN_PRIOR_WEIGHT)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_indexed: int = 1024,
    neighbours: int = 7,
) -> ToxicityModel:
    """Train on at most `max_examples` documents that `labels` marks as toxic (1) or clean (0).

    The whole sample is used for term selection and calibration, and at most `max_indexed` examples per class
    are indexed, with all their words. Repeated rows, exact duplicates and most near-duplicates are
    deduplicated, since their rare words would otherwise look significant. Document frequencies are computed
    over all rows. With only one class, every text scores the smoothed toxic share; with no examples, 0.
    """
    sample = labelled_sample(documents, labels, max_examples)
    sample = sample.withColumn(
        "gist", map_text_column(_compute_minhashes, "long", F.col("text"))
    )
    sample = materialize(
        first_per_key(sample, ["gist", "label"], ["doc_id", "text"]).drop("gist"),
        "examples",
    )
    class_sizes = dict(sample.groupBy("label").count().collect())
    toxic_terms, toxic_shares = _select_toxic_terms(
        sample, class_sizes.get(1, 0), class_sizes.get(0, 0)
    )

    clean_df, toxic_df = (
        bounded_sample(sample.where(F.col("label") == label), "doc_id", max_indexed)
        for label in (0, 1)
    )
    examples = _collect_example_term_counts(clean_df.union(toxic_df), toxic_terms)
    terms = Vocabulary(
        np.concatenate(
            [arrays.from_lists(examples["terms"])[0].view(np.uint64), toxic_terms.keys]
        )
    )
    space = _build_term_space(documents, terms, toxic_terms, toxic_shares)
    model = ToxicityModel(space, *_index_examples(examples, space), neighbours)

    vote = map_text_column(
        model.votes_of_others, "double", F.col("text"), F.col("doc_id")
    )
    vote_counts = (
        sample.select(F.round(vote, _VOTE_DIGITS).alias("vote"), "label")
        .groupBy("vote", "label")
        .count()
    )
    slope, intercept = _fit_platt_scaling(
        *np.array(sorted(vote_counts.collect()), dtype=float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def _compute_minhashes(texts: list[bytes]) -> pa.Array:
    """Return one MinHash value per text. Two texts collide with a probability close to their Jaccard similarity."""
    shingles, offsets = Words.between_spaces(texts).shingle_sets(5)
    return pa.array(
        np.append(shingles.view(np.int64), 0)[offsets[:-1]], mask=np.diff(offsets) == 0
    )


def _count_terms(
    texts: list[bytes], stems: Vocabulary | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word and stem hashes, with offsets and counts. If given, `stems` filters the stems."""
    slice_counts = (
        arrays.value_counts_per_row(*_extract_terms(block, stems))
        for block in iter_slices(texts)
    )
    if len(texts) > 1:
        return next(slice_counts)
    hashes, counts = arrays.merge_value_counts(
        (hashes, counts) for hashes, _, counts in slice_counts
    )
    return hashes, np.array([0, len(hashes)]), counts


def _extract_terms(
    texts: list[bytes], stems: Vocabulary | None
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.alphanumeric(*code_points(texts))
    counts = 1 + np.searchsorted(STEM_LENGTHS, words.ends - words.starts)
    term_offsets = arrays.counts_to_offsets(counts)
    starts = np.repeat(words.starts, counts)
    ends = (
        starts
        + np.array([*STEM_LENGTHS, 0])[
            arrays.concat_ranges(np.zeros_like(counts), counts)
        ]
    )
    ends[term_offsets[1:] - 1] = words.ends
    hashes = SpanHasher(words.symbols)(starts, ends)
    offsets = term_offsets[words.offsets]
    if stems is None:
        return hashes, offsets
    is_selected = np.zeros(len(hashes), dtype=bool)
    is_selected[term_offsets[1:] - 1] = is_selected[stems.find(hashes)[0]] = True
    selected_indices = np.flatnonzero(is_selected)
    return hashes[selected_indices], np.searchsorted(selected_indices, offsets)


def _count_examples_by_term(
    texts: list[bytes], rows: pa.RecordBatch
) -> Iterator[Columns]:
    """Count the toxic and clean examples that contain each term, and those that use it heavily."""
    hashes, offsets, counts = _count_terms(texts)
    row_indices = arrays.offsets_to_row_indices(offsets)
    is_toxic = rows["label"].to_numpy()[row_indices] == 1
    is_heavy = (
        counts
        >= np.maximum(2, HEAVY_USE_RATIO * np.bincount(row_indices, counts))[
            row_indices
        ]
    )
    terms, term_indices = np.unique(hashes, return_inverse=True)
    masks = {"toxic": is_toxic, "clean": ~is_toxic}
    masks |= {
        f"heavy_{name}": is_heavy & class_mask for name, class_mask in masks.items()
    }
    yield {"term": terms.view(np.int64)} | {
        name: np.bincount(term_indices[masks[name]], None, len(terms)) for name in masks
    }


def _select_toxic_terms(
    sample: DataFrame, toxic_total: int, clean_total: int
) -> tuple[Vocabulary, np.ndarray]:
    """Return the toxic terms and the toxic share of the examples containing each. The sample bounds the result size."""
    if not (toxic_total and clean_total):
        return Vocabulary(np.empty(0, dtype=np.uint64)), np.empty(0)
    schema = "term long, toxic long, clean long, heavy_toxic long, heavy_clean long"
    block_counts = map_texts(sample, _count_examples_by_term, schema, 2 * BLOCK_BYTES)
    counts = block_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in block_counts.columns[1:])
    )

    def log_likelihood(*cells: Column) -> Column:
        return sum(
            F.when(cell > 0, cell * F.log(cell / sum(cells))).otherwise(0.0)
            for cell in cells
        )

    def is_toxic_term(toxic: Column, clean: Column, critical_value: float) -> Column:
        split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
            toxic_total - toxic, clean_total - clean
        )
        g_statistic = 2 * (
            split_log_likelihood
            - log_likelihood(F.lit(toxic_total), F.lit(clean_total))
        )
        return (toxic / toxic_total >= MIN_LIFT * clean / clean_total) & (
            g_statistic >= critical_value
        )

    by_use = is_toxic_term(counts.toxic, counts.clean, USE_SIGNIFICANCE)
    by_heavy_use = is_toxic_term(
        counts.heavy_toxic, counts.heavy_clean, HEAVY_USE_SIGNIFICANCE
    )
    selected = (
        counts.where(by_use | by_heavy_use)
        .selectExpr("term", "toxic / (toxic + clean + 1) AS share")
        .toArrow()
    )
    hashes = selected["term"].to_numpy().view(np.uint64)
    return Vocabulary(hashes), selected["share"].to_numpy()[np.argsort(hashes)]


def _collect_example_term_counts(
    examples: DataFrame, toxic_terms: Vocabulary
) -> pa.RecordBatch:
    """Collect each example's `doc_id`, `label`, distinct `terms` and their `counts` to the driver."""

    def count_block_terms(
        texts: list[bytes], rows: pa.RecordBatch
    ) -> Iterator[Columns]:
        hashes, offsets, counts = _count_terms(texts, toxic_terms)
        list_columns = {
            "terms": arrays.to_lists(hashes.view(np.int64), offsets),
            "counts": arrays.to_lists(counts, offsets),
        }
        yield {"doc_id": rows["doc_id"], "label": rows["label"], **list_columns}

    table = map_texts(
        examples,
        count_block_terms,
        "doc_id long, label int, terms array<long>, counts array<int>",
    ).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def _count_document_frequencies(
    terms: Vocabulary, toxic_terms: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    frequencies = np.zeros(len(terms), np.int64)
    for texts, _ in iter_text_blocks(batches, BLOCK_BYTES):
        np.add.at(frequencies, terms.find(_count_terms(texts, toxic_terms)[0])[1], 1)
    yield {
        "dimension": np.flatnonzero(frequencies),
        "documents": frequencies[frequencies > 0],
    }


def _build_term_space(
    documents: DataFrame,
    terms: Vocabulary,
    toxic_terms: Vocabulary,
    toxic_shares: np.ndarray,
) -> TermSpace:
    texts = documents.select(F.col("text").cast("binary"))
    partial_counts = map_batches(
        texts,
        partial(_count_document_frequencies, terms, toxic_terms),
        "dimension int, documents long",
    )
    total_counts = (
        partial_counts.groupBy("dimension")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.ones(len(terms) + 1)
    frequencies[total_counts["dimension"].to_numpy()] = total_counts[
        "documents"
    ].to_numpy()
    scales = 1 + np.log((1 + documents.count()) / (1 + frequencies))
    scales[terms.find(toxic_terms.keys)[1]] *= (
        1 + LEANING_GAIN * toxic_shares**LEANING_POWER
    )
    return TermSpace(terms, scales[:-1], scales[-1], toxic_terms)


def _index_examples(
    examples: pa.RecordBatch, space: TermSpace
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Return the index and each row's id and class. Rows are clustered into blocks by class and most common word."""
    hashes, offsets = arrays.from_lists(examples["terms"])
    dimensions = space.terms.find(hashes.view(np.uint64))[1]
    row_indices = arrays.offsets_to_row_indices(offsets)
    weights = (1 + np.log(arrays.from_lists(examples["counts"])[0])) * space.scales[
        dimensions
    ]
    weights /= np.sqrt(np.bincount(row_indices, weights * weights))[row_indices]

    doc_ids = examples["doc_id"].to_numpy()
    is_toxic = examples["label"].to_numpy() == 1
    min_scales = np.full(len(doc_ids), np.inf)
    np.minimum.at(min_scales, row_indices, space.scales[dimensions])
    order = np.lexsort((doc_ids, min_scales, is_toxic))
    sizes = np.diff(offsets)[order]
    positions = arrays.concat_ranges(offsets[order], sizes)
    index = BlockMaxIndex(
        dimensions[positions],
        weights[positions],
        arrays.counts_to_offsets(sizes),
        len(space.terms),
    )
    return index, doc_ids[order], is_toxic[order]


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a non-decreasing logistic curve from votes to probabilities (Platt, 1999)."""
    toxic_total = counts @ labels
    clean_total = counts @ (1 - labels)
    if not len(votes):
        return 0.0, -np.inf
    prior_coefficients = np.array([0.0, np.log((toxic_total + 1) / (clean_total + 1))])
    targets = np.where(
        labels == 1, (toxic_total + 1) / (toxic_total + 2), 1 / (clean_total + 2)
    )
    design = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = arrays.sigmoid(design @ coefficients)
        hessian = design.T * (
            counts * probabilities * (1 - probabilities)
        ) @ design + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design.T @ (counts * (probabilities - targets))
        )
    return tuple(
        coefficients
        if toxic_total and clean_total and coefficients[0] > 0
        else prior_coefficients
    )
