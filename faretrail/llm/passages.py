"""Detection of exact duplicate word sequences of a given length, at any position within a paragraph.

Each sliding window of words is keyed by its anchor, the minimum hash of its short n-grams (equivalent to
an LSH band with one MinHash sample). Consecutive windows usually share an anchor and are shuffled as a
single span (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have the same anchor,
so only spans whose anchors collide can contain a duplicate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join, split_by_bloom_filter
from faretrail.llm.arrays import offsets_to_row_indices, concat_ranges, run_offsets
from faretrail.llm.corpus import DOCUMENT_KEY
from faretrail.llm.tasks import Columns, map_texts
from faretrail.llm.text import Words
from faretrail.scratch import materialize, tidy_step

_POSITION_MASK = np.uint64((1 << 32) - 1)


def find_anchored_spans(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Return each span's start and exclusive end word indices, and its `anchor` and `content` hashes."""
    ngram_size = max(window_size // 3, 1)
    positions = np.arange(max(len(words.starts) - ngram_size + 1, 0))
    ngram_hashes = words.phrase_hashes(positions, positions + ngram_size)

    rolling_min = ngram_hashes & ~_POSITION_MASK | positions.view(np.uint64)
    width = 1
    ngrams_per_window = window_size - ngram_size + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - window_size + 1, 0)
    )
    anchor_positions = (rolling_min[window_starts] & _POSITION_MASK).view(np.int64)
    span_offsets = run_offsets(anchor_positions)
    starts = window_starts[span_offsets[:-1]]
    ends = window_starts[span_offsets[1:] - 1] + window_size
    hashes = {
        "anchor": ngram_hashes[anchor_positions[span_offsets[:-1]]],
        "content": words.phrase_hashes(starts, ends),
    }
    return (
        starts,
        ends,
        {name: values.view(np.int64) for name, values in hashes.items()},
    )


def find_intra_document_repeats(
    words: Words, span_starts: np.ndarray, content_hashes: np.ndarray
) -> np.ndarray:
    """Return a mask of spans that duplicate an earlier span in the same text. This needs no shuffle."""
    doc_numbers = np.searchsorted(words.offsets, span_starts, side="right")
    is_repeat = np.ones(len(span_starts), dtype=bool)
    is_repeat[np.unique(content_hashes + doc_numbers, return_index=True)[1]] = False
    return is_repeat


def mark_repeats(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add `is_repeat`, true for all but the first span per key in the corpus, and `source_id`.

    `source_id` is the `doc_id` of the first occurrence, or null if the key occurs only once.
    """
    position = F.struct(*DOCUMENT_KEY, "start")
    first_occurrences = (
        spans.groupBy(*key_cols)
        .agg(F.min(position).alias("first"), F.count("*").alias("uses"))
        .where("uses > 1")
    )
    repeat_cols = {
        "is_repeat": (position != F.col("first")).eqNullSafe(True),
        "source_id": F.col("first.doc_id"),
    }
    return (
        null_safe_join(spans, first_occurrences, key_cols, "left")
        .withColumns(repeat_cols)
        .drop("first", "uses")
    )


def _filter_shared_anchors(spans: DataFrame) -> DataFrame:
    """Keep spans whose anchor occurs more than once.

    Most spans have a unique anchor, so a Bloom filter is used to avoid shuffling their other columns.
    """
    shared_anchors = materialize(
        spans.groupBy("anchor").count().where("count > 1").drop("count"),
        "shared-anchors",
    )
    candidates, _ = split_by_bloom_filter(spans, shared_anchors, ["anchor"])
    return materialize(
        null_safe_join(candidates, shared_anchors, ["anchor"], "left_semi"),
        "colliding-stretches",
    )


@tidy_step
def sort_out_stretches(spans: DataFrame) -> DataFrame:
    """Return spans that fully duplicate an earlier span (`is_repeat`) and spans that need a per-window check."""
    marked_spans = materialize(
        mark_repeats(_filter_shared_anchors(spans), ["anchor", "content"]),
        "marked-stretches",
    )
    return (
        marked_spans.where("is_repeat")
        .union(_filter_shared_anchors(marked_spans.where("NOT is_repeat")))
        .drop("content")
    )


def find_repeated_windows(candidate_spans: DataFrame, window_size: int) -> DataFrame:
    """Return the windows in `candidate_spans` that duplicate an earlier window. Requires a `text` column."""
    schema = "doc_id long, text_hash int, anchor long, start int, content long"
    windows = materialize(
        map_texts(candidate_spans, partial(_hash_windows, window_size), schema),
        "windows",
    )
    return (
        mark_repeats(windows, ["anchor", "content"])
        .where("is_repeat")
        .withColumn("end", F.col("start") + window_size)
    )


def _hash_windows(
    window_size: int, texts: list[bytes], rows: pa.RecordBatch
) -> Iterator[Columns]:
    words = Words.between_spaces(texts)
    hashes, offsets = words.phrases(words.offsets[:-1], words.offsets[1:], window_size)
    passthrough_cols = {
        name: rows[name].take(offsets_to_row_indices(offsets))
        for name in (*DOCUMENT_KEY, "anchor")
    }
    yield {
        **passthrough_cols,
        "start": concat_ranges(rows["start"].to_numpy(), np.diff(offsets)),
        "content": hashes.view(np.int64),
    }
