"""Deduplicate paragraphs and passages across a corpus.

Candidate paragraphs are found with MinHash LSH and verified on their full shingle sets. Only the first
paragraph in each connected component is kept. This misses passages copied into otherwise dissimilar
paragraphs, so sliding windows are compared as well; see `passages`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.functions.columns import with_pushdown_barrier
from faretrail.llm import passages
from faretrail.llm.arrays import distinct_per_row
from faretrail.llm.corpus import (
    DOCUMENT_KEY,
    left_join_texts,
    inner_join_texts,
    select_keyed_texts,
)
from faretrail.llm.minhash import SIGNATURE_SCHEMA, MinHashScheme
from faretrail.llm.similar_sets import (
    BLOCK_MEMBERS,
    find_candidate_families,
    confirm_components,
    distinct_sets,
)
from faretrail.llm.tasks import Columns, map_texts, map_text_column
from faretrail.llm.text import NEWLINE, Words
from faretrail.scratch import materialize, tidy_step

PARAGRAPH_SCHEME = MinHashScheme(
    threshold=0.8, shingle_words=5, samples=96, miss_rate=1e-4
)

_SPAN_COLUMNS = (*DOCUMENT_KEY, "item", "start", "end")
_SPAN_SIGNATURE_SCHEMA = f"""
    doc_id long, text_hash int, start int, end int, kind string, anchor long, content long, {SIGNATURE_SCHEMA}
"""
_REMOVALS_TYPE = "array<struct<start: int, end: int, kind: string, source_id: long>>"


def remove_repeats(
    documents: DataFrame,
    min_words: int = 50,
    scheme: MinHashScheme = PARAGRAPH_SCHEME,
    block_members: int = BLOCK_MEMBERS,
    min_paragraph_words: int = 20,
) -> DataFrame:
    """Remove text that duplicates earlier text in the corpus, ordered by `doc_id`.

    Two kinds of span are removed: paragraphs (lines) of at least `min_paragraph_words` words that are
    connected to an earlier paragraph through similar pairs, and windows of `min_words` consecutive words
    that also start at an earlier position, even in the same document. Shorter lines, such as headings and
    greetings, are exempt from paragraph matching because they recur without being copied. Words are split
    on ASCII whitespace, with A-Z lowercased.

    Each output row has `original` (the input row as a struct), the remaining `text`, `removed_words` and
    `removals`. Each removal has `start` and `end` word offsets, a `kind` and the `source_id` of the earlier
    occurrence. Texts without duplicates, including null and empty ones, are returned unchanged, and fully
    duplicated texts become empty. Duplicate rows count as one document and get the same result. Null IDs
    sort first.
    """
    repeats = _repeats(
        select_keyed_texts(documents),
        min_words,
        min_paragraph_words,
        scheme,
        block_members,
    )
    return _apply_removals(documents, repeats)


@tidy_step
def _repeats(
    texts: DataFrame,
    min_words: int,
    min_paragraph_words: int,
    scheme: MinHashScheme,
    block_members: int,
) -> DataFrame:
    """Return the spans to remove for each document that contains duplicates. Spans may overlap."""
    spans = map_texts(
        texts,
        partial(_compute_span_signatures, min_words, min_paragraph_words, scheme),
        _SPAN_SIGNATURE_SCHEMA,
    )
    spans = materialize(
        spans.withColumn("item", F.monotonically_increasing_id()), "spans"
    )
    paragraphs = spans.where("kind = 'paragraph'")
    sets = distinct_sets(paragraphs)
    candidates = find_candidate_families(sets, scheme, block_members).join(
        paragraphs.select(*_SPAN_COLUMNS), "item"
    )
    anchored_spans = passages.sort_out_stretches(
        spans.where("kind = 'stretch'").select(*_SPAN_COLUMNS, "anchor", "content")
    )

    unresolved_spans = anchored_spans.where("NOT is_repeat").select(
        *_SPAN_COLUMNS, "anchor"
    )
    span_texts = _extract_span_texts(
        texts, candidates.unionByName(unresolved_spans, allowMissingColumns=True)
    )
    members = span_texts.where("anchor IS NULL").withColumn(
        "shingles", scheme.shingle_set(F.col("text"))
    )
    components = confirm_components(members, scheme, block_members)
    repeated_windows = passages.find_repeated_windows(
        span_texts.where("anchor IS NOT NULL"), min_words
    )

    repeats = (
        _as_removals(
            _find_repeated_paragraphs(paragraphs, sets, components), "paragraph"
        )
        .union(
            _as_removals(
                spans.where("kind = 'echo'").withColumn("source_id", F.col("doc_id")),
                "passage",
            )
        )
        .union(_as_removals(anchored_spans.where("is_repeat"), "passage"))
        .union(_as_removals(repeated_windows, "passage"))
    )
    return repeats.groupBy(*DOCUMENT_KEY).agg(F.collect_set("removal").alias("repeats"))


def _compute_span_signatures(
    min_words: int,
    min_paragraph_words: int,
    scheme: MinHashScheme,
    texts: list[bytes],
    rows: pa.RecordBatch,
) -> Iterator[Columns]:
    """Yield paragraph signatures, anchored span hashes ("stretch") and intra-document repeats ("echo") in one pass."""
    words = Words.between_spaces(texts)

    def build_span_columns(
        kind: str, starts: np.ndarray, ends: np.ndarray, extra_columns: Columns
    ) -> Columns:
        doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        keys = {name: rows[name].take(doc_indices) for name in DOCUMENT_KEY}
        span = {
            "start": starts - words.offsets[doc_indices],
            "end": ends - words.offsets[doc_indices],
        }
        return {**keys, **span, "kind": pa.repeat(kind, len(starts)), **extra_columns}

    ends = np.searchsorted(words.starts, np.flatnonzero(words.symbols == NEWLINE))
    lengths = np.diff(ends, prepend=0)
    starts, ends = (ends - lengths)[lengths >= min_paragraph_words], ends[
        lengths >= min_paragraph_words
    ]
    shingle_sets = distinct_per_row(*words.phrases(starts, ends, scheme.shingle_words))
    yield build_span_columns(
        "paragraph", starts, ends, scheme.signatures(*shingle_sets)
    )

    starts, ends, hashes = passages.find_anchored_spans(words, min_words)
    is_repeat = passages.find_intra_document_repeats(words, starts, hashes["content"])
    yield build_span_columns(
        "stretch",
        starts[~is_repeat],
        ends[~is_repeat],
        {name: hashes[name][~is_repeat] for name in hashes},
    )
    run_boundaries = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
    yield build_span_columns(
        "echo", starts[run_boundaries[::2]], ends[run_boundaries[1::2] - 1], {}
    )


def _extract_span_texts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a `text` column containing the text of each span."""

    def extract_block(
        document_texts: list[bytes], rows: pa.RecordBatch
    ) -> Iterator[Columns]:
        words = Words.between_spaces(document_texts)
        flat_spans = rows["spans"].flatten()
        doc_offsets = np.repeat(
            words.offsets[:-1], rows["spans"].value_lengths().to_numpy()
        )
        starts = words.starts[doc_offsets + flat_spans.field("start").to_numpy()]
        ends = words.ends[doc_offsets + flat_spans.field("end").to_numpy() - 1]
        columns = {
            field.name: flat_spans.field(field.name) for field in flat_spans.type
        }
        yield {
            **columns,
            "text": [
                words.symbols[start:end].tobytes() for start, end in zip(starts, ends)
            ],
        }

    spans_by_document = materialize(
        spans.groupBy(*DOCUMENT_KEY).agg(F.collect_list(F.struct("*")).alias("spans")),
        "wanted",
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*spans.dtypes, ("text", "binary")]
    )
    return materialize(
        map_texts(inner_join_texts(texts, spans_by_document), extract_block, schema),
        "excerpts",
    )


def _find_repeated_paragraphs(
    paragraphs: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    clusters = sets.join(components, "item", "left").selectExpr(
        "fingerprint", "coalesce(component, item) AS cluster"
    )
    clustered = null_safe_join(
        paragraphs.select(*_SPAN_COLUMNS, "fingerprint"), clusters, ["fingerprint"]
    )
    clustered = materialize(clustered.drop("item", "fingerprint"), "clusters")
    return passages.mark_repeats(clustered, ["cluster"]).where("is_repeat")


def _as_removals(repeats: DataFrame, kind: str) -> DataFrame:
    removal = F.struct("start", "end", F.lit(kind).alias("kind"), "source_id")
    return repeats.select(*DOCUMENT_KEY, removal.alias("removal"))


def _apply_removals(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    rows = left_join_texts(
        select_keyed_texts(documents, F.struct("*").alias("original")).drop("text"),
        repeats,
    )
    has_repeats = F.col("repeats").isNotNull()
    return_type = (
        f"struct<text: binary, removed_words: long, removals: {_REMOVALS_TYPE}>"
    )
    cleaned = map_text_column(
        _remove_spans_batch,
        return_type,
        F.when(has_repeats, F.col("original.text")),
        F.sort_array("repeats"),
    )
    return rows.withColumn("cut", with_pushdown_barrier(cleaned)).select(
        "original",
        F.when(has_repeats, F.col("cut.text").cast("string"))
        .otherwise(F.col("original.text"))
        .alias("text"),
        "cut.removed_words",
        "cut.removals",
    )


def _remove_spans_batch(texts: list[bytes], repeats: pa.ListArray) -> pa.StructArray:
    results = []
    for text, spans in zip(texts, repeats):
        removals = _merged(spans.values) if spans.is_valid else []
        removed_words = sum(removal["end"] - removal["start"] for removal in removals)
        remaining = _remove_spans(text, removals) if removals else text
        results.append(
            {"text": remaining, "removed_words": removed_words, "removals": removals}
        )
    return pa.array(results)


def _merged(spans: pa.StructArray) -> list[dict]:
    """Merge overlapping spans in a sorted array, keeping the kind and source of the first span in each group."""
    running_max_end = np.maximum.accumulate(spans.field("end").to_numpy())
    group_starts = np.flatnonzero(
        spans.field("start").to_numpy() >= np.append(0, running_max_end[:-1])
    )
    ends = np.maximum.reduceat(running_max_end, group_starts).tolist()
    return [
        {**span, "end": end}
        for span, end in zip(spans.take(group_starts).to_pylist(), ends)
    ]


def _remove_spans(text: bytes, removals: list[dict]) -> bytes:
    """Remove word spans from the text. Each interior gap becomes a newline if it contained one, otherwise a space."""
    words = Words.between_spaces([text])
    keep_starts = [0, *(removal["end"] for removal in removals)]
    keep_ends = [*(removal["start"] for removal in removals), len(words.starts)]
    fragments, prev_end = [], None
    for start_word, end_word in zip(keep_starts, keep_ends):
        if start_word < end_word:
            start = words.starts[start_word] if start_word else 0
            end = words.ends[end_word - 1]
            if fragments:
                fragments.append(b"\n" if b"\n" in text[prev_end:start] else b" ")
            fragments.append(
                text[start:] if end_word == len(words.starts) else text[start:end]
            )
            prev_end = end
    return b"".join(fragments)
