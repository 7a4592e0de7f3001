"""Near-duplicate detection using MinHash LSH, odd sketch filtering and verification on full shingle sets."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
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
from faretrail.llm.tasks import Columns, map_texts
from faretrail.llm.text import Words
from faretrail.scratch import materialize, tidy_step


@tidy_step
def near_duplicate_groups(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Text is split on ASCII whitespace and only A-Z is lowercased. Returns one row per input row with
    `doc_id`, `text_hash`, `n_shingles`, `rows` (the group's row count), `component_id` (the smallest id
    in the group) and `kept` (whether this is the group's first document by key).

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows get the same
    result. Different texts with the same id are treated as separate documents, and null ids sort first.
    """
    texts = select_keyed_texts(documents)
    schema = f"doc_id long, text_hash int, n_shingles long, {SIGNATURE_SCHEMA}"
    signatures = map_texts(
        texts, partial(_compute_signatures, scheme), schema
    ).withColumn("item", F.monotonically_increasing_id())
    signatures = materialize(signatures, "signatures")
    unique_sets = distinct_sets(signatures)

    candidates = find_candidate_families(unique_sets, scheme, block_members).join(
        signatures.select("item", *DOCUMENT_KEY), "item"
    )
    candidate_texts = inner_join_texts(texts, materialize(candidates, "candidates"))
    candidate_texts = candidate_texts.withColumn(
        "shingles", scheme.shingle_set(F.col("text"))
    )
    components = confirm_components(candidate_texts, scheme, block_members)

    set_groups = unique_sets.join(components, "item", "left").select(
        "fingerprint", F.coalesce("component", "item").alias("group")
    )
    doc_groups = null_safe_join(
        signatures.select(*DOCUMENT_KEY, "n_shingles", "fingerprint"),
        set_groups,
        ["fingerprint"],
    )
    doc_groups = materialize(doc_groups.drop("fingerprint"), "groups")
    group_stats = doc_groups.groupBy("group").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first"), F.count("*").alias("rows")
    )
    return null_safe_join(doc_groups, group_stats, ["group"]).select(
        *DOCUMENT_KEY,
        "n_shingles",
        "rows",
        F.col("first.doc_id").alias("component_id"),
        (F.struct(*DOCUMENT_KEY) == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each group in `near_duplicate_groups`."""
    keep_flags = (
        near_duplicate_groups(documents, scheme)
        .where("rows > 1")
        .select(*DOCUMENT_KEY, "kept")
    )
    keep_flags = materialize(keep_flags.distinct(), "verdicts")
    keyed_rows = select_keyed_texts(documents, F.struct("*").alias("row")).drop("text")
    singletons = left_join_texts(keyed_rows, keep_flags).where("kept IS NULL")
    return singletons.unionByName(
        inner_join_texts(keyed_rows, keep_flags.where("kept"))
    ).select("row.*")


def _compute_signatures(
    scheme: MinHashScheme, texts: list[bytes], rows: pa.RecordBatch
) -> Iterator[Columns]:
    shingles, offsets = Words.between_spaces(texts).shingle_sets(scheme.shingle_words)
    shingle_counts = np.diff(offsets)

    def select_metadata(mask: np.ndarray) -> Columns:
        return {
            **{name: rows[name].filter(mask) for name in DOCUMENT_KEY},
            "n_shingles": shingle_counts[mask],
        }

    yield {
        **select_metadata(shingle_counts > 0),
        **scheme.signatures(shingles, np.unique(offsets)),
    }
    # Empty shingle sets must not match each other, so use the document key as the fingerprint.
    empty_docs = select_metadata(shingle_counts == 0)
    keys = zip(*(empty_docs[name].to_pylist() for name in DOCUMENT_KEY))
    yield {**empty_docs, "fingerprint": [repr(key).encode() for key in keys]}
