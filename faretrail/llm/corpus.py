"""Helpers for keying documents, joining per-document metadata to texts, and drawing bounded training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import (
    first_per_key,
    null_safe_join,
    split_by_bloom_filter,
)

# Rows with the same id and text are the same document. Rows that share only the id are distinct documents.
DOCUMENT_KEY = ("doc_id", "text_hash")

_SAMPLE_HASH_RANGE = 1 << 53


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the document key, the text and any extra columns."""
    text = F.col("text").cast("string")
    return documents.select(
        F.col("doc_id").cast("long"), F.hash(text).alias("text_hash"), text, *extra_cols
    )


def inner_join_texts(texts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join `metadata` (one row per document) to the deduplicated texts. `metadata` is read twice."""
    candidates, _ = split_by_bloom_filter(texts, metadata, DOCUMENT_KEY)
    # Struct equality is null-safe for fields, and a single key lets the deduplication and join share a shuffle.
    join_key = F.struct(*DOCUMENT_KEY)
    deduplicated = first_per_key(
        candidates.withColumn("_key", join_key), ["_key"], DOCUMENT_KEY
    )
    return deduplicated.join(
        metadata.withColumn("_key", join_key).drop(*DOCUMENT_KEY), "_key"
    ).drop("_key")


def left_join_texts(texts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join `texts` to `metadata` on the document key. `metadata` is read twice.

    Texts make up most of the data and most have no metadata, so a Bloom filter lets those skip the shuffle.
    """
    candidates, unmatched = split_by_bloom_filter(texts, metadata, DOCUMENT_KEY)
    return null_safe_join(candidates, metadata, DOCUMENT_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, selected by the hash of a unique key."""
    sample_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_HASH_RANGE))
    # Downsample first so the final merge does not receive `limit` rows from every partition.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.where(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash, key)
        .limit(limit)
    )


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `limit` labelled documents. No text is shuffled.

    `labels` has `doc_id` and `label`. Only labels 0 and 1 are valid, and documents with both are excluded.
    """
    texts = select_keyed_texts(documents).drop("text_hash")
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).where("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    matched_labels = (
        label_ranges.where("label = highest")
        .drop("highest")
        .join(texts, "doc_id", "left_semi")
    )
    return texts.join(
        F.broadcast(bounded_sample(matched_labels, "doc_id", limit)), "doc_id"
    )
