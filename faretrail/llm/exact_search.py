"""Exact top-k inner product search using term-at-a-time scoring over an inverted index.

Queries are partitioned into blocks and candidates into shards, and each task processes one (block, shard)
pair. It builds an inverted index of the shard, scatter-adds each term's weighted postings into a dense score
array, and selects each query's top k with a partial sort. The per-shard results are then merged. Nothing is
broadcast or collected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key, top_n_per_key
from faretrail.llm.arrays import from_lists, offsets_to_row_indices, run_offsets
from faretrail.llm.tasks import Columns, map_cogroups
from faretrail.scratch import materialize

_INT64_INFO = np.iinfo(np.int64)
# Number of queries per score array, kept small so the array stays in the CPU cache.
_QUERY_BATCH_SIZE = 16

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize `id` and dense `vector` rows into sparse `id`, `terms` and `weights` rows using floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = F.col("vector").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    dense = vectors.where(is_finite).select(
        "id", F.transform(vector, lambda x: F.floor(x * scale)).alias("dense")
    )
    return dense.select(
        "id",
        F.array_compact(
            F.transform("dense", lambda weight, term: F.when(weight != 0, term))
        ).alias("terms"),
        F.array_remove("dense", 0).alias("weights"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    query_block: int = 8192,
    shard_size: int = 8192,
) -> DataFrame:
    """Return `query_id`, `rank`, `id` and `score` for each query's top `count` candidates, excluding its own id.

    Both inputs have an `id`, distinct integer `terms` and matching integer `weights`. Ties are broken by
    the smaller id, and rows with no terms in common score 0. Scores are clamped to the int64 range. Rows
    with a null are dropped, and duplicate ids keep only the first row ordered by `terms` and `weights`.
    """
    queries = _deduplicate_by_id(queries)
    candidates = _deduplicate_by_id(candidates)
    num_blocks = queries.count() // query_block + 1
    num_shards = candidates.count() // shard_size + 1

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    shard_results = map_cogroups(
        queries.select(
            "*",
            hash_bucket(num_blocks).alias("block"),
            explode_buckets(num_shards).alias("shard"),
        ),
        candidates.select(
            "*",
            explode_buckets(num_blocks).alias("block"),
            hash_bucket(num_shards).alias("shard"),
        ),
        ["block", "shard"],
        partial(_search_shard, count),
        "query_id long, id long, score long",
    )
    ranked = top_n_per_key(
        shard_results, ["query_id"], [F.desc("score"), "id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "id", "score")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("id").cast("long"),
        *(F.col(name).cast("array<long>") for name in ("terms", "weights"))
    )
    return materialize(
        first_per_key(typed_df.dropna(), ["id"], ["terms", "weights"]), "sparse-rows"
    )


def _build_postings(batch: pa.RecordBatch, dtype: type) -> Postings:
    """Map each term to its row indices and weights. Lists covering most rows are stored dense for a faster scatter."""
    terms, offsets = from_lists(batch["terms"])
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    row_indices = offsets_to_row_indices(offsets)[order]
    weights = from_lists(batch["weights"])[0][order].astype(dtype)
    postings = {}
    for start, end in pairwise(run_offsets(terms)):
        term_rows = row_indices[start:end]
        term_weights = weights[start:end]
        if 2 * len(term_rows) > len(batch):
            dense_weights = np.zeros(len(batch), dtype)
            dense_weights[term_rows] = term_weights
            term_rows = slice(None)
            term_weights = dense_weights
        postings[terms[start]] = term_rows, term_weights
    return postings


def _max_norm(batch: pa.RecordBatch) -> float:
    weights, offsets = from_lists(batch["weights"])
    return np.sqrt(
        np.bincount(
            offsets_to_row_indices(offsets), np.square(weights, dtype=float), 1
        ).max()
    )


def _search_shard(
    count: int, queries: pa.RecordBatch, shard: pa.RecordBatch
) -> Iterator[Columns]:
    # The product of the norms bounds every partial sum, so use it to pick an integer type that cannot overflow.
    score_bound = _max_norm(queries) * _max_norm(shard)
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    shard = shard.sort_by("id")
    candidate_ids = shard["id"].to_numpy()
    postings = _build_postings(shard, dtype)

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        scores = np.zeros((len(batch), len(candidate_ids)), dtype)
        for term, (query_rows, query_weights) in _build_postings(batch, dtype).items():
            if term in postings:
                shard_rows, shard_weights = postings[term]
                both_sparse = isinstance(query_rows, np.ndarray) and isinstance(
                    shard_rows, np.ndarray
                )
                scores[
                    query_rows[:, None] if both_sparse else query_rows, shard_rows
                ] += np.outer(query_weights, shard_weights)
        if dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        query_ids = batch["id"].to_numpy()
        top_indices = [_top_k_indices(row, count + 1) for row in scores]
        rows = np.repeat(np.arange(len(batch)), len(top_indices[0]))
        cols = np.concatenate(top_indices)
        is_not_self = candidate_ids[cols] != query_ids[rows]
        rows, cols = rows[is_not_self], cols[is_not_self]
        yield {
            "query_id": query_ids[rows],
            "id": candidate_ids[cols],
            "score": scores[rows, cols],
        }


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the unsorted indices of the `count` highest scores, breaking ties by lowest index."""
    kth = max(len(scores) - count, 0)
    threshold = np.partition(scores, kth)[kth]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:count]
