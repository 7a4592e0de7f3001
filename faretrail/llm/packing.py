"""Bin packing of documents into training sequences, splitting only those longer than a sequence.

The sum-of-squares heuristic places each piece so as to minimise the sum, over all gap sizes, of the
squared number of open sequences with that gap (remaining capacity). This keeps many different gap sizes
available, so most pieces find an exact fit (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006).
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.llm.arrays import from_lists, counts_to_offsets, concat_ranges
from faretrail.llm.tasks import Columns, map_groups, map_texts
from faretrail.llm.tokenizer import TOKEN_TYPE, TOKENIZER_BLOCK_BYTES, codec_for
from faretrail.scratch import materialize

# Sequences with more than this fraction of their capacity unused are repacked.
_UNDERFILL_THRESHOLD = 1 / 256


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (0-based), `start`, `length` and `tokens` (token ids as little-endian 32-bit
    integers). A null or empty text yields one piece containing only `end_id`. Every row is processed
    independently, including duplicates and rows with a null id.
    """

    def tokenize_batch(texts: list[bytes], rows: pa.RecordBatch) -> Iterator[Columns]:
        token_ids, offsets = from_lists(codec_for(tokenizer).encode(texts))
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        ids_with_eos = np.insert(token_ids, offsets[1:], end_id).astype(TOKEN_TYPE)
        yield {
            "doc_id": rows["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": lengths,
            "tokens": [
                ids_with_eos[start:end].tobytes()
                for start, end in pairwise(counts_to_offsets(lengths))
            ],
        }

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, piece int, start long, length long, tokens binary"
    return map_texts(texts, tokenize_batch, schema, TOKENIZER_BLOCK_BYTES)


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_size: int = 30_000
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence. `length` must be from 1 to `capacity`.

    Pieces are hash-partitioned into shards of about `shard_size` rows, and each shard is packed
    independently using only the lengths. Sharding wastes less than one sequence per shard. Sequence ids
    are unique but not consecutive.
    """
    indexed_pieces = pieces.drop("sequence_id", "offset").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    indexed_pieces = materialize(indexed_pieces, "pieces")
    shard = F.pmod(F.xxhash64("_row"), F.lit(indexed_pieces.count() // shard_size + 1))
    lengths = indexed_pieces.select(shard.alias("shard"), "_row", "length")
    schema = "_row long, sequence_id long, offset long"
    assignments = map_groups(
        lengths, ["shard"], ["_row"], partial(_pack_shards, capacity), schema
    )
    return indexed_pieces.join(assignments, "_row").drop("_row")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `tokens`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their sequence ids and offsets. Ties go to the smallest gap."""
    open_counts = np.zeros(capacity + 1, dtype=np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence_ids, offsets = np.empty((2, len(lengths)), dtype=np.int64)
    num_sequences = 0
    for piece_index, length in enumerate(lengths.tolist()):
        gaps = np.append(
            np.flatnonzero(open_counts[length:capacity]) + length, capacity
        )
        # Full and empty sequences are not open, so they do not contribute to the sum of squares.
        cost_increase = np.where(gaps > length, 2 * open_counts[gaps - length] + 1, 0)
        cost_decrease = np.where(gaps < capacity, 2 * open_counts[gaps] - 1, 0)
        gap = gaps[np.argmin(cost_increase - cost_decrease)]
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            open_counts[gap] -= 1
        sequences_by_gap[gap - length].append(sequence_id)
        open_counts[gap - length] += 1
        sequence_ids[piece_index], offsets[piece_index] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _pack_and_refine(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces longest first, then repack underfilled sequences until the sequence count stops decreasing."""
    sequence_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), dtype=np.int64)
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        new_sequence_ids, new_offsets = pack_sum_of_squares(lengths[pending], capacity)
        if new_sequence_ids.max() + 1 >= len(np.unique(sequence_ids[pending])):
            break
        sequence_ids[pending], offsets[pending] = (
            new_sequence_ids + sequence_ids.max() + 1,
            new_offsets,
        )
        gaps = capacity - np.bincount(new_sequence_ids, lengths[pending])
        pending = pending[gaps[new_sequence_ids] > capacity * _UNDERFILL_THRESHOLD]
    return np.unique(sequence_ids, return_inverse=True)[1], offsets


def _pack_shards(
    capacity: int, rows: pa.RecordBatch, shard_offsets: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(shard_offsets):
        shard = rows[start:end]
        sequence_ids, offsets = _pack_and_refine(shard["length"].to_numpy(), capacity)
        yield {
            "_row": shard["_row"],
            "sequence_id": shard["shard"].to_numpy() << 32 | sequence_ids,
            "offset": offsets,
        }
