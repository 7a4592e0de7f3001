"""BPE encoding that deduplicates text shared between documents so it is encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same chunks
wherever it appears. Chunks that occur more than once are encoded once, and their token ids are joined back
to the documents that contain them. A chunk boundary can fall inside a token, so the text around each
boundary is re-encoded until the result is consistent with the token ids on both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key, null_safe_join
from faretrail.llm.arrays import from_lists, mix64, counts_to_offsets, to_lists
from faretrail.llm.corpus import (
    DOCUMENT_KEY,
    left_join_texts,
    inner_join_texts,
    select_keyed_texts,
)
from faretrail.llm.tasks import Columns, map_texts, prepare_session
from faretrail.llm.tokenizer import (
    TOKEN_TYPE,
    TOKENIZER_BLOCK_BYTES,
    TokenizerCodec,
    codec_for,
)
from faretrail.scratch import materialize, tidy_step

MEAN_CHUNK_BYTES = 512
MIN_CHUNK_BYTES = 64

# A gear hash shifts by one bit per byte, so a 16-bit hash depends only on the last 16 bytes.
_HASH_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_TOKEN_ID_BYTES = TOKEN_TYPE.itemsize


def encode_documents(
    documents: DataFrame, tokenizer: str, round_trip: bool = False
) -> DataFrame:
    """Encode each full text into token ids using the given tokenizer definition.

    Returns `doc_id`, `ids` and `reused_bytes`, the total size of the document's shared chunks. With
    `round_trip`, the same pass also decodes the ids into a `decoded` column. Null and empty texts produce
    no ids. Each input row produces one output row, including duplicates and rows with a null id.
    """
    texts = select_keyed_texts(documents)
    schema = "doc_id long, ids array<int>, reused_bytes long" + (
        ", decoded string" if round_trip else ""
    )
    texts_with_chunks = left_join_texts(texts, _encoded_shared_chunks(texts, tokenizer))
    return map_texts(
        texts_with_chunks,
        partial(_assemble_documents, tokenizer, round_trip),
        schema,
        TOKENIZER_BLOCK_BYTES,
    )


@tidy_step
def _encoded_shared_chunks(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Encode the chunks that occur more than once and group them by document, omitting documents with none."""
    chunks = map_texts(
        texts,
        _fingerprint_chunks,
        "doc_id long, text_hash int, start int, end int, fingerprint binary",
    )
    chunks = materialize(chunks, "chunks")
    duplicates = chunks.groupBy("fingerprint").count().where("count > 1").drop("count")
    occurrences = materialize(
        null_safe_join(chunks, duplicates, ["fingerprint"], "left_semi").distinct(),
        "shared-chunks",
    )

    sources = _group_by_document(
        first_per_key(occurrences, ["fingerprint"], [*DOCUMENT_KEY, "start"]),
        "fingerprint",
    )
    sources = inner_join_texts(texts, materialize(sources, "chunk-sources"))
    schema = "fingerprint binary, ids binary"
    encoded = map_texts(
        sources, partial(_encode_chunks, tokenizer), schema, TOKENIZER_BLOCK_BYTES
    )
    return _group_by_document(
        null_safe_join(occurrences, encoded, ["fingerprint"]), "ids"
    )


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """Decode a column of token ids to text, including special tokens. Null and unknown ids are skipped."""
    prepare_session(SparkSession.active())

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec_for(tokenizer).decode(id_lists)

    return decode(F.coalesce(F.array_compact(ids.cast("array<int>")), F.array()))


def chunk_bounds(texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Return the (text index, start, end) of each chunk. Boundaries never split a UTF-8 character."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = counts_to_offsets([len(text) for text in texts])
    rolling_hash = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    cut_points = np.flatnonzero(rolling_hash < (1 << 16) // MEAN_CHUNK_BYTES)
    cut_points = cut_points[data[cut_points] & 0xC0 != 0x80]
    text_starts = offsets[np.searchsorted(offsets, cut_points, side="right") - 1]
    bounds = np.union1d(
        cut_points[cut_points - text_starts >= _HASH_WINDOW_BYTES], offsets
    )
    bounds = np.union1d(bounds[1:][np.diff(bounds) >= MIN_CHUNK_BYTES], offsets)
    text_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    return zip(
        text_indices.tolist(),
        (bounds[:-1] - offsets[text_indices]).tolist(),
        (bounds[1:] - offsets[text_indices]).tolist(),
    )


def _fingerprint_chunks(texts: list[bytes], rows: pa.RecordBatch) -> Iterator[Columns]:
    bounds = [
        (text_index, start, end)
        for text_index, start, end in chunk_bounds(texts)
        if end - start >= MIN_CHUNK_BYTES
    ]
    text_indices, starts, ends = np.array(bounds, dtype=np.int64).reshape(-1, 3).T
    fingerprints = [
        xxhash.xxh3_128_digest(texts[text_index][start:end])
        for text_index, start, end in bounds
    ]
    keys = {name: rows[name].take(text_indices) for name in DOCUMENT_KEY}
    yield {**keys, "start": starts, "end": ends, "fingerprint": fingerprints}


def _group_by_document(chunks: DataFrame, value_col: str) -> DataFrame:
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "end", value_col)))
    return chunks.groupBy(*DOCUMENT_KEY).agg(sorted_chunks.alias("chunks"))


def _encode_to_bytes(codec: TokenizerCodec, texts: list[bytes]) -> list[bytes]:
    """Encode each text and pack its token ids into bytes, which are fast to compare and splice."""
    ids, offsets = from_lists(codec.encode(texts))
    packed_ids = ids.astype(TOKEN_TYPE).tobytes()
    return [
        packed_ids[start:end]
        for start, end in pairwise((offsets * _TOKEN_ID_BYTES).tolist())
    ]


def _encode_chunks(
    tokenizer: str, texts: list[bytes], rows: pa.RecordBatch
) -> Iterator[Columns]:
    chunk_texts = {
        chunk["fingerprint"]: text[chunk["start"] : chunk["end"]]
        for text, chunks in zip(texts, rows["chunks"].to_pylist())
        for chunk in chunks
    }
    yield {
        "fingerprint": list(chunk_texts),
        "ids": _encode_to_bytes(codec_for(tokenizer), list(chunk_texts.values())),
    }


@dataclass
class _TextSpan:
    """A span of text and its token ids when encoded in isolation. `ids` is None until the span is encoded."""

    text: bytes
    ids: bytes | None = None

    def margins(self) -> tuple[bytes, bytes] | None:
        """Return the span's head and tail, or None if they would overlap.

        Each covers the possibly truncated word at its edge plus one complete word.
        """
        head_end = self.text.find(b" ", self.text.find(b" ") + 2)
        tail_start = self.text.rfind(b" ", 0, max(self.text.rfind(b" ") - 1, 0))
        return (
            (self.text[:head_end], self.text[tail_start:])
            if 0 < head_end <= tail_start
            else None
        )


def _parts(text: bytes, chunks: list[dict]) -> list[_TextSpan]:
    """Split a text into its already encoded shared chunks and the unencoded spans between them."""
    spans, position = [], 0
    for chunk in chunks:
        spans += [
            _TextSpan(text[position : chunk["start"]]),
            _TextSpan(text[chunk["start"] : chunk["end"]], chunk["ids"]),
        ]
        position = chunk["end"]
    spans = [span for span in [*spans, _TextSpan(text[position:])] if span.text]
    return _merge_at_invalid_boundaries(
        spans,
        [bool(left.margins() and right.margins()) for left, right in pairwise(spans)],
    )


def _merge_at_invalid_boundaries(
    spans: list[_TextSpan], valid_flags: list[bool]
) -> list[_TextSpan]:
    """Merge the spans on either side of each invalid boundary so they are encoded together."""
    merged = spans[:1]
    for span, is_valid in zip(spans[1:], valid_flags):
        merged.append(span if is_valid else _TextSpan(merged.pop().text + span.text))
    return merged


def _texts_to_encode(spans: list[_TextSpan]) -> Iterator[bytes]:
    """Yield the text of each unencoded span, then each boundary's left tail, right head and their concatenation."""
    yield from (span.text for span in spans if span.ids is None)
    for left, right in pairwise(spans):
        tail, head = left.margins()[1], right.margins()[0]
        yield from (tail, head, tail + head)


def _is_valid_boundary(
    left: _TextSpan, right: _TextSpan, tail: bytes, head: bytes, combined: bytes
) -> bool:
    """Check whether `combined`, the ids of the tail and head encoded together, can replace their separate ids.

    A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is. It is therefore
    enough that `combined` starts and ends with the tokens that the left and right spans have at those positions.
    """
    is_aligned = left.ids.endswith(tail) and right.ids.startswith(head)
    return (
        bool(tail and head)
        and is_aligned
        and combined[:_TOKEN_ID_BYTES] == tail[:_TOKEN_ID_BYTES]
        and combined[-_TOKEN_ID_BYTES:] == head[-_TOKEN_ID_BYTES:]
    )


def _splice_token_ids(
    spans: list[_TextSpan], boundaries: list[tuple[bytes, bytes, bytes]]
) -> bytes:
    spliced, skip_bytes = [], 0
    for span, (tail, head, combined) in zip(spans, [*boundaries, (b"", b"", b"")]):
        spliced += [span.ids[skip_bytes : len(span.ids) - len(tail)], combined]
        skip_bytes = len(head)
    return b"".join(spliced)


def _repair_boundaries(
    codec: TokenizerCodec, documents: list[list[_TextSpan]]
) -> list[bytes]:
    """Return each document's token ids, merging and re-encoding spans until all remaining boundaries are valid."""
    results = [b""] * len(documents)
    pending = dict(enumerate(documents))
    while pending:
        encodings = iter(
            _encode_to_bytes(
                codec,
                [
                    text
                    for spans in pending.values()
                    for text in _texts_to_encode(spans)
                ],
            )
        )
        to_retry = {}
        for doc_index, spans in pending.items():
            spans = [
                span if span.ids is not None else _TextSpan(span.text, next(encodings))
                for span in spans
            ]
            boundaries = [
                (next(encodings), next(encodings), next(encodings)) for _ in spans[1:]
            ]
            valid_flags = [
                _is_valid_boundary(*span_pair, *boundary)
                for span_pair, boundary in zip(pairwise(spans), boundaries)
            ]
            if all(valid_flags):
                results[doc_index] = _splice_token_ids(spans, boundaries)
            else:
                to_retry[doc_index] = _merge_at_invalid_boundaries(spans, valid_flags)
        pending = to_retry
    return results


def _assemble_documents(
    tokenizer: str, round_trip: bool, texts: list[bytes], rows: pa.RecordBatch
) -> Iterator[Columns]:
    codec = codec_for(tokenizer)
    shared_chunks = [chunks or [] for chunks in rows["chunks"].to_pylist()]
    encoded = _repair_boundaries(codec, list(map(_parts, texts, shared_chunks)))
    flat_ids = np.frombuffer(b"".join(encoded), TOKEN_TYPE).astype(np.int32)
    ids = to_lists(
        flat_ids,
        counts_to_offsets(
            [len(packed_ids) // _TOKEN_ID_BYTES for packed_ids in encoded]
        ),
    )
    reused_bytes = [
        sum(chunk["end"] - chunk["start"] for chunk in chunks)
        for chunks in shared_chunks
    ]
    columns = {"doc_id": rows["doc_id"], "ids": ids, "reused_bytes": reused_bytes}
    yield {**columns, "decoded": codec.decode(ids)} if round_trip else columns
