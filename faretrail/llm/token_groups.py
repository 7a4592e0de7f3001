"""Encode texts with two tokenizers and group the tokens between shared token boundaries.

Neither tokenizer merges across a space or newline that follows a visible character. Texts are split into
words at those positions, and a word is encoded and grouped only on a cache miss.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from faretrail.llm.arrays import (
    from_lists,
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from faretrail.llm.tokenizer import WordCache, read_tokenizer

# A token pair is packed as `a_id << ID_BITS | b_id`, and a posting as `pair << SLOT_BITS | text_index`.
ID_BITS = 20
SLOT_BITS = 15

# A link is packed as `posting << _POWER_BITS | log2(occurrence_count)`.
_POWER_BITS = 6
# A token code is the token id followed by two flag bits: belongs to tokenizer B, and is last on its side of a group.
_TOKEN_SEPARATORS = ",|,;"

_SPACE_PIECE = "▁"
_WORD_DELIMITERS = b" \n"
_MULTI_WORD_PATTERN = re.compile(rb"[^\x00- ][ \n]")
_UNICODE_SPACES = [
    *filter(str.isspace, map(chr, range(0x80, 0x10000))),
    "᠎",
    _SPACE_PIECE,
]
_UNICODE_SPACE_BYTES = [int.from_bytes(space.encode()) for space in _UNICODE_SPACES]
# Prepended before encoding to absorb the leading space that SentencePiece adds to a text.
_DUMMY_PREFIX = "x"
_WORDS_PER_CALL = 64
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer definition (A) and a SentencePiece model (B), in memory so executors need no files."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def read(
        cls, byte_level_file: str, sentence_piece_file: str, folder: str | None = None
    ) -> "TokenizerPair":
        """Load both tokenizer files from `folder`, which defaults to `TOKENIZER_DIR`."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        return cls(
            read_tokenizer(byte_level_file, folder),
            Path(folder, sentence_piece_file).read_bytes(),
        )


@dataclass(frozen=True)
class Alignments:
    """A block's per-text counts and `groups`, plus its sorted distinct `postings` and their counts in `links`."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.StringArray
    postings: np.ndarray
    links: np.ndarray


class Aligner:
    """Aligns the tokens that both tokenizers produce for a space-prefixed text, without special tokens."""

    def __init__(self, tokenizers: TokenizerPair):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(tokenizers.byte_level)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=tokenizers.sentence_piece)
        self._spellings = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(
            self._b
        )
        vocab_size = max(map(len, self._spellings))
        if not _has_word_pretokenizer(json.loads(tokenizers.byte_level)) or any(
            map(_MULTI_WORD_PATTERN.search, self._spellings[1])
        ):
            raise ValueError(
                "Only tokenizers whose tokens stay within a word can be aligned"
            )
        if vocab_size > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids")
        self._token_lengths = [
            np.array(list(map(len, table))) for table in self._spellings
        ]
        self._lead_lengths = [
            len(prefix_ids) for prefix_ids in self._after_lead_word("")
        ]
        self._notation = pa.array(
            f"{token_id}{separator}"
            for token_id in range(vocab_size)
            for separator in _TOKEN_SEPARATORS
        )
        self._cache = WordCache()

    def align(self, texts: list[bytes]) -> Alignments:
        """Align a block of texts. A text that is empty or fails to round-trip in either tokenizer gets no tokens."""
        words, text_offsets = _split_into_words(texts)
        counts = np.zeros((4, len(texts)), np.int64)
        serialized_slices = []
        postings = np.empty(0, np.int64)
        link_counts = np.empty(0, np.int64)
        slice_ids = np.cumsum(pc.binary_length(words).to_numpy()) // _SLICE_BYTES
        for start, end in pairwise(run_offsets(slice_ids)):
            dict_encoded = words[start:end].dictionary_encode()
            local_offsets = np.clip(text_offsets, start, end) - start
            codes, offsets = from_lists(self._codes_of(dict_encoded.dictionary))
            for total, per_word in zip(
                counts, _compute_word_stats(codes, offsets), strict=True
            ):
                total += np.diff(
                    counts_to_offsets(per_word[dict_encoded.indices.to_numpy()])[
                        local_offsets
                    ]
                )
            serialized_words = pc.binary_join(
                to_lists(self._notation.take(codes), offsets), ""
            )
            serialized_slices.append(
                pc.binary_join(
                    to_lists(
                        serialized_words.take(dict_encoded.indices), local_offsets
                    ),
                    "",
                )
            )

            links, link_offsets = from_lists(
                _build_word_links(codes, offsets).take(dict_encoded.indices)
            )
            links = (
                links
                | offsets_to_row_indices(link_offsets[local_offsets]) << _POWER_BITS
            )
            postings, link_counts = _sum_link_counts(
                np.concatenate(
                    [_encode_counts_as_powers(postings, link_counts)[0], links]
                )
            )

        *sizes, invalid_word_counts = counts
        is_valid = invalid_word_counts == 0
        groups = pc.ascii_rtrim(
            pc.binary_join_element_wise(
                *serialized_slices, pa.repeat("", len(texts)), ""
            ),
            ";",
        )
        if not is_valid.all():
            valid_mask = is_valid[postings & (1 << SLOT_BITS) - 1]
            groups = pc.if_else(is_valid, groups, "")
            postings = postings[valid_mask]
            link_counts = link_counts[valid_mask]
        # Arrow would otherwise keep the working memory of its largest block for the life of the process.
        pa.default_memory_pool().release_unused()
        return Alignments(
            *(size * is_valid for size in sizes), groups, postings, link_counts
        )

    def _codes_of(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        hit_indices, cached_codes = self._cache.find(distinct_words)
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_codes = self._encode(new_words.to_numpy(zero_copy_only=False).tolist())
        self._cache.add(new_words, new_codes)
        indices = np.empty(len(distinct_words), np.int64)
        indices[np.concatenate([hit_indices, miss_indices])] = np.arange(len(indices))
        return pa.concat_arrays([cached_codes, new_codes]).take(indices)

    def _encode(self, words: list[bytes]) -> pa.ListArray:
        """Return each word's token codes, ordered by group with A before B, or none if it fails to round-trip."""
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        # A word with trailing whitespace would merge with the next one, so it ends its batch.
        is_batch_end = ~_follows_visible_char(
            np.frombuffer(b"".join(words), np.uint8), np.cumsum(word_lengths)
        )
        is_batch_end[_WORDS_PER_CALL::_WORDS_PER_CALL] = True
        encoded = []
        for start, end in pairwise(
            [0, *np.flatnonzero(is_batch_end[:-1]) + 1, len(words)]
        ):
            if batch_ids := self._exact_ids(b"".join(words[start:end])):
                encoded.append(batch_ids)
            else:
                per_word_ids = list(map(self._exact_ids, words[start:end]))
                word_lengths[start:end] *= [ids is not None for ids in per_word_ids]
                encoded.extend(filter(None, per_word_ids))

        ids = [
            np.fromiter(chain.from_iterable(batch[side] for batch in encoded), np.int32)
            for side in (0, 1)
        ]
        ends = [
            np.cumsum(lengths[side_ids])
            for lengths, side_ids in zip(self._token_lengths, ids, strict=True)
        ]
        shared_ends = np.intersect1d(*ends, assume_unique=True)
        group_ids = np.searchsorted(shared_ends, np.concatenate(ends))
        is_b = np.arange(len(group_ids)) >= len(ids[0])
        codes = (
            np.concatenate(ids) << 2
            | is_b << 1
            | (shared_ends[group_ids] == np.concatenate(ends))
        )
        offsets = sum(
            np.searchsorted(side_ends, counts_to_offsets(word_lengths), side="right")
            for side_ends in ends
        )
        return to_lists(
            codes[np.argsort(group_ids, kind="stable")].astype(np.int32), offsets
        )

    def _exact_ids(self, data: bytes) -> list[list[int]] | None:
        """Return the token ids from both tokenizers, or None unless both decode back to exactly `data`."""
        ids_by_side = self._after_lead_word(data.decode(errors="replace"))
        ids_by_side = [
            ids[prefix_length:]
            for ids, prefix_length in zip(ids_by_side, self._lead_lengths, strict=True)
        ]
        decoded_by_side = (
            b"".join(map(table.__getitem__, ids))
            for table, ids in zip(self._spellings, ids_by_side, strict=True)
        )
        return (
            ids_by_side if all(decoded == data for decoded in decoded_by_side) else None
        )

    def _after_lead_word(self, text: str) -> tuple[list[int], list[int]]:
        [encoding] = self._a.encode_batch_fast(
            [_DUMMY_PREFIX + text], add_special_tokens=False
        )
        return encoding.ids, self._b.encode(_DUMMY_PREFIX + text)


@lru_cache(maxsize=1)
def aligner_for(tokenizers: TokenizerPair) -> Aligner:
    """Return the per-process aligner, so that its word cache is reused across tasks."""
    return Aligner(tokenizers)


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's raw bytes. Printable bytes map to themselves, the rest to code points from U+0100 up."""
    alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), start=256)
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return [
        token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_PIECE, " ").encode()
        )
        for token_id, piece in pieces
    ]


def _has_word_pretokenizer(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(token["special"] for token in definition["added_tokens"])
    )


def _follows_visible_char(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is neither whitespace nor a control character."""
    is_visible = data[positions - 1] > ord(" ")
    multibyte = np.flatnonzero(data[positions - 1] >= 0x80)
    last_bytes = sum(
        data.take(positions[multibyte] - lookback, mode="clip").astype(np.int32)
        << 8 * (lookback - 1)
        for lookback in (1, 2, 3)
    )
    is_visible[multibyte] = ~(
        np.isin(last_bytes, _UNICODE_SPACE_BYTES)
        | np.isin(last_bytes & 0xFFFF, _UNICODE_SPACE_BYTES)
    )
    return is_visible


def _split_into_words(texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words of all texts, including leading whitespace, and each text's offset into them."""
    joined = b" ".join([b"", *filter(None, texts)])
    text_offsets = counts_to_offsets([len(text) + bool(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    for delimiter in _WORD_DELIMITERS:
        positions = np.flatnonzero(data == delimiter)
        is_boundary[positions] = _follows_visible_char(data, positions)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)],
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _compute_word_stats(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's A and B token counts, its group count, and whether it failed to round-trip."""
    token_counts = np.diff(offsets)
    b_counts, group_counts = (
        np.diff(counts_to_offsets(codes & mask == mask)[offsets]) for mask in (2, 3)
    )
    return token_counts - b_counts, b_counts, group_counts, token_counts == 0


def _build_word_links(codes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each word's links. Repeated ids on one side of a group are pre-aggregated to limit the cross product."""
    side_indices = counts_to_offsets(codes & 1)
    keys = np.sort(side_indices[:-1] << ID_BITS | codes >> 2)
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    key_counts = np.diff(key_offsets)
    ids = keys & (1 << ID_BITS) - 1
    key_sides = keys >> ID_BITS
    side_starts = run_offsets(key_sides)

    a_indices = np.flatnonzero(key_sides & 1 == 0)
    b_sides = key_sides[a_indices] + 1
    pair_counts = np.diff(side_starts)[b_sides]
    a = np.repeat(a_indices, pair_counts)
    b = concat_ranges(side_starts[b_sides], pair_counts)
    links, link_offsets = _encode_counts_as_powers(
        (ids[a] << ID_BITS | ids[b]) << SLOT_BITS, key_counts[a] * key_counts[b]
    )
    word_starts = np.searchsorted(b_sides, side_indices[offsets])
    return to_lists(links, link_offsets[counts_to_offsets(pair_counts)[word_starts]])


def _encode_counts_as_powers(
    postings: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one link per set bit of each count, plus offsets. Links in this form can be summed with a plain sort."""
    popcounts = np.bitwise_count(counts)
    links = np.repeat(postings << _POWER_BITS, popcounts)
    offsets = counts_to_offsets(popcounts)
    repeated_indices = np.flatnonzero(counts > 1)
    positions = offsets[repeated_indices]
    remaining = counts[repeated_indices]
    while len(remaining):
        lowest_bit = remaining & -remaining
        links[positions] |= np.bitwise_count(lowest_bit - 1)
        positions = positions[remaining > lowest_bit] + 1
        remaining = (remaining - lowest_bit)[remaining > lowest_bit]
    return links, offsets


def _sum_link_counts(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    links.sort()
    postings = links >> _POWER_BITS
    starts = run_offsets(postings)
    return postings[starts[:-1]], np.diff(
        counts_to_offsets(1 << (links & (1 << _POWER_BITS) - 1))[starts]
    )
