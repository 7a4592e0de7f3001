"""Batch encoding and decoding with a Hugging Face `tokenizers` definition file."""

import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from faretrail.llm.arrays import from_lists, counts_to_offsets, to_lists

# The word cache is scanned once per block, so blocks must be about this large to amortize the cost.
TOKENIZER_BLOCK_BYTES = 3 << 20
WORD_CACHE_BYTES = 32 << 20
TOKEN_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.int32())
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": _ID_LIST_TYPE})
_CACHE_PARTS = 32
_WORDS_PER_BATCH = 256
_SEPARATOR = b" \x01 "
# Pipeline stages known to process each word independently and to drop the spaces between words.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LETTER_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_SPLITS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _LETTER_SPLIT,
]
_BYTE_LEVEL_OPTIONS = {
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_END_OF_WORD_SUFFIX = "</w>"
# Matches UTF-8 letters from A to ÿ, optionally followed by one period or comma.
_PLAIN_WORD_PATTERN = r"^(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+[.,]?$"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition from `folder`, which defaults to `TOKENIZER_DIR`.

    Operators take the definition rather than a path, so executors do not need a copy of the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordCache:
    """Caches token ids by word, up to `WORD_CACHE_BYTES`. Stored in chunks to minimize copying on append."""

    def __init__(self) -> None:
        self._parts: list[pa.RecordBatch] = []

    @property
    def nbytes(self) -> int:
        return sum(part.nbytes for part in self._parts)

    def find(self, distinct_words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return the indices of the cache hits in `distinct_words`, and their token ids."""
        cached = pa.Table.from_batches(self._parts, _CACHE_SCHEMA)
        indices = pc.index_in(cached["word"], value_set=distinct_words)
        return (
            indices.drop_null().to_numpy(),
            cached["ids"].filter(indices.is_valid()).combine_chunks(),
        )

    def add(self, new_words: pa.BinaryArray, ids: pa.ListArray) -> None:
        part = pa.record_batch([new_words, ids], schema=_CACHE_SCHEMA)
        if self._parts and self._parts[-1].nbytes < WORD_CACHE_BYTES / _CACHE_PARTS:
            part = pa.concat_batches([self._parts.pop(), part])
        self._parts.append(part)
        # Words seen first tend to be the most frequent, so evict the newest entries when the cache is full.
        if self.nbytes > WORD_CACHE_BYTES:
            del self._parts[len(self._parts) * 3 // 4 :]


class _PlainWordEncoder:
    """Fast path for plain words that bypasses the library's normalization and splitting, which cost more than merging.

    For such words, those stages only lowercase the text and split off trailing punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        stages = [
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(**_BYTE_LEVEL_OPTIONS),
        ]
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(stages)
        vocabulary = self._bare.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True

    def encode(self, words: list[bytes]) -> pa.ListArray:
        text = b" ".join(words).decode().lower().replace(".", " .").replace(",", " ,")
        ids = np.array(self._bare.encode_batch_fast([text])[0].ids, dtype=np.int32)
        ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        return to_lists(
            ids, ends[counts_to_offsets([1 + (word[-1] in b".,") for word in words])]
        )


class TokenizerCodec:
    """Produces the same token ids as the library with special tokens, truncation and padding disabled."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._is_wordwise = _is_wordwise(config)
        self._plain_words = (
            _PlainWordEncoder(self._tokenizer)
            if _supports_plain_word_encoding(config)
            else None
        )
        self._separator_ids = self._library_ids(_SEPARATOR)
        self._cache = WordCache()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        ids = (
            self._encode_by_word(texts)
            if self._is_wordwise
            else self._encode_directly(texts)
        )
        # Arrow would otherwise keep the working memory of its largest block for the life of the process.
        pa.default_memory_pool().release_unused()
        return ids

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode token ids as the library does, keeping special tokens and skipping unknown ids."""
        if self._tokenizer.decoder is not None:
            decode = self._tokenizer.decode
            return pa.array(
                [decode(row.values.to_numpy().tolist(), False) for row in ids],
                pa.string(),
            )
        values, offsets = from_lists(ids)
        tokens = self._tokens.take(
            np.minimum(values.view(np.uint32), len(self._tokens) - 1)
        )
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_lists(tokens.drop_null(), offsets), " ")

    @cached_property
    def _tokens(self) -> pa.StringArray:
        """The id-to-token lookup table, with a trailing null for out-of-range ids."""
        max_id = max(self._tokenizer.get_vocab().values())
        return pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 2)), pa.string()
        )

    def _library_ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, dtype=np.int32)

    def _encode_directly(self, texts: list[bytes]) -> pa.ListArray:
        return pa.array(map(self._library_ids, texts), _ID_LIST_TYPE)

    def _encode_together(self, words: list[bytes]) -> pa.ListArray:
        """Encode words in one call and split on the separator id, or encode one by one if a word contains that id."""
        ids = self._library_ids(_SEPARATOR.join([b"", *words, b""]))
        separator_indices = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(separator_indices) != len(words) + 1:
            return self._encode_directly(words)
        return to_lists(
            np.delete(ids, separator_indices),
            separator_indices - np.arange(len(separator_indices)),
        )

    def _encode_by_word(self, texts: list[bytes]) -> pa.ListArray:
        """Encode only the uncached words, which is many times faster than encoding the full texts."""
        words = pc.split_pattern(pa.array(texts, pa.binary()), " ")
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _ids_of(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        hit_indices, cached_ids = self._cache.find(distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[hit_indices] = np.arange(len(hit_indices))
        new_words = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(hit_indices) + np.arange(len(new_words))

        new_ids = self._encode_words(new_words)
        self._cache.add(new_words, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._plain_words is None:
            return _encode_in_batches(self._encode_together, words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        other_ids = _encode_in_batches(self._encode_together, words.filter(~is_plain))
        plain_ids = _encode_in_batches(self._plain_words.encode, words.filter(is_plain))
        indices = (
            np.where(
                is_plain, len(other_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([other_ids, plain_ids]).take(indices)


def _encode_in_batches(
    encode: Callable[[list[bytes]], pa.ListArray], words: pa.BinaryArray
) -> pa.ListArray:
    batches = np.array_split(
        words.to_numpy(zero_copy_only=False), len(words) // _WORDS_PER_BATCH + 1
    )
    return pa.concat_arrays([encode(batch.tolist()) for batch in batches])


@lru_cache(maxsize=1)
def codec_for(definition: str) -> TokenizerCodec:
    """Return the per-process codec, so that its word cache is reused across tasks."""
    return TokenizerCodec(definition)


def _flatten_stages(stage: dict | None, children_key: str) -> list[dict]:
    return stage.get(children_key, [stage]) if stage else []


def _supports_plain_word_encoding(definition: dict) -> bool:
    """Return whether `_PlainWordEncoder` is guaranteed to match the library and each word's last token marks its end."""
    model = definition["model"]
    pre_tokenizer_stages = _flatten_stages(definition["pre_tokenizer"], "pretokenizers")
    return (
        _is_wordwise(definition)
        and {"type": "Lowercase"}
        in _flatten_stages(definition["normalizer"], "normalizers")
        and pre_tokenizer_stages
        == [_LETTER_SPLIT, {"type": "ByteLevel", **_BYTE_LEVEL_OPTIONS}]
        and all(
            token["content"].startswith("<") for token in definition["added_tokens"]
        )
        and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not model.get("ignore_merges")
        and all(
            symbol + _END_OF_WORD_SUFFIX in model["vocab"]
            for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
    )


def _is_wordwise(definition: dict) -> bool:
    """Return whether a text's ids are guaranteed to equal the concatenated ids of its space-separated words."""
    pre_tokenizer_stages = _flatten_stages(definition["pre_tokenizer"], "pretokenizers")
    return (
        all(
            stage in _WORDWISE_NORMALIZERS
            for stage in _flatten_stages(definition["normalizer"], "normalizers")
        )
        and any(stage in _SPACE_DROPPING_SPLITS for stage in pre_tokenizer_stages[:1])
        and all(stage["type"] == "ByteLevel" for stage in pre_tokenizer_stages[1:])
        and not any(" " in token["content"] for token in definition["added_tokens"])
    )
