"""Test encoding, decoding and sequence packing, using the tokenizers library as the reference."""

import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faretrail.llm import tokenizer
from faretrail.llm.chunk_encoding import chunk_bounds, decode_ids, encode_documents
from faretrail.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_sum_of_squares,
)
from faretrail.llm.settings import TOKENIZER_FILE
from tests.building import records, tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x01",
    " ",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "J̌",
    "<|endoftext|>",
    "a",
    "!",
    "7",
]


def tokenizer_definition(name):
    if name != "merges_across_spaces":
        return tokenizer.read_tokenizer(name)
    config = json.loads(tokenizer.read_tokenizer("byte_bpe_50k.json"))
    config["pre_tokenizer"]["use_regex"] = False
    return json.dumps(config)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_definition(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def codec():
    return tokenizer.TokenizerCodec(tokenizer_definition(TOKENIZER_FILE))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode([text.encode() for text in texts]).to_pylist() == expected


def test_plain_words_and_edge_cases_match_reference_tokenizer(codec, library):
    templates = ["{}", "{}.", "Ab{}c,", "ab{}", "ab.{}", "{}ab.,"]
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x400)
        for template in templates
    ]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode([text.encode() for text in texts]).to_pylist() == expected


def test_full_word_cache_does_not_change_token_ids(codec, library, monkeypatch):
    monkeypatch.setattr(tokenizer, "WORD_CACHE_BYTES", 2000)
    for text in (generate_text(random.Random(seed), 400) for seed in range(4)):
        assert codec.encode([text.encode()]).to_pylist() == [
            library.encode(text, add_special_tokens=False).ids
        ]


def test_word_cache_respects_size_limit_and_keeps_earliest_entries(monkeypatch):
    monkeypatch.setattr(tokenizer, "WORD_CACHE_BYTES", 2000)
    cache = tokenizer.WordCache()
    for i in range(500):
        cache.add(pa.array([b"word%d" % i]), pa.array([[i]], pa.list_(pa.int32())))
        assert cache.nbytes <= 2000
    hit_indices, ids = cache.find(
        pa.array([b"word7", b"stranger", b"word0", b"word300"])
    )
    assert dict(zip(hit_indices.tolist(), ids.to_pylist())) == {0: [7], 2: [0]}


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(random.Random(0), 3000, "east").encode()
    texts = [passage, b"", b"Something else first. " + passage]
    chunks = [[], [], []]
    for text_index, start, end in chunk_bounds(texts):
        chunks[text_index].append(texts[text_index][start:end].decode())
    assert ["".join(parts).encode() for parts in chunks] == texts
    assert len(chunks[0]) > 20 and chunks[0][-20:] == chunks[2][-20:]


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", "merges_across_spaces"]
)
def test_chunk_reuse_matches_reference_encoding_and_decoding(spark, name):
    rng = random.Random(1)
    shared_passages = [
        generate_text(rng, 900),
        generate_text(rng, 600, "east"),
        generate_text(rng, 500).replace(" ", ""),
    ]
    shared_passages += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=4000)),
        generate_text(rng, 500).replace(" ", "     "),
    ]
    texts = [
        generate_text(rng, 30)
        + rng.choice(shared_passages)[rng.randrange(900) :]
        + rng.choice(shared_passages)
        for _ in range(40)
    ]
    texts += [texts[0], generate_text(rng, 60_000), *EDGE_CASE_TEXTS]
    doc_ids = [*range(40), 0, *range(41, len(texts) - 1), None]

    encoded_df = encode_documents(
        documents(spark, texts, doc_ids), tokenizer_definition(name), round_trip=True
    )
    rows = records(
        encoded_df.withColumn(
            "again", decode_ids(F.col("ids"), tokenizer_definition(name))
        )
    )
    reference = Tokenizer.from_str(tokenizer_definition(name))
    texts_by_id = dict(zip(doc_ids, texts))
    assert Counter(row["doc_id"] for row in rows) == Counter(doc_ids)
    for row in rows:
        assert (
            row["ids"]
            == reference.encode(
                texts_by_id[row["doc_id"]] or "", add_special_tokens=False
            ).ids
        )
        assert (
            row["decoded"]
            == row["again"]
            == reference.decode(row["ids"], skip_special_tokens=False)
        )
    assert sum(row["reused_bytes"] for row in rows) > 0.6 * sum(
        len(text.encode()) for text in texts[:40]
    )


def test_decoding_skips_null_and_unknown_ids(spark, library):
    ids_df = spark.createDataFrame(
        [([320, None, -1, 10**6, 49407],), (None,)], "ids array<long>"
    )
    decoded_df = ids_df.select(
        decode_ids(F.col("ids"), tokenizer_definition(TOKENIZER_FILE))
    )
    assert tuples(decoded_df) == [
        ("",),
        (library.decode([320, 49407], skip_special_tokens=False),),
    ]


def test_each_placement_minimizes_sum_of_squares():
    capacity = 20
    lengths = np.random.default_rng(0).integers(1, 21, 300)
    gaps = []

    def compute_placement_cost(sequence_id, length):
        new_gaps = [*gaps, capacity]
        new_gaps[sequence_id] -= length
        return sum(
            count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < capacity
        )

    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(lengths, capacity)
    ):
        candidates = [i for i, gap in enumerate([*gaps, capacity]) if gap >= length]
        assert compute_placement_cost(sequence_id, length) == min(
            compute_placement_cost(i, length) for i in candidates
        )
        gaps += [capacity] * int(sequence_id == len(gaps))
        assert offset == capacity - gaps[sequence_id] <= capacity - length
        gaps[sequence_id] -= length


def test_packed_sequences_are_nearly_full_and_preserve_all_documents(spark, library):
    rng, capacity = random.Random(2), 256
    texts = [generate_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(1500)]
    texts += [
        "a " * (capacity - 1),
        "a " * capacity,
        generate_text(rng, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    pieces_df = tokenize_and_split(
        docs_df.union(docs_df.where("doc_id = 0")),
        tokenizer_definition(TOKENIZER_FILE),
        capacity,
        end_id=1,
    )
    packed_df = pack_pieces(pieces_df, capacity, shard_size=1000)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["tokens"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }

    expected = [
        [*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    packed_pieces = records(packed_df)
    for piece in packed_pieces:
        token_ids = sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        assert (
            token_ids.tolist() == expected[piece["doc_id"]][piece["start"] :][:capacity]
        )
    assert sorted(
        (piece["doc_id"], piece["piece"], piece["start"]) for piece in packed_pieces
    ) == sorted(
        (doc_id, start // capacity, start)
        for doc_id in [0, *range(len(texts))]
        for start in range(0, len(expected[doc_id]), capacity)
    )
    assert max(map(len, sequences.values())) == capacity
    assert (
        len(sequences) <= sum(piece["length"] for piece in packed_pieces) / capacity + 4
    )
