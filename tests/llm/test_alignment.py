"""Test bitmaps against Python sets, and token alignment against whole-text encoding with brute-force link counts."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faretrail.llm import queries
from faretrail.llm.alignment import alignment_scores, build_link_index, parse_groups
from faretrail.llm.bitmaps import Bitmap, to_bit_planes
from faretrail.llm.settings import ALIGNED_TOKENIZER_FILES
from faretrail.llm.token_groups import ID_BITS, SLOT_BITS, TokenizerPair, aligner_for
from tests.building import records, tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0  　᠎▁�'.,7aé日。🙂",
    "  ",
    "the",
    "'s",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.read(*ALIGNED_TOKENIZER_FILES)


@pytest.fixture(scope="module")
def plain_groups(tokenizers):
    """Return a reference aligner that encodes a whole text with both tokenizers and groups tokens by byte offset."""
    a = Tokenizer.from_str(tokenizers.byte_level)
    b = SentencePieceProcessor(model_proto=tokenizers.sentence_piece)
    a.encode_special_tokens = True

    def piece_to_bytes(token_id):
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    piece_bytes = list(map(piece_to_bytes, range(b.get_piece_size())))

    def align_text(text):
        b_ids = b.encode(text or "")
        if (
            not text
            or b"".join(piece_bytes[b_id] for b_id in b_ids) != f" {text}".encode()
        ):
            return []
        encoding = a.encode(f" {text}", add_special_tokens=False)
        b_iter = iter(b_ids)
        groups = []
        byte_gap = 0
        for a_id, token in zip(encoding.ids, encoding.tokens, strict=True):
            if byte_gap == 0:
                groups.append(([], []))
            groups[-1][0].append(a_id)
            byte_gap += len(token)
            while byte_gap > 0:
                groups[-1][1].append(next(b_iter))
                byte_gap -= len(piece_bytes[groups[-1][1][-1]])
        return groups

    return align_text


def notation(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def plain_links(groups):
    return Counter(pair for group in groups for pair in product(*group))


def reference_scores(corpus):
    """Return counts and scores per document, and counts and a best-match flag per token pair."""
    links = list(map(plain_links, corpus))
    doc_freq = Counter(pair for doc_links in links for pair in doc_links)
    totals = Counter()
    max_freq = defaultdict(int)
    for doc_links in links:
        totals.update(doc_links)
    for (a_id, _), count in doc_freq.items():
        max_freq[a_id] = max(max_freq[a_id], count)
    scores = [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
            sum(
                link_count
                for pair, link_count in doc_links.items()
                if doc_freq[pair] == max_freq[pair[0]]
            ),
            sum(link_count * doc_freq[pair] for pair, link_count in doc_links.items()),
        )
        for groups, doc_links in zip(corpus, links, strict=True)
    ]
    return scores, sorted(
        (*pair, count, totals[pair], count == max_freq[pair[0]])
        for pair, count in doc_freq.items()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 200) | st.integers(0, 2**60)), max_size=4))
def test_bitmap_union_and_popcounts_match_sets_after_serialization(sets):
    serialized = [
        Bitmap.of(np.array(sorted(members), np.int64)).to_bytes() for members in sets
    ]
    merged = Bitmap.union(map(Bitmap.from_bytes, serialized))
    expected = sorted(set().union(*sets))
    assert merged.positions().tolist() == expected
    assert dict(zip(*merged.popcounts(5), strict=True)) == Counter(
        member >> 5 for member in expected
    )


def test_bit_planes_encode_binary_digits_and_dense_bitmaps_are_compact():
    planes = to_bit_planes(np.array([3, 4, 2**50]), np.array([1, 6, 9]))
    assert [plane.positions().tolist() for plane in planes] == [
        [3, 2**50],
        [4],
        [4],
        [2**50],
    ]
    assert len(Bitmap.of(np.arange(80_000) + 2**50).to_bytes()) < 11_500


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(
    tokenizers, plain_groups, texts
):
    aligned = aligner_for(tokenizers).align([text.encode() for text in texts])
    expected = list(map(plain_groups, texts))
    assert aligned.groups.to_pylist() == list(map(notation, expected))
    assert dict(zip(aligned.postings, aligned.links, strict=True)) == {
        (a_id << ID_BITS | b_id) << SLOT_BITS | slot: link_count
        for slot, groups in enumerate(expected)
        for (a_id, b_id), link_count in plain_links(groups).items()
    }


def test_counts_billion_link_group_without_enumerating_pairs(tokenizers, plain_groups):
    runs = [
        prefix + unit * 40_000
        for prefix in ("", "x", "-")
        for unit in ("ab", "er", "in", "==", "aaaa", "ha", "no")
    ]
    text = max(
        runs, key=lambda run: max(len(a) * len(b) for a, b in plain_groups(run[:400]))
    )
    expected = sum(len(a) * len(b) for a, b in plain_groups(text))
    assert (
        aligner_for(tokenizers).align([text.encode()]).links.sum() == expected > 10**9
    )


def test_counts_and_scores_match_brute_force_across_segments(
    spark, tokenizers, plain_groups
):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randrange(1, 120), lang)
        for lang in ("north", "south", "east")
        for _ in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "lost ▁ space",
        "a <|endoftext|> b </s>",
        generate_text(rng, 200_000),
        *[texts[0]] * 40,
        "end",
    ]
    ids = [*range(len(texts) - 3), 2**62, 2**62, None]
    docs_df = documents(spark, texts, ids).withColumns(
        dict.fromkeys(["segment", "slot", "groups"], F.lit("extra"))
    )
    index = build_link_index(docs_df.coalesce(3), tokenizers, segment_bytes=1)
    corpus = list(map(plain_groups, texts))
    scores, pairs = reference_scores(corpus)

    assert index.segments.count() > 2 and tuples(index.pair_counts()) == pairs
    columns = (
        "doc_id",
        "groups",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
    )
    expected = [
        (doc_id, notation(groups), *score)
        for doc_id, groups, score in zip(ids, corpus, scores, strict=True)
    ]
    assert Counter(tuples(alignment_scores(index), *columns)) == Counter(expected)

    top_pair = max(pairs, key=lambda row: row[2])[:2]
    scored_df = index.score(
        spark.createDataFrame(
            [(*top_pair, 1), (0, 0, None)], "a_id int, b_id int, times int"
        )
    )
    assert Counter(tuples(scored_df, "doc_id", "times")) == Counter(
        (doc_id, plain_links(groups)[top_pair])
        for doc_id, groups in zip(ids, corpus, strict=True)
    )
    parsed_df = (
        index.documents.where("doc_id IN (1, 90)")
        .orderBy("doc_id")
        .select(parse_groups(F.col("groups")))
    )
    assert [list(map(tuple, row[0])) for row in parsed_df.collect()] == [corpus[1], []]


def test_counts_all_documents_when_segment_capacity_is_exceeded(spark, tokenizers):
    count = (1 << SLOT_BITS) + 5000
    index = build_link_index(
        spark.range(count, numPartitions=1).selectExpr("id AS doc_id", "'the' AS text"),
        tokenizers,
    )
    assert tuples(
        alignment_scores(index).groupBy("n_links", "n_best", "count_sum").count()
    ) == [(1, 1, count, count)]


def test_query_matches_reference_scores_and_digests_on_sample_data(
    spark, sample_folder, plain_groups
):
    table = pd.read_parquet(f"{sample_folder}/documents.parquet")
    corpus = list(map(plain_groups, table.text))
    digests = [
        hashlib.sha256(notation(groups).encode()).hexdigest() if groups else ""
        for groups in corpus
    ]
    expected = zip(table.doc_id, reference_scores(corpus)[0], digests, strict=True)
    actual = tuples(queries.token_alignments(spark, sample_folder))
    assert actual == sorted(
        (doc_id, *score, digest) for doc_id, score, digest in expected
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="can be aligned"):
        aligner_for(TokenizerPair.read("word_bpe_49k.json", ALIGNED_TOKENIZER_FILES[1]))
