"""Test near-duplicate detection and substring deduplication against brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pytest

from faretrail.llm import similar_sets
from faretrail.llm.arrays import SpanHasher, from_binary
from faretrail.llm.minhash import MinHashScheme, hamming_distance
from faretrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from faretrail.llm.substrings import remove_repeats
from tests.building import records, tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    shingles,
    split_words,
    words,
)


def generate_duplicate_texts(rng):
    base = words(rng, 150)
    boilerplate = words(rng, 120)
    edit_chain = [words(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    variants = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(120)]
    padded = [boilerplate + words(rng, rng.randint(5, 40)) for _ in range(40)]
    long_doc = words(rng, 90_000)
    texts = [
        " ".join(tokens)
        for tokens in [
            *variants,
            *edit_chain,
            *padded,
            long_doc,
            apply_random_edits(rng, long_doc, 300),
        ]
    ]
    texts += [
        "One two",
        "one\t TWO\n",
        "two one",
        "Élan vital",
        "élan vital",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_members", [1024, 8])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_members):
    texts = generate_duplicate_texts(random.Random(1))
    shingle_sets = [shingles(split_words(text)) for text in texts]
    component_ids = brute_force_components(shingle_sets, Fraction(85, 100))
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinHashScheme(threshold=0.85), block_members
    )
    assert tuples(
        groups_df, "doc_id", "n_shingles", "component_id", "kept", "rows"
    ) == [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            root,
            root == doc_id,
            component_ids.count(root),
        )
        for doc_id, root in enumerate(component_ids)
    ]


def test_tile_rows_scale_linearly_for_groups_with_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(4)
    link_tiles = similar_sets._link_tiles
    tile_row_counts = []
    boilerplate = words(rng, 160)
    bodies = [words(rng, 30) for _ in range(2)]

    def spy_link_tiles(tiles, key, test_for):
        tile_row_counts.append(tiles.count() * ("shingles" in tiles.columns))
        return link_tiles(tiles, key, test_for)

    monkeypatch.setattr(similar_sets, "_link_tiles", spy_link_tiles)
    texts = [
        " ".join([*boilerplate, *bodies[doc_id % 2], f"w{doc_id}"])
        for doc_id in range(900)
    ]
    groups_df = near_duplicate_groups(documents(spark, texts), block_members=32)
    assert tuples(groups_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 2) for doc_id in range(900)
    ]
    assert sum(tile_row_counts) == 2 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    tokens = [f"w{i}" for i in range(104)]
    at_threshold = " ".join(tokens[:84])
    below_threshold = " ".join(tokens[21:])
    texts = [
        " ".join(tokens),
        at_threshold,
        below_threshold,
        "twice",
        "twice",
        "same id",
        None,
        None,
        None,
        "no id",
    ]
    docs_df = documents(spark, texts, [1, 2, 3, 4, 4, 4, 5, 5, 6, None])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert tuples(deduplicated_df, "doc_id", "text") == [
        (None, "no id"),
        (1, texts[0]),
        (3, below_threshold),
        (4, "same id"),
        (4, "twice"),
        (5, None),
        (6, None),
    ]


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarities(similarity):
    scheme = MinHashScheme()
    set_size = 500
    num_pairs = 300
    shift = round(set_size * (1 - similarity) / (1 + similarity))
    pools = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, set_size + shift), dtype=np.uint64
    )
    left, right = (
        from_binary(
            scheme.signatures(sets.ravel(), np.arange(num_pairs + 1) * set_size)[
                "sketch"
            ],
            np.uint64,
        )
        for sets in (pools[:, :set_size], pools[:, shift:])
    )
    estimates = scheme.estimate(hamming_distance(left, right))
    assert estimates.mean() == pytest.approx(similarity, abs=0.006)
    assert estimates.std() < 0.08 * np.sqrt(1 - similarity)
    assert scheme.may_be_similar(left, right).all()
    assert not scheme.may_be_similar(left, right[::-1]).any()


def test_lsh_banding_meets_target_false_negative_rate():
    num_bands, band_width = MinHashScheme(threshold=0.85).banding
    assert (
        (1 - 0.85**band_width) ** num_bands
        <= 1e-6
        < (1 - 0.85 ** (band_width + 1)) ** (256 // (band_width + 1))
    )
    with pytest.raises(ValueError, match="cannot find"):
        MinHashScheme(threshold=0.1, samples=8)


def test_span_hashes_do_not_collide_on_thue_morse_sequences():
    thue_morse = (np.bitwise_count(np.arange(8192)) % 2 + 97).astype(np.uint8)
    for size in (2**power for power in range(1, 13)):
        assert (
            len(
                set(
                    SpanHasher(thue_morse)(
                        np.array([0, size]), np.array([size, 2 * size])
                    )
                )
            )
            == 2
        )


def reference_remaining_words(texts, min_words):
    """Return each text's words after removing duplicate windows and near-duplicate paragraphs by brute force."""
    removed_positions = set()
    seen_windows = set()
    paragraphs = []
    for doc_id, text in enumerate(texts):
        tokens, line_start = split_words(text), 0
        for start in range(len(tokens) - min_words + 1):
            if (window := tuple(tokens[start : start + min_words])) in seen_windows:
                removed_positions.update(
                    (doc_id, position) for position in range(start, start + min_words)
                )
            seen_windows.add(window)
        for line in map(split_words, (text or "").split("\n")):
            if len(line) >= 20:
                paragraphs.append(
                    (doc_id, range(line_start, line_start + len(line)), shingles(line))
                )
            line_start += len(line)
    for index, root in enumerate(
        brute_force_components(
            [shingle_set for *_, shingle_set in paragraphs], Fraction(4, 5)
        )
    ):
        if root != index:
            removed_positions.update(
                (paragraphs[index][0], position) for position in paragraphs[index][1]
            )
    return [
        [
            word
            for position, word in enumerate(split_words(text))
            if (doc_id, position) not in removed_positions
        ]
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("min_words", "block_members"), [(50, 1024), (20, 8)])
def test_remove_repeats_matches_brute_force(spark, min_words, block_members):
    rng = random.Random(2)
    shared_passages = [
        words(rng, size)
        for size in (19, 25, min_words - 1, min_words, min_words + 1, 75, 90, 200)
    ]

    def generate_line():
        passage = rng.choice(shared_passages)
        filler = words(rng, rng.randint(0, 90))
        insert_at = rng.randint(0, len(filler))
        with_passage = (
            filler[:insert_at] + passage[rng.choice([0, 0, 7]) :] + filler[insert_at:]
        )
        return " ".join(
            rng.choice(
                [
                    filler,
                    filler,
                    with_passage,
                    apply_random_edits(rng, passage, rng.randint(0, 3)),
                ]
            )
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 5))) for _ in range(120)
    ]
    texts += [
        "ha " * 300,
        "tick tock " * 90,
        " ".join(words(rng, 90_000) + shared_passages[5]),
        *EDGE_CASE_TEXTS,
    ]
    cleaned_rows = records(
        remove_repeats(documents(spark, texts), min_words, block_members=block_members)
    )
    cleaned_rows.sort(key=lambda row: row["original"]["doc_id"])
    for text, expected, row in zip(
        texts, reference_remaining_words(texts, min_words), cleaned_rows, strict=True
    ):
        assert split_words(row["text"]) == expected
        assert row["removed_words"] == len(split_words(text)) - len(expected)
        assert row["removed_words"] or row["text"] == text


def test_remove_repeats_preserves_whitespace_and_records_source_doc_id(spark):
    rng = random.Random(3)
    tokens = words(rng, 80)
    passage = " ".join(tokens)
    near_duplicate = " ".join([*tokens[:40], "changed", *tokens[41:]])
    suffix = " ".join(words(rng, 40))
    texts = [
        passage,
        passage,
        f" Größe {passage} {suffix}\n",
        f"Head\n{near_duplicate}\nFoot",
        passage,
    ]
    cleaned_df = remove_repeats(documents(spark, texts, [7, 7, 8, 9, 10]))
    assert tuples(
        cleaned_df.selectExpr("original.doc_id", "text", "inline_outer(removals)")
    ) == [
        (7, passage, None, None, None, None),
        (7, passage, None, None, None, None),
        (8, f" Größe {suffix}\n", 1, 81, "passage", 7),
        (9, "Head\nFoot", 1, 81, "paragraph", 7),
        (10, "", 0, 80, "passage", 7),
    ]
