"""Test the classifiers on held-out texts and against reference implementations."""

import math
import random
import re
import textwrap
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from faretrail.llm.arrays import counts_to_offsets
from faretrail.llm.block_max import BlockMaxIndex
from faretrail.llm.corpus import bounded_sample, labelled_sample
from faretrail.llm.language import train_language_profiles
from faretrail.llm.licenses import train_license_scanner, scan_licenses
from faretrail.llm.quality import ClassDensity, train_quality_model, text_statistics
from faretrail.llm.toxicity import LEANING_GAIN, LEANING_POWER, train_toxicity_model
from tests.building import records, tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    labels,
    generate_text,
)

# Synthetic insults, used with varying suffixes.
TOXIC_WORDS = ["grumpf", "zonkel", "blarg"]


def apply_to_texts(spark, column_fn, texts):
    results = documents(spark, texts).select(
        "doc_id", column_fn(F.col("text")).alias("result")
    )
    return [
        row["result"] for row in sorted(records(results), key=lambda row: row["doc_id"])
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        tuples(bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 40))
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 40 and samples[0] == samples[1]
    labels_df = labels(
        spark, [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (9, 1), (None, 0)]
    )
    assert tuples(labelled_sample(documents(spark, "abcd"), labels_df, 10)) == [
        (0, "a", 1)
    ]


def reference_ngram_profile(texts, size):
    padded = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    ranked = sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_identifies_languages_by_out_of_place_distance(spark):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 10
    train_texts, test_texts = (
        [generate_text(rng, size, language) for language in languages]
        for size in (80, 25)
    )
    profiles = train_language_profiles(
        documents(spark, [*train_texts, "?", None], lang=[*languages, None, "east"]),
        150,
        60,
    )
    predictions = apply_to_texts(
        spark,
        profiles.identify,
        [*test_texts, generate_text(rng, 100_000, "south"), "日本語", *EDGE_CASE_TEXTS],
    )

    for text, language, prediction in zip(test_texts, languages, predictions):
        lang_ranks = reference_ngram_profile(
            [doc for doc, lang in zip(train_texts, languages) if lang == language], 150
        )
        doc_ranks = reference_ngram_profile([text], 60)
        distance = sum(
            abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else 150
            for ngram, rank in doc_ranks.items()
        )
        assert prediction == {
            "language": language,
            "score": pytest.approx(1 - distance / (150 * len(doc_ranks))),
        }
    long_result, foreign_result, *edge_case_results = predictions[len(test_texts) :]
    assert (long_result["language"], foreign_result) == (
        "south",
        {"language": "east", "score": 0.0},
    )
    for text, prediction in zip(EDGE_CASE_TEXTS, edge_case_results, strict=True):
        assert (prediction["language"] == "und") == (
            not any(map(str.isalpha, text or ""))
        )


def generate_junk_text(rng):
    tokens = generate_text(rng, rng.randint(40, 300)).split()
    all_caps = "!! ".join(tokens).upper()
    repetitive = " ".join(word for word in tokens[:6] for _ in range(30))
    return rng.choice([" | ".join(tokens), all_caps, "$$$ ".join(tokens), repetitive])


def test_quality_model_is_accurate_on_held_out_texts(spark):
    rng = random.Random(2)
    targets = [int(rng.random() < 0.8) for _ in range(500)]
    texts = [
        (
            generate_text(rng, rng.randint(40, 600), rng.choice([*SYLLABLES]))
            if is_good
            else generate_junk_text(rng)
        )
        for is_good in targets
    ]
    model = train_quality_model(
        documents(spark, texts), labels(spark, enumerate(targets[:350]))
    )
    scores = np.array(
        apply_to_texts(
            spark,
            model.score,
            [*texts[350:], *EDGE_CASE_TEXTS, generate_text(rng, 100_000)],
        )
    )
    assert np.mean((scores[:150] >= 0.5) == targets[350:]) >= 0.98
    assert ((scores >= 0) & (scores <= 1)).all() and scores[150] == scores[151]


def test_text_statistics_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in ["so so", "so\nso\nso", *EDGE_CASE_TEXTS, "x", "A | b!"]
    ]
    assert np.array_equal(
        text_statistics(texts), np.vstack([text_statistics([text]) for text in texts])
    )


def reference_text_statistics(text):
    tokens = text.split()
    lines = [tuple(line.split()) for line in text.split("\n") if line.strip()]
    chars = "".join(tokens)
    trigrams = [
        tuple(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]

    def is_symbol(character):
        return not (character.isalnum() or character in ".,;:")

    ratios = [
        (sum(map(predicate, chars)), chars)
        for predicate in (str.isupper, str.isdigit, ".,;:".__contains__, is_symbol)
    ]
    word_predicates = (
        lambda word: len(word) <= 3,
        lambda word: not word[0].isalnum(),
        lambda word: is_symbol(word[-1]),
    )
    ratios += [(sum(map(predicate, tokens)), tokens) for predicate in word_predicates]
    ratios += [(sum(left == right for left, right in zip(tokens, tokens[1:])), tokens)]
    repetition_inputs = (tokens, tokens), (trigrams, tokens), (lines, lines)
    ratios += [
        (len(items) - len(set(items)), base) for items, base in repetition_inputs
    ]
    sizes = (
        len(tokens),
        len(chars) / max(len(tokens), 1),
        len(tokens) / max(len(lines), 1),
    )
    return [
        *map(math.log1p, sizes),
        *(math.asin(math.sqrt(count / (len(base) + 8))) for count, base in ratios),
    ]


def test_quality_scores_match_reference_discriminant_counting_duplicate_rows(spark):
    rng = random.Random(7)
    texts = [
        (
            generate_junk_text(rng)
            if i % 4 == 0
            else generate_text(rng, rng.randint(1, 200))
        )
        for i in range(120)
    ]
    ids = [*range(120), 0, 0, 1]
    targets = np.array([rng.random() < 0.6 for _ in texts], dtype=int)
    docs_df = documents(spark, [texts[doc_id] for doc_id in ids], ids)
    model = train_quality_model(
        docs_df, labels(spark, enumerate(targets.tolist())), pooling=0.3, shrinkage=0.2
    )

    features = np.array([reference_text_statistics(text) for text in [*texts, "", "x"]])
    classes = [features[ids][targets[ids] == label] for label in (0, 1)]
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled_cov = np.average(covariances, 0, [*map(len, classes)])
    variances = features[ids].var(axis=0) + 1e-6
    log_densities = []
    for samples, class_cov in zip(classes, covariances):
        blended_cov = 0.7 * class_cov + 0.3 * pooled_cov
        shrunk_cov = 0.8 * blended_cov + np.diag(
            0.2 * variances * np.mean(np.diag(blended_cov) / variances) + 1e-6
        )
        distances = [
            delta @ np.linalg.solve(shrunk_cov, delta)
            for delta in features - samples.mean(axis=0)
        ]
        log_densities.append(
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(shrunk_cov)[1] + distances) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert apply_to_texts(spark, model.score, [*texts, None, "x"]) == pytest.approx(
        expected, abs=1e-6
    )


def test_cholesky_log_density_matches_gaussian_formula():
    samples = np.random.default_rng(0).normal(size=(50, 4))
    mean = samples.mean(axis=0)
    covariance = np.cov(samples.T)
    mahalanobis = np.einsum(
        "ij,jk,ik->i", samples - mean, np.linalg.inv(covariance), samples - mean
    )
    expected = np.log(0.3) - (mahalanobis + np.log(np.linalg.det(covariance))) / 2
    assert ClassDensity.of(mean, covariance, 0.3).log_density(samples) == pytest.approx(
        expected
    )


def test_block_max_index_returns_exact_top_k_with_ties():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (900, 40)) * (rng.random((900, 40)) < 0.1) / 4
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex(
        terms,
        matrix[rows, terms],
        counts_to_offsets(np.bincount(rows, minlength=900)),
        40,
        block=8,
    )
    for query in matrix[:200]:
        scores = matrix @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row] > 0
        ]
        top_rows, top_scores = index.top(np.flatnonzero(query), query[query > 0], 7)
        assert (top_rows.tolist(), top_scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_toxicity_model_is_accurate_on_held_out_texts_and_cites_toxic_examples(spark):
    rng = random.Random(3)
    targets = [int(rng.random() < 0.2) for _ in range(600)]

    def make_text(is_toxic):
        tokens = generate_text(rng, rng.randint(60, 400)).split()
        for _ in range(is_toxic * rng.randint(2, 6)):
            tokens.insert(
                rng.randrange(len(tokens)),
                rng.choice(TOXIC_WORDS) + rng.choice(SYLLABLES["north"]),
            )
        return " ".join(tokens)

    texts = list(map(make_text, targets))
    model = train_toxicity_model(
        documents(spark, [*texts, None]),
        labels(spark, [*enumerate(targets[:400]), (600, 0)]),
    )
    predictions = apply_to_texts(
        spark,
        model.judge,
        [*texts[400:], generate_text(rng, 100_000), *EDGE_CASE_TEXTS],
    )
    scores = np.array([prediction["score"] for prediction in predictions])
    assert np.mean((scores[:200] >= 0.3) == targets[400:]) >= 0.98
    assert np.mean(np.square(scores[:200] - targets[400:])) < 0.02
    assert scores[200:].max() < 0.3 and predictions[201]["evidence"] == []
    assert all(
        prediction["score"] < 0.9
        or targets[prediction["evidence"][0]["example_id"]] == 1
        for prediction in predictions
    )


def test_neighbours_and_votes_match_full_vocabulary_tf_idf_reference(spark):
    rng = random.Random(6)
    texts = [
        generate_text(rng, rng.randint(20, 60)) + " ugh" * 3 * (doc_id % 8 == 0)
        for doc_id in range(460)
    ]
    targets = {doc_id: int(doc_id % 8 == 0) for doc_id in range(400)}
    # The first document appears three times but must count as a single training example.
    docs_df = documents(spark, [*texts, texts[0], texts[0]], [*range(460), 0, 0])
    model = train_toxicity_model(docs_df, labels(spark, targets.items()))
    assert len(model.space.leaning) == 1

    counts = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    vocabulary = set().union(*counts[:400])
    doc_freq = Counter(
        word
        for tf in [*counts, counts[0], counts[0]]
        for word in tf
        if word in vocabulary
    )

    def vectorize(tf):
        weights = {
            word: (1 + np.log(tf[word]))
            * (1 + np.log(463 / (1 + doc_freq.get(word, 1))))
            for word in tf
        }
        weights["ugh"] = weights.get("ugh", 0) * (
            1 + LEANING_GAIN * (50 / 51) ** LEANING_POWER
        )
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    vectors = list(map(vectorize, counts))
    *predictions, unrelated_result, foreign_result = apply_to_texts(
        spark, model.judge, [*texts[400:], "zzzz qqqq", "日本語の文"]
    )
    assert unrelated_result["evidence"] == foreign_result["evidence"] == []
    for query, prediction in zip(vectors[400:], predictions, strict=True):
        cosines = np.array(
            [
                sum(query[word] * candidate.get(word, 0) for word in query)
                for candidate in vectors[:400]
            ]
        )
        nearest = np.argsort(-cosines)[:7]
        weights = cosines[nearest] / (1.05 - cosines[nearest])
        vote = weights @ [targets[doc_id] for doc_id in nearest] / (weights.sum() + 1.4)
        assert prediction["score"] == pytest.approx(
            1 / (1 + np.exp(-model.slope * vote - model.intercept))
        )
        expected_evidence = [
            (doc_id, pytest.approx(cosines[doc_id]), targets[doc_id])
            for doc_id in nearest[:3]
        ]
        assert [
            tuple(example.values()) for example in prediction["evidence"]
        ] == expected_evidence


def test_learns_toxic_word_repeated_in_two_examples_but_not_incidental_shared_word(
    spark,
):
    rng = random.Random(5)

    def make_text(*extra_words):
        tokens = [*generate_text(rng, 150).split(), *extra_words]
        return " ".join(rng.sample(tokens, len(tokens)))

    common = [TOXIC_WORDS[0]] * 3
    rare = [TOXIC_WORDS[1]] * 3
    toxic = [
        *(make_text(*common) for _ in range(9)),
        make_text(*common, "tuesday"),
        *(make_text(*rare, "tuesday") for _ in range(2)),
    ]
    texts = [*toxic, *(make_text() for _ in range(100))]
    labels_df = labels(
        spark, [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    )
    model = train_toxicity_model(documents(spark, texts), labels_df)
    toxic_result, benign_result = apply_to_texts(
        spark, model.judge, [make_text(*rare), make_text("tuesday")]
    )
    assert toxic_result["score"] >= 0.3 > benign_result["score"]


@pytest.mark.parametrize(
    ("marks", "quality", "toxicity"),
    [([], 0.5, 0.0), ([0, 0], 0.25, 0.25), ([1, 1], 0.75, 0.75)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, marks, quality, toxicity
):
    docs_df = documents(spark, ["one text", "and another"])
    labels_df = labels(spark, enumerate(marks))
    assert apply_to_texts(
        spark, train_quality_model(docs_df, labels_df).score, ["any", None]
    ) == pytest.approx([quality] * 2)
    predictions = apply_to_texts(
        spark, train_toxicity_model(docs_df, labels_df).judge, ["any", None]
    )
    assert [prediction["score"] for prediction in predictions] == pytest.approx(
        [toxicity] * 2
    )


def test_detects_licenses_in_notices_unseen_in_training(spark):
    rng = random.Random(4)
    # The notices and copyright holders are synthetic test data.
    notices = {
        "You may use this under the MIT license, see the file COPYING.": "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software and "
        'associated documentation files (the "Software"),\nto deal in the Software without restriction.': "MIT",
        "Distributed under the Apache License 2.0": "Apache",
        "This library is covered by the GNU Lesser General Public License.": "LGPL",
        "This tool is covered by the GNU General Public License.": "GPL",
        "Photo by Someone, CC BY-NC 4.0.": "CC-BY-NC",
        "Photo by Someone, CC BY-SA 3.0.": "CC-BY-SA",
        "Photo by Someone, CC BY 4.0.": "CC-BY",
        "© 2020 Example Ltd. All rights reserved.": "proprietary",
        "Licensed under the Teapot Society License.": "unknown",
        "They lost their fishing license at MIT.": "unknown",
        "The general public has rights.": "unknown",
    }
    texts = [
        f"{generate_text(rng, 40)}\n{notice}\n\n{generate_text(rng, 30)}"
        for notice in notices
    ]
    unlicensed = [
        *(generate_text(rng, 80) for _ in range(100)),
        generate_text(rng, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark,
        [*texts, *unlicensed, "Released under the MIT License.\nAll rights reserved."],
    )
    *scans, multi_license_scan = sorted(
        records(scan_licenses(docs_df, train_license_scanner(docs_df))),
        key=lambda row: row["doc_id"],
    )

    assert [scan["license"] for scan in scans] == [
        *notices.values(),
        *["unknown"] * len(unlicensed),
    ]
    assert multi_license_scan["families"] == ["MIT", "proprietary"]
    for text, notice, scan in zip(texts[:9], notices, scans):
        (finding,) = scan["findings"]
        assert (
            text[finding["start"] : finding["end"]] == notice
            and finding["chance"] > 0.5
        )


def test_license_scanner_handles_multiple_licenses_negation_and_line_wrapping(spark):
    gpl_notice = "Licensed under the GNU General Public License, version 3."
    # The notices are synthetic test data.
    notices = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
        "Code is released under the MIT License. Data is licensed under CC BY-NC 4.0.": [
            "CC-BY-NC",
            "MIT",
        ],
        "License: MIT": ["MIT"],
        "This file is not released under the MIT License.": [],
        "It isn't under the GPL-3.0 but under the BSD License.": ["BSD"],
        "They chose between Oxford or MIT.": [],
        **{
            textwrap.fill(gpl_notice, width).replace("\n", eol): ["GPL"]
            for width in (9, 30)
            for eol in ("\n", "\r\n")
        },
    }
    docs_df = documents(spark, [*notices, *notices], [*range(len(notices))] * 2)
    scanner = train_license_scanner(docs_df)
    scans = records(scan_licenses(docs_df, scanner).orderBy("doc_id"))
    assert scans[::2] == scans[1::2] and [
        scan["families"] for scan in scans[::2]
    ] == list(notices.values())

    saturated_scanner = replace(
        scanner, weights=1000 * scanner.weights, biases=1000 * scanner.biases
    )
    assert (
        tuples(
            scan_licenses(docs_df.where("doc_id = 0"), saturated_scanner),
            "license",
            "chance",
        )
        == [("Apache", 1.0)] * 2
    )
