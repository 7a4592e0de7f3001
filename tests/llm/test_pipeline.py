"""Test individual pipeline stages and the jobs that read a corpus directory on edge-case rows."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

import corpus_pipeline
from faretrail.llm import queries
from faretrail.llm.settings import SEQUENCE_TOKENS
from tests.building import records
from tests.llm.corpora import documents, labels, generate_text

CLEAN, JUNK = range(100), range(100, 120)
QUOTING, LONG, NULL, EMPTY = range(120, 124)
# Document 0 is duplicated, and one document has a null ID.
EXPECTED_ID_COUNTS = Counter([*range(124), 0, None])


@pytest.fixture(scope="module")
def texts():
    """Return synthetic texts by ID. QUOTING embeds 70 words of document 0 between two unique 100-word passages."""
    rng = random.Random(0)
    clean = [generate_text(rng, rng.randint(150, 400)) for _ in CLEAN]
    junk = [" | ".join(generate_text(rng, 100).split()) for _ in JUNK]
    quoting = " ".join(
        [generate_text(rng, 100), *clean[0].split()[20:90], generate_text(rng, 100)]
    )
    return dict(
        enumerate([*clean, *junk, quoting, generate_text(rng, 120_000), None, ""])
    ) | {None: generate_text(rng, 250)}


@pytest.fixture(scope="module")
def results(spark, texts, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    doc_ids = list(EXPECTED_ID_COUNTS.elements())
    languages = ["north" if doc_id in CLEAN else None for doc_id in doc_ids]
    documents(spark, map(texts.get, doc_ids), doc_ids, lang=languages).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = labels(
        spark, [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)]
    )
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    jobs = {
        "run": partial(corpus_pipeline.run, spark),
        "cleaned": partial(queries.texts_without_repeats, spark),
    }
    jobs |= {
        name: partial(stage, spark, docs_df) for name, stage in corpus_pipeline.STAGES
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(lambda job: records(job(corpus_dir)), job)
            for name, job in jobs.items()
        }


def count_doc_ids(future):
    return Counter(row["doc_id"] for row in future.result())


def test_language_id_drops_only_texts_without_letters(results):
    assert count_doc_ids(results["language_id"]) == EXPECTED_ID_COUNTS - Counter(
        [NULL, EMPTY]
    )


def test_quality_classifier_treats_null_as_empty_and_keeps_duplicates(results):
    id_counts = count_doc_ids(results["quality_classifier"])
    assert all(
        id_counts[doc_id] == EXPECTED_ID_COUNTS[doc_id] for doc_id in (*CLEAN, None)
    )
    assert id_counts.keys().isdisjoint(JUNK) and id_counts[NULL] == id_counts[EMPTY]


def test_near_dedup_drops_only_the_duplicate_row(results):
    assert count_doc_ids(results["minhash_near_dedup"]) == EXPECTED_ID_COUNTS - Counter(
        [0]
    )


@pytest.mark.parametrize("job", ["substring_dedup", "cleaned"])
def test_substring_dedup_removes_only_the_quoted_passage(results, texts, job):
    assert count_doc_ids(results[job]) == EXPECTED_ID_COUNTS
    rows = results[job].result()
    original_words = texts[QUOTING].split()
    changed = {
        row["doc_id"]: row["text"].split()
        for row in rows
        if row["text"] != texts[row["doc_id"]]
    }
    assert changed == {QUOTING: original_words[:100] + original_words[170:]}


def test_packing_keeps_all_rows_and_splits_only_the_long_text(results):
    pieces = results["best_fit_packing"].result()
    assert (
        Counter(piece["doc_id"] for piece in pieces if piece["piece"] == 0)
        == EXPECTED_ID_COUNTS
    )
    assert {piece["doc_id"] for piece in pieces if piece["length"] == 1} == {
        NULL,
        EMPTY,
    }
    assert {
        piece["doc_id"] for piece in pieces if piece["length"] == SEQUENCE_TOKENS
    } == {LONG}


def test_full_pipeline_packs_each_clean_document_once(results):
    id_counts = count_doc_ids(results["run"])
    assert all(id_counts[doc_id] == 1 for doc_id in (*CLEAN, None))
    assert id_counts.keys().isdisjoint([*JUNK, NULL, EMPTY])
