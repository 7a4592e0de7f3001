"""End-to-end tests for the corpus queries and pipeline on a directory of Parquet tables."""

import hashlib
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from faretrail.crosscheck import load_sql
from faretrail.llm import queries
from faretrail.llm.settings import TOKENIZER_FILE
from faretrail.llm.tokenizer import read_tokenizer
from tests.building import records, tuples
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpora import documents, apply_random_edits, labels, generate_text


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.largest_inner_products,
        queries.archived_pages,
        queries.infilling_digests,
    ],
)
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_tables_equal(
        query(spark, sample_folder), run_sql(sample_folder, load_sql(query.__name__))
    )


@pytest.mark.parametrize(
    ("query", "predicted", "label", "fold", "accuracy"),
    [
        (queries.document_languages, "lang_pred", "lang", (0, 5), 0.97),
        (queries.quality_scores, "predicted", "quality", (1, 3), 0.97),
        (queries.toxicity_scores, "predicted", "toxic", (2, 4), 0.93),
    ],
)
def test_classifiers_are_accurate_on_held_out_rows(
    spark, sample_folder, query, predicted, label, fold, accuracy
):
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{sample_folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_pdf = (
        query(spark, sample_folder)
        .toArrow()
        .to_pandas()
        .merge(docs_pdf)
        .merge(labels_pdf, how="left")
    )
    assert len(scored_pdf) == len(docs_pdf) and scored_pdf.score.between(0, 1).all()
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
        for doc_id in scored_pdf.doc_id
    ]
    eval_pdf = scored_pdf[scored_pdf.held_out & scored_pdf[label].notna()]
    assert (eval_pdf[predicted] == eval_pdf[label]).mean() >= accuracy


def test_token_digests_match_reference_tokenizer(spark, sample_folder):
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    texts = (
        pd.read_parquet(f"{sample_folder}/documents.parquet").set_index("doc_id").text
    )
    for row in records(queries.token_digests(spark, sample_folder)):
        ids = tokenizer.encode(texts.pop(row["doc_id"]), add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert [*row.values()][1:] == [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        ]
    assert texts.empty


def test_finds_nearest_neighbours_for_every_50th_embedding(spark, sample_folder):
    embeddings_pdf = pd.read_parquet(f"{sample_folder}/embeddings.parquet")
    ids = embeddings_pdf.vec_id.to_numpy()
    matrix = np.stack(embeddings_pdf.embedding).astype(float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (query_id, neighbour)
        for query_id, vector in zip(ids[ids % 50 == 0], unit_vectors[ids % 50 == 0])
        for neighbour in [
            vec_id
            for vec_id in ids[np.lexsort((ids, -unit_vectors @ vector))[:6]]
            if vec_id != query_id
        ][:5]
    }
    actual = set(
        tuples(queries.nearest_embeddings(spark, sample_folder), "query_id", "vec_id")
    )
    assert sorted(query_id for query_id, _ in actual) == sorted(
        query_id for query_id, _ in expected
    )
    assert len(actual & expected) >= 0.9 * len(expected)


def test_detects_all_sample_licenses_without_false_positives(spark, sample_folder):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
    }
    phrases |= {"MIT": "MIT License", "proprietary": "All rights reserved"}
    docs_pdf = pd.read_parquet(f"{sample_folder}/documents.parquet")
    assert tuples(
        queries.document_licenses(spark, sample_folder), "doc_id", "families"
    ) == sorted(
        (row.doc_id, [family for family in phrases if phrases[family] in row.text])
        for row in docs_pdf.itertuples()
    )


def test_packed_pieces_match_reference_token_ids_and_are_contiguous(
    spark, sample_folder
):
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    expected = []
    for row in pd.read_parquet(f"{sample_folder}/documents.parquet").itertuples():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (row.doc_id, start, zlib.crc32(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        ]
    pieces_pdf = (
        queries.packed_pieces(spark, sample_folder)
        .toArrow()
        .to_pandas()
        .sort_values("offset")
    )
    assert sorted(
        zip(pieces_pdf.doc_id, pieces_pdf.start, pieces_pdf.ids_crc32)
    ) == sorted(expected)
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces_pdf.offset + pieces_pdf.length
    ).all() and end_offsets.max() <= 4096


def test_empty_tables_give_empty_results(spark, sample_folder, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        spark.read.parquet(f"{sample_folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with ThreadPoolExecutor(max_workers=4) as pool:
        jobs = [*queries.QUERIES.values(), corpus_pipeline.run]
        assert (
            list(pool.map(lambda job: records(job(spark, str(tmp_path))), jobs))
            == [[]] * 14
        )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, rng.randint(150, 400)) for _ in range(100)]
    passage = " ".join(clean[0].split()[20:90])
    context = (generate_text(rng, 100), generate_text(rng, 100))
    texts = [
        *clean,
        f"{context[0]} {passage} {context[1]}",
        " ".join(apply_random_edits(rng, clean[1].split(" "), 1)),
        clean[2],
    ]
    texts += [
        *(" | ".join(generate_text(rng, 100).split()) for _ in range(20)),
        None,
        "12 34",
        "日本語の文",
    ]
    docs_df = documents(spark, texts, lang=["north"] * 123 + [None] * 3).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    labels_df = labels(
        spark,
        [
            *((doc_id, 1) for doc_id in range(90)),
            *((doc_id, 0) for doc_id in range(103, 118)),
        ],
    )
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark, stage_outputs[-1] if stage_outputs else docs_df, str(tmp_path)
        )
        plan = result_df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") <= 1 + plan.count(
            "Union"
        ), "A filter has copied a Python call"
        result_df.write.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert [
        {row["doc_id"] for row in records(result_df)} for result_df in stage_outputs
    ] == [set(range(count)) for count in (123, 103, 101, 101, 101)]
    assert all(result_df.dtypes == docs_df.dtypes for result_df in stage_outputs[:-1])
    (cleaned_row,), (piece,) = (
        records(result_df.where("doc_id = 100")) for result_df in stage_outputs[-2:]
    )
    assert (cleaned_row["text"], cleaned_row["n_chars"]) == (
        " ".join(context),
        len(" ".join(context)),
    )
    ids = (
        Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
        .encode(cleaned_row["text"], add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(piece["tokens"], "<u4").tolist() == [*ids, 1]
    assert piece["ids_crc32"] == zlib.crc32(piece["tokens"])
