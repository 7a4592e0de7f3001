"""Test exact and approximate vector search against brute-force references."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from faretrail.llm import graph_search, neighbour_graph
from faretrail.llm.exact_search import quantize_vectors, top_inner_products
from faretrail.llm.graph_search import (
    recall,
    search_brute_force,
    search_graph,
    search_with_target_recall,
)
from faretrail.llm.neighbour_graph import build_graph
from tests.building import configured, make_df, records, tuples

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]


def vectors(spark, rows):
    schema = {
        "id": "bigint",
        "vector": "array<double>",
        "score": "string",
        "block": "string",
        "terms": "string",
    }
    return make_df(spark, schema, rows)


@pytest.mark.parametrize(
    ("density", "magnitude"), [(0.1, 2), (0.9, 2), (0.9, 1e5), (0.5, 1e12)]
)
def test_tiled_top_inner_products_match_brute_force(spark, density, magnitude):
    rng = np.random.default_rng(0)
    matrix = rng.uniform(-magnitude, magnitude, (200, 12)) * (
        rng.random((200, 12)) < density
    )
    matrix[100:160] = matrix[5]
    edge_cases = [
        *enumerate(INVALID_VECTORS, 200),
        (None, [1.0]),
        (5, matrix[5].tolist()),
    ]
    quantized_df = quantize_vectors(
        vectors(spark, [*enumerate(matrix.tolist()), *edge_cases]), scale=2
    )
    actual_df = top_inner_products(
        quantized_df.where("id % 5 = 0"), quantized_df, 6, query_block=25, shard_size=70
    )

    weights = np.floor(2 * matrix).astype(np.int64).astype(object)
    scores = (weights @ weights.T).clip(-(2**63), 2**63 - 1)
    assert tuples(actual_df) == [
        (query_id, rank, neighbour, scores[query_id, neighbour])
        for query_id in range(0, 200, 5)
        for rank, neighbour in enumerate(
            sorted({*range(200)} - {query_id}, key=lambda i: (-scores[query_id, i], i))[
                :6
            ],
            1,
        )
    ]


def test_searches_return_all_candidates_when_fewer_than_k(spark):
    vectors_df = vectors(
        spark,
        [
            *enumerate([[1.0, 0.0], [-2.0], [3.0, 4.0], [0.0, 0.0], *INVALID_VECTORS]),
            (2, [3.0, 4.0]),
        ],
    )
    quantized_df = quantize_vectors(vectors_df, scale=1)
    assert tuples(
        top_inner_products(quantized_df.where("id = 0"), quantized_df, 5)
    ) == [(0, 1, 2, 3), (0, 2, 3, 0), (0, 3, 1, -2)]
    nearest_df = search_graph(
        build_graph(vectors_df), vectors_df.where("id IN (0, 3, 4)"), 5
    )
    assert tuples(nearest_df) == [(0, 1, 2, 0.6), (0, 2, 1, -1.0)]


def test_graph_search_meets_target_recall_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    unindexed_vectors = rng.normal(size=(50, 24))
    matrix[1::3] = matrix[1]
    query_vectors = {
        **{i: matrix[i] for i in range(0, 3000, 20)},
        **dict(enumerate(unindexed_vectors, 5000)),
    }
    graph = build_graph(
        vectors(spark, enumerate(matrix.tolist())),
        degree=12,
        leaf_size=64,
        block_size=500,
    )
    queries_df = vectors(
        spark,
        [(query_id, vector.tolist()) for query_id, vector in query_vectors.items()],
    )
    actual_df = search_graph(graph, queries_df, 5, beam=48)

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = {
        query_id: (unit_vectors * vector).sum(axis=1) / np.linalg.norm(vector)
        for query_id, vector in query_vectors.items()
    }
    expected = [
        (query_id, int(neighbour))
        for query_id in query_vectors
        for neighbour in [
            i
            for i in np.argsort(-cosines[query_id], kind="stable")[:6]
            if i != query_id
        ][:5]
    ]
    expected_df = make_df(spark, {"query_id": "bigint", "id": "bigint"}, expected)
    assert tuples(
        search_brute_force(graph, queries_df, 5).select("query_id", "id")
    ) == tuples(expected_df)
    assert recall(actual_df, expected_df.where("query_id < 5000")) >= 0.95
    assert recall(actual_df, expected_df.where("query_id >= 5000")) >= 0.9

    rows = sorted(
        records(actual_df), key=lambda row: (row["query_id"], -row["score"], row["id"])
    )
    assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5] * len(query_vectors)
    assert all(
        row["score"] == pytest.approx(cosines[row["query_id"]][row["id"]], abs=1e-14)
        for row in rows
    )
    assert max(len(node["neighbours"]) for node in records(graph.nodes)) <= 24


def test_low_recall_widens_beam_or_falls_back_to_exact_search(spark, caplog):
    matrix = np.random.default_rng(2).normal(size=(1000, 64))
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    graph = build_graph(
        vectors_df, degree=5, leaf_size=32, max_passes=1, block_size=400
    )
    queries_df = vectors_df.where("id % 20 = 0")

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (query_id, neighbour)
        for query_id in range(0, 1000, 20)
        for neighbour in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }

    fallback = search_with_target_recall(
        graph, queries_df, 5, min_recall=0.97, probes=40, beam=12, max_beam=12
    )
    assert (
        fallback.beam is None
        and set(tuples(fallback.rows.select("query_id", "id"))) == expected
    )
    assert "A beam of 12 has a recall of only" in caplog.text

    widened = search_with_target_recall(
        graph, queries_df, 5, min_recall=0.97, probes=40, beam=12
    )
    assert widened.beam > 12 and widened.recall >= 0.97
    assert len(
        expected.intersection(tuples(widened.rows.select("query_id", "id")))
    ) >= 0.95 * len(expected)


def test_hop_shuffles_only_requests_and_tolerates_bucket_count_mismatch(
    spark, monkeypatch
):
    vectors_df = vectors(
        spark, enumerate(np.random.default_rng(3).normal(size=(300, 4)).tolist())
    )
    graph = build_graph(vectors_df, degree=8, max_passes=0, block_size=50)
    queries_df = vectors_df.where("id % 30 = 0")
    original_visit, hop_dfs = graph_search._visit, []
    with monkeypatch.context() as patch:
        patch.setattr(
            graph_search,
            "_visit",
            lambda *args: hop_dfs.append(original_visit(*args)) or hop_dfs[-1],
        )
        actual = tuples(search_graph(graph, queries_df, 3))

    for plan in (
        hop_df._jdf.queryExecution().executedPlan().toString() for hop_df in hop_dfs
    ):
        assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
        assert plan.index("Union") < plan.index("Exchange") < plan.index("frontier")
    assert hop_dfs and actual == tuples(
        search_brute_force(replace(graph, buckets=graph.buckets + 1), queries_df, 3)
    )


def test_adjacency_lists_merge_in_one_shuffle_when_a_hub_spans_batches(spark):
    rng = np.random.default_rng(4)
    rows = [
        (
            node,
            rng.choice(30, 4, replace=False).tolist(),
            (rng.integers(-4, 5, 4) / 4).tolist(),
            i > 0,
        )
        for node, count in ((-1, 1), (0, 60), (1, 2), (2, 5))
        for i in range(count)
    ]
    adjacency_df = spark.createDataFrame(
        rows, "id long, neighbours array<long>, scores array<float>, is_new boolean"
    )
    merged_df = neighbour_graph._select_top_edges(adjacency_df, 6)
    assert (
        merged_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )

    edges_by_node = {}
    for node, neighbours, scores, is_new in rows:
        for neighbour, score in zip(neighbours, scores):
            max_score, was_new = edges_by_node.setdefault(node, {}).get(
                neighbour, (score, True)
            )
            edges_by_node[node][neighbour] = max(max_score, score), was_new and is_new
    expected = [
        (node, neighbour, *edges[neighbour], rank)
        for node, edges in edges_by_node.items()
        for rank, neighbour in enumerate(
            sorted(edges, key=lambda dst: (-edges[dst][0], dst))[:6], 1
        )
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert tuples(neighbour_graph._explode_edges(merged_df)) == sorted(expected)


def test_mutual_edge_is_duplicated_only_if_incoming_is_new_and_outgoing_is_not(spark):
    rows = [
        (1, [2, 3, 4, 5], [0.9, 0.8, 0.7, 0.6], [True, False, False, True]),
        (2, [1], [0.9], [True]),
        (3, [1], [0.8], [False]),
        (4, [1], [0.7], [True]),
        (6, [], [], []),
    ]
    edges_df = neighbour_graph._add_reverse_edges(
        spark.createDataFrame(rows, neighbour_graph._ADJACENCY_SCHEMA), 4
    )
    forward_edges = [
        (node, *edge)
        for node, neighbours, _, new_flags in rows
        for edge in zip(neighbours, new_flags)
    ]
    assert tuples(edges_df, "id", "neighbour", "is_new") == sorted(
        [*forward_edges, (1, 4, True), (5, 1, True)]
    )


@pytest.mark.parametrize("others", [[], [(2, [0.0, 1.0])]], ids=["alone", "pair"])
def test_build_graph_ignores_invalid_and_duplicate_rows(spark, others):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1.0, 1.0]),
        *enumerate(INVALID_VECTORS, 3),
        *others,
    ]
    nodes_df = build_graph(vectors(spark, rows), degree=1).nodes
    assert tuples(nodes_df, "id", "neighbours") == (
        [(1, [2]), (2, [1])] if others else [(1, [])]
    )


@pytest.mark.parametrize(
    ("beam", "expected"),
    [([], [1, 2, 3]), ([-2.0], [1, 2, 3]), ([-1.0, 0.0], [1, 2]), ([-2.0, -2.0], [])],
    ids=["empty", "with room", "tie with the last", "out of reach"],
)
def test_block_search_returns_only_nodes_that_can_enter_the_beam(spark, beam, expected):
    rows = [(1, 0, [1.0, 0.0], [2]), (2, 0, [0.0, 1.0], []), (3, 0, [-1.0, 0.0], [1])]
    nodes_df = spark.createDataFrame(
        rows, "id long, block long, vector array<double>, neighbours array<long>"
    )
    graph = neighbour_graph.NeighbourGraph(nodes_df, blocks=1, buckets=1)
    search_state_df = spark.createDataFrame(
        [(7, [1.0, 0.0], [(distance, 9, []) for distance in beam], [1, 2, 3, 3, 8])],
        f"query_id long, vector array<double>, found {graph_search._CANDIDATES_TYPE}, frontier array<long>",
    )
    requests_df = graph_search._build_requests(graph, search_state_df, width=2)
    responses_df = graph_search._visit(
        graph, requests_df, partial(graph_search._search_block, 3, 0)
    )
    assert tuples(responses_df.select("found.id")) == [(expected,)]
