"""Test the distributed algorithms against brute-force results."""

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faretrail import scratch
from faretrail.algorithms import graphs, keys, neighbours, numbering, quantiles, ranges
from tests.building import configured, make_df, records, tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def bigint_columns(*names):
    return dict.fromkeys(names, "bigint")


def test_bucketed_table_groups_without_shuffle_and_leaves_no_catalog_entry(spark):
    bucketed_df = scratch.bucketed(
        spark.range(30).selectExpr("id % 3 AS remainder"), "remainders", "remainder", 2
    )
    counts_df = bucketed_df.groupBy("remainder").count()
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert tuples(counts_df) == [(0, 10), (1, 10), (2, 10)]
    assert spark.sql("SHOW TABLES LIKE 'faretrail_scratch_*'").isEmpty()


def test_first_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        bigint_columns("key", "place", "value"),
        [(1, 2, 5), (1, 1, None), (None, 1, 7), (None, 0, 8)],
    )
    assert tuples(keys.first_per_key(df, ["key"], ["place"])) == [
        (None, 0, 8),
        (1, 1, None),
    ]


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, bigint_columns("key"), [(1,), (None,), (2,)])
    right_df = make_df(spark, bigint_columns("key", "figure"), [(1, 10), (None, 20)])
    assert tuples(keys.null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 20),
        (1, 10),
        (2, None),
    ]


def test_ids_are_distinct_and_independent_of_partitioning(spark):
    df = spark.range(200_000).toDF("key")
    id_dfs = [
        numbering.assign_ids(df.repartition(num_partitions), ["key"], "id", above=41)
        for num_partitions in (1, 7)
    ]
    assert id_dfs[0].selectExpr("count(DISTINCT id)", "min(id) > 41").first() == (
        200_000,
        True,
    )
    assert id_dfs[0].exceptAll(id_dfs[1]).isEmpty()


def test_rows_are_numbered_consecutively_across_partitions(spark):
    values = Random(1).sample(range(10**6), 3000)
    df = make_df(
        spark,
        bigint_columns("group", "value"),
        [(value % 3 // 2, value) for value in values],
    )
    with configured(spark, NO_COALESCE_CONF):
        numbered_df = numbering.add_row_numbers(
            df, ["group", "value"], "number", above=10
        )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [row_number for _, _, row_number in tuples(numbered_df)] == list(
        range(11, 3011)
    )


def test_quantiles_are_exact(spark):
    rng = Random(2)
    groups = {
        size: [rng.choice([0.0, 1.5, rng.uniform(-9, 9)]) for _ in range(size)]
        for size in (1, 2, 11, 500)
    }
    df = make_df(
        spark,
        {"size": "int", "x": "double"},
        [(size, x) for size, xs in groups.items() for x in xs],
    )
    probabilities = {
        "least": 0.0,
        "p10": 0.1,
        "median": 0.5,
        "p90": 0.9,
        "greatest": 1.0,
    }
    for row in records(quantiles.exact_quantiles(df, ["size"], "x", probabilities)):
        values = groups[row["size"]]
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
        assert (row["value_count"], row["value_mean"]) == (
            len(values),
            pytest.approx(np.mean(values)),
        )


@pytest.mark.parametrize(("block", "barred"), [(10, None), (3, None), (4, "own")])
def test_range_min_join_matches_brute_force(spark, block, barred):
    rng = Random(3)
    candidates = [
        (rng.randrange(3), rng.randrange(-40, 40), value)
        for value in rng.sample(range(999), 90)
    ]
    probes = {
        (key, pos - rng.randrange(-5, 15), value) for key, pos, value in candidates
    } | {(9, 0, 0)}
    expected = []
    for key, start, probe_value in probes:
        in_range = [
            value
            for candidate_key, pos, value in candidates
            if candidate_key == key and start <= pos <= start + 10
        ]
        if allowed := [
            value for value in in_range if not barred or value != probe_value
        ]:
            expected.append((key, start, probe_value, min(allowed)))
    result_df = ranges.range_min_join(
        make_df(spark, bigint_columns("key", "start", "own"), probes),
        make_df(spark, bigint_columns("key", "at", "value"), candidates),
        ["key"],
        width=10,
        block=block,
        barred=barred,
    )
    assert tuples(result_df) == sorted(expected)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = Random(4).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, spoke) for spoke in range(400, 700)),
    ]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]
    expected = [(2, 1), (3, 1), *((node, 400) for node in range(401, 700))]
    expected += [(node, 1000) for node in range(1001, 1300)]
    assert (
        tuples(
            graphs.connected_components(make_df(spark, bigint_columns("a", "b"), edges))
        )
        == expected
    )


def test_detours_match_brute_force(spark):
    rng = Random(5)
    pairs = {(rng.randrange(14), rng.randrange(14)) for _ in range(50)}
    pairs |= {pair for spoke in range(14) for pair in [(0, spoke), (spoke, 0)]}
    edge_ids = {pair: edge_id for edge_id, pair in enumerate(sorted(pairs))}
    expected = [
        (edge_ids[a, c], edge_ids[a, b], edge_ids[b, c], b)
        for a, b, c in product(range(14), repeat=3)
        if len({a, b, c}) == 3 and {(a, c), (a, b), (b, c)} <= pairs
    ]
    edges_df = make_df(
        spark,
        bigint_columns("id", "a", "b"),
        [(edge_id, *pair) for pair, edge_id in edge_ids.items()],
    )
    assert tuples(graphs.detours(edges_df)) == sorted(expected)


def test_least_labels_prefers_lower_cost_over_fewer_hops(spark):
    edges_df = make_df(
        spark,
        bigint_columns("node", "onward", "toll"),
        [(0, 9, 50), (9, 1, 0), *((n, n + 1, 1) for n in range(9))],
    )

    def expand_frontier(labels_df):
        return labels_df.join(edges_df, "node").selectExpr(
            "onward AS node", "cost + toll AS cost"
        )

    source_df = make_df(spark, bigint_columns("node", "cost"), [(0, 0)])
    assert tuples(
        graphs.least_labels(source_df, ["node"], "cost", expand_frontier)
    ) == [(n, n) for n in range(10)]


def test_least_labels_writes_only_frontier_per_hop_and_skips_finished_searches(
    spark, monkeypatch
):
    star = [(100, 101 + n, 1) for n in range(500)]
    chain = [(n, n + 1, 1) for n in range(14)]
    edges_df = make_df(spark, bigint_columns("node", "onward", "toll"), star + chain)
    written_row_counts = []

    def expand_frontier(labels_df):
        return labels_df.join(edges_df, "node").selectExpr(
            "start", "onward AS node", "cost + toll AS cost"
        )

    def write_and_count(df, path, write=scratch._written):
        written_df = write(df, path)
        written_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "_written", write_and_count)
    sources_df = make_df(
        spark, bigint_columns("start", "node", "cost"), [(0, 0, 0), (100, 100, 0)]
    )
    assert (
        graphs.least_labels(
            sources_df, ["start", "node"], "cost", expand_frontier
        ).count()
        == 516
    )
    assert [count for count in written_row_counts if count > 15] == [501, 501, 516]


def test_cell_with_many_query_points_is_split_by_salting(spark):
    query_points_df = spark.range(5000).selectExpr(
        "'' AS cell", "id", "array(0D) AS vector", "1D AS reach"
    )
    groups = neighbours.build_salted_cell_groups(
        query_points_df, query_points_df.where("id < 20"), 100
    ).groupBy("cell", "shift")
    group_sizes = tuples(
        groups.agg(F.count("reach").alias("guests"), F.count("*").alias("rows")),
        "guests",
        "rows",
    )
    assert sum(query_count for query_count, _ in group_sizes) == 5000
    assert all(
        row_count == query_count + 20 < 170 for query_count, row_count in group_sizes
    )


def generate_skewed_points():
    """Generate a Gaussian cloud, a dense cluster, duplicate points, an axis-aligned line and two outliers."""
    rng = np.random.default_rng(6)
    line = np.zeros((80, 3))
    line[:, 1] = np.arange(80) ** 2 / 999
    dense_cluster = 1 + rng.normal(size=(100, 3)) / 1e7
    return np.vstack(
        [
            rng.normal(size=(400, 3)),
            dense_cluster,
            np.zeros((300, 3)),
            line,
            [[50, 0, 0], [-70, 9, 9]],
        ]
    )


@pytest.mark.parametrize(
    ("points", "cell_size"),
    [(generate_skewed_points(), 24), (generate_skewed_points(), 5000), (np.eye(3), 24)],
)
def test_nearest_neighbours_match_brute_force(spark, points, cell_size):
    points_df = make_df(
        spark, {"id": "bigint", "vector": "array<double>"}, enumerate(points.tolist())
    )
    actual = defaultdict(list)
    for point_id, rank, neighbour_id, distance in tuples(
        neighbours.nearest_neighbours(points_df, 3, 5, cell_size)
    ):
        assert distance == pytest.approx(
            np.linalg.norm(points[point_id] - points[neighbour_id]), abs=1e-12
        )
        assert rank == len(actual[point_id]) + 1
        actual[point_id].append((neighbour_id, distance))

    for point_id, vector in enumerate(points):
        expected_distances = np.sort(
            np.linalg.norm(np.delete(points, point_id, axis=0) - vector, axis=1)
        )[:5]
        assert [distance for _, distance in actual[point_id]] == pytest.approx(
            expected_distances, abs=1e-12
        )
        assert len(
            {neighbour_id for neighbour_id, _ in actual[point_id]} - {point_id}
        ) == len(expected_distances)
