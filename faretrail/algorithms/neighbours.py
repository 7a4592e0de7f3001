"""Exact k-nearest-neighbour search for low-dimensional vectors.

Space is partitioned into cells of bounded size by splitting oversized cells at quantiles, level by
level, as in a k-d tree. A point's own cell gives an upper bound on its search radius, and only cells
within that radius are then searched. The tree is a list of DataFrames, never collected to the driver.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join, top_n_per_key
from faretrail.scratch import checkpoint

FANOUT = 8
SPLIT_QUANTILE_ACCURACY = 200
QUERIES_PER_BLOCK = 256
# Prevents floating-point rounding from excluding a neighbour exactly on the search radius.
RADIUS_TOLERANCE = 1e-9


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 2048
) -> DataFrame:
    """Return the `k` nearest neighbours of each (id, vector) as `id`, `rank`, `neighbour` and Euclidean `distance`."""
    k_with_self = k + 1
    if cell_size < k_with_self:
        raise ValueError("A cell must be able to hold a point and its neighbours")
    points = checkpoint(points.toDF("id", "vector"))

    # Duplicate vectors share one query, and only k + 1 copies of each are needed as candidate neighbours.
    representatives = top_n_per_key(points, ["vector"], ["id"], k_with_self, "copy_no")
    candidates, levels = _assign_cells(representatives, dimensions, cell_size)
    queries = candidates.where("copy_no = 1")

    cell_queries = queries
    if levels:
        own_cell_matches = _search_cells(
            queries, candidates, k_with_self, cell_size
        ).groupBy("seeker")
        bounds = own_cell_matches.agg(
            F.expr(f"IF(count(*) = {k_with_self}, max(distance), NULL) AS bound")
        )
        bounded_queries = queries.join(bounds, F.expr("id = seeker")).selectExpr(
            "id",
            "vector",
            f"least(bound + {RADIUS_TOLERANCE}, reach) AS reach",
            "'' AS cell",
        )
        cell_queries = _find_cells_within_radius(bounded_queries, levels)

    matches = _search_cells(cell_queries, candidates, k_with_self, cell_size)
    nearest = (
        top_n_per_key(
            matches, ["seeker"], ["distance", "neighbour"], k_with_self, "place"
        )
        .groupBy("seeker")
        .agg(F.expr("sort_array(collect_list(struct(distance, neighbour))) AS nearest"))
        .join(queries.selectExpr("id AS seeker", "vector"), "seeker")
    )
    neighbours_sql = f"slice(filter(nearest, other -> other.neighbour <> id), 1, {k})"
    return (
        null_safe_join(points, nearest, ["vector"])
        .selectExpr("id", f"posexplode({neighbours_sql}) AS (place, other)")
        .selectExpr("id", "place + 1 AS rank", "other.neighbour", "other.distance")
    )


def _child_index_sql(coordinate: str) -> str:
    return f"array_size(filter(cuts, cut -> cut <= {coordinate}))"


def _assign_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf `cell`, and the splits at each tree level.

    A leaf may have too few points to bound a search, so each point also gets a fallback radius, `reach`:
    the bounding-box diagonal of its last oversized ancestor cell.
    """
    assigned = checkpoint(
        points.selectExpr("*", "'' AS cell", "double('inf') AS reach")
    )
    levels = []
    while not (
        splits := checkpoint(_splits(assigned, dimensions, cell_size))
    ).isEmpty():
        levels.append(splits)
        reassigned = null_safe_join(assigned, splits, ["cell"], "left").selectExpr(
            *points.columns,
            f"concat_ws('/', cell, {_child_index_sql('vector[axis]')}) AS cell",
            f"least(reach, diagonal + {RADIUS_TOLERANCE}) AS reach",
        )
        assigned = checkpoint(reassigned)
    return assigned, levels


def _splits(points: DataFrame, dimensions: int, cell_size: int) -> DataFrame:
    """For each oversized cell, return the `axis` with the highest variance and its split points, `cuts`."""
    fractions = ", ".join(str(i / FANOUT) for i in range(1, FANOUT))
    axis_stats_sql = ", ".join(
        f"""struct(
            max(vector[{axis}]) > min(vector[{axis}]) AS varies,
            stddev_pop(vector[{axis}]) AS spread,
            {axis} AS axis,
            min(vector[{axis}]) AS low,
            max(vector[{axis}]) AS high,
            percentile_approx(vector[{axis}], array({fractions}), {SPLIT_QUANTILE_ACCURACY}) AS quantiles)"""
        for axis in range(dimensions)
    )
    return (
        points.groupBy("cell")
        .agg(F.count("*").alias("points"), F.expr(f"array({axis_stats_sql}) AS axes"))
        .where(f"points > {cell_size}")
        .selectExpr("*", "array_max(axes) AS widest")
        .selectExpr(
            "*", "array_distinct(array_remove(widest.quantiles, widest.low)) AS cuts"
        )
        .selectExpr(
            "cell",
            "widest.axis",
            "IF(array_size(cuts) = 0, array(widest.high - (widest.high - widest.low) / 4), cuts) AS cuts",
            "sqrt(aggregate(axes, 0D, (total, axis) -> total + pow(axis.high - axis.low, 2))) AS diagonal",
        )
    )


def _find_cells_within_radius(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Traverse the tree, pruning by radius. `gaps` holds the per-axis distance from a query to its current cell."""
    children_sql = f"sequence({_child_index_sql('vector[axis] - reach')}, {_child_index_sql('vector[axis] + reach')})"
    axis_gap_sql = "greatest(gap, get(cuts, child - 1) - vector[axis], vector[axis] - get(cuts, child))"
    gaps_sql = f"transform(gaps, (gap, place) -> IF(place = axis, {axis_gap_sql}, gap)) AS gaps"
    queries = queries.selectExpr("*", "array_repeat(0D, array_size(vector)) AS gaps")
    for splits in levels:
        queries = (
            null_safe_join(queries, splits, ["cell"], "left")
            .selectExpr("*", f"explode_outer({children_sql}) AS child")
            .selectExpr(
                "id", "vector", "reach", "concat_ws('/', cell, child) AS cell", gaps_sql
            )
            .where(
                "sqrt(aggregate(gaps, 0D, (total, gap) -> total + gap * gap)) <= reach"
            )
        )
    return checkpoint(queries.drop("gaps"))


def build_salted_cell_groups(
    queries: DataFrame, candidates: DataFrame, group_size: int
) -> DataFrame:
    """Salt each cell's queries into groups of about `group_size`, and replicate its candidates to every group.

    The salt is in the `shift` column. Candidates have a null `reach`, which distinguishes them from queries.
    """
    salt_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / group_size).alias("shifts")
    )
    salted_queries = null_safe_join(queries, salt_counts, ["cell"]).selectExpr(
        "cell", "pmod(xxhash64(id), shifts) AS shift", "id", "vector", "reach"
    )
    replicated_candidates = null_safe_join(
        candidates, salt_counts, ["cell"]
    ).selectExpr("cell", "explode(sequence(0, shifts - 1)) AS shift", "id", "vector")
    return salted_queries.unionByName(replicated_candidates, allowMissingColumns=True)


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, group_size: int
) -> DataFrame:
    """For each query and cell, return up to `k` nearest candidates within the query's search radius."""
    block_size = QUERIES_PER_BLOCK

    def search_group(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["id"].to_numpy()
        radii = pdf["reach"].to_numpy()
        vectors = np.stack(pdf["vector"])
        candidate_idx = np.flatnonzero(np.isnan(radii))
        query_idx = np.flatnonzero(~np.isnan(radii))
        effective_k = min(k, len(candidate_idx))
        results = [
            pd.DataFrame(
                {"seeker": ids[:0], "neighbour": ids[:0], "distance": radii[:0]}
            )
        ]
        for start in range(0, len(query_idx) if effective_k else 0, block_size):
            block = query_idx[start : start + block_size]
            sq_distances = sum(
                np.subtract.outer(axis[block], axis[candidate_idx]) ** 2
                for axis in vectors.T
            )
            closest = np.argpartition(sq_distances, effective_k - 1, axis=1)[
                :, :effective_k
            ]
            distances = np.sqrt(np.take_along_axis(sq_distances, closest, axis=1))
            rows, cols = np.nonzero(distances <= radii[block, None])
            columns = (
                ids[block[rows]],
                ids[candidate_idx[closest[rows, cols]]],
                distances[rows, cols],
            )
            results.append(pd.DataFrame(dict(zip(results[0], columns, strict=True))))
        return pd.concat(results)

    groups = build_salted_cell_groups(queries, candidates, group_size).groupBy(
        "cell", "shift"
    )
    return groups.applyInPandas(
        search_group, "seeker bigint, neighbour bigint, distance double"
    )
