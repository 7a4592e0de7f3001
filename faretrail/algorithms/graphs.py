"""Connected components, triangles and shortest paths over edge tables."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.scratch import LoopState, materialize, tidy_step

CHECKPOINT_INTERVAL = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column undirected edge list with the minimum node id in its component.

    Returns `node` and `component` for every node except each component's minimum. Large-star and
    small-star steps alternate until the edges form stars (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Long paths halve with every step, and no step collects a node's
    adjacency list, so high-degree nodes are safe.
    """
    links = edges.toDF("one", "other").where("one <> other")
    links = links.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    state = LoopState("links")
    links = state.replace(links.distinct())
    while not _is_star_forest(links):
        links = state.replace(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if it has one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lower, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = null_safe_join(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    return degrees.where("points_down = 1 AND links > 1").isEmpty()


def detours(edges: DataFrame) -> DataFrame:
    """For each directed edge, find all two-hop paths from its source to its target.

    The three columns of `edges` are id, source and target. The result has `direct`, `first` and
    `second` edge ids and the intermediate node `via`. Each edge is expanded from its lower-degree
    endpoint, which avoids a quadratic self-join on the edges of a high-degree node.
    """
    edges = edges.toDF("edge", "source", "target").where("source <> target")
    out_degrees = edges.groupBy("source").agg(F.count("*").alias("leaving"))
    in_degrees = edges.groupBy("target").agg(F.count("*").alias("entering"))
    oriented = null_safe_join(
        null_safe_join(edges, out_degrees, ["source"]), in_degrees, ["target"]
    ).selectExpr(
        "edge AS direct",
        "leaving <= entering AS forward",
        "IF(leaving <= entering, source, target) AS anchor",
        "IF(leaving <= entering, target, source) AS far",
    )
    neighbours = edges.selectExpr(
        "edge AS opening",
        "stack(2, true, source, target, false, target, source) AS (forward, anchor, via)",
    )
    wedges = oriented.join(neighbours, ["forward", "anchor"]).selectExpr(
        "*", "IF(forward, via, far) AS source", "IF(forward, far, via) AS target"
    )
    return wedges.join(edges, ["source", "target"]).selectExpr(
        "direct",
        "IF(forward, opening, edge) AS first",
        "IF(forward, edge, opening) AS second",
        "via",
    )


@tidy_step
def least_labels(
    initial_labels: DataFrame,
    key: Sequence[str],
    label_col: str,
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the minimum label for each key by iterative relaxation (Bellman-Ford style).

    `expand` propagates labels by one hop. It receives only the frontier, the labels that just improved.
    Iteration stops when the frontier is empty, so there is no limit on path length. The last key
    column is the node; the others identify an independent search and must not be changed by `expand`.

    Each iteration writes only the improved labels. These deltas are compacted periodically, and
    converged searches are materialized separately so that later iterations do not read them.
    """

    def merge_min(*dfs: DataFrame) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, dfs)
            .groupBy(*key)
            .agg(F.min(label_col).alias(label_col))
        )

    search_id = F.xxhash64(F.lit(0), *key[:-1])
    frontier = materialize(merge_min(initial_labels), "frontier")
    active_labels = [frontier]
    converged = []
    state = LoopState("labels")
    while not frontier.isEmpty():
        if len(active_labels) > CHECKPOINT_INTERVAL:
            merged = merge_min(*active_labels)
            active_ids = frontier.select(search_id.alias("ongoing")).distinct()
            converged.append(
                materialize(
                    merged.join(active_ids, search_id == F.col("ongoing"), "left_anti"),
                    "settled",
                )
            )
            active_labels = [
                state.replace(
                    merged.join(active_ids, search_id == F.col("ongoing"), "left_semi")
                )
            ]
        candidates = merge_min(expand(frontier))
        current = merge_min(*active_labels).withColumnRenamed(label_col, "known")
        improved = candidates.join(current, list(key), "left").where(
            f"known IS NULL OR {label_col} < known"
        )
        frontier = materialize(improved.drop("known"), "frontier")
        active_labels.append(frontier)
    return reduce(DataFrame.unionByName, converged, merge_min(*active_labels))
