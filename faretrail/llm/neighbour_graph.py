"""Approximate k-nearest-neighbour graph construction for cosine similarity, using NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour too. Each pass joins every
node's forward and reverse neighbours to their vectors, compares them pairwise, and keeps the top edges
per node (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction", 2011). A pass shuffles
at most 2 * degree half-precision vectors per node, regardless of table size. Edges are proposed, merged
and stored as adjacency lists, because one Spark row per edge would cost far more than scoring the edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key, null_safe_join, top_n_per_key
from faretrail.llm import arrays
from faretrail.llm.tasks import Columns, map_batches, map_groups
from faretrail.scratch import LoopState, bucketed, materialize

_ADJACENCY_SCHEMA = (
    "id long, neighbours array<long>, scores array<float>, are_new array<boolean>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph whose `nodes` have `id`, `block`, the original `vector`, and forward and reverse `neighbours`.

    The table is bucketed by `block` into `buckets` buckets, so searches can read it without a shuffle.
    """

    nodes: DataFrame
    blocks: int
    buckets: int


class _Links(NamedTuple):
    """A directed edge list stored as parallel arrays, with one element per edge."""

    ids: np.ndarray
    neighbours: np.ndarray
    scores: np.ndarray
    are_new: np.ndarray

    def take(self, indices: np.ndarray) -> "_Links":
        return _Links(*(column[indices] for column in self))

    def best(self, degree: int) -> "_Links":
        """Return each node's top `degree` edges by descending score, breaking ties by smaller neighbour id.

        Duplicate edges are merged, and the result is new only if every copy is new.
        """
        edges = self.take(np.lexsort((self.neighbours, self.ids)))
        run_starts = arrays.run_offsets(edges.ids, edges.neighbours)[:-1]
        scores = np.maximum.reduceat(edges.scores, run_starts)
        are_new = np.logical_and.reduceat(edges.are_new, run_starts)
        edges = _Links(
            edges.ids[run_starts], edges.neighbours[run_starts], scores, are_new
        )
        node_offsets = arrays.run_offsets(edges.ids)
        order = np.lexsort((-scores, edges.ids))
        return edges.take(
            order[
                arrays.concat_ranges(
                    node_offsets[:-1], np.minimum(np.diff(node_offsets), degree)
                )
            ]
        )

    def listed(self) -> Columns:
        """Convert to adjacency lists with one row per node. Each node's edges must be contiguous."""
        node_offsets = arrays.run_offsets(self.ids)
        list_columns = {
            name: arrays.to_lists(getattr(self, name), node_offsets)
            for name in ("neighbours", "scores", "are_new")
        }
        return {"id": self.ids[node_offsets[:-1]], **list_columns}


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `id` and `vector`, dropping vectors that are null, all zero, or have a null or non-finite component.

    Rows with a null id are dropped. Duplicate ids are deduplicated by keeping the vector that sorts first.
    """
    typed_df = df.select(
        F.col("id").cast("long"), F.col("vector").cast("array<double>")
    ).dropna()
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return first_per_key(
        typed_df.where(is_finite & F.exists("vector", lambda x: x != 0)),
        ["id"],
        ["vector"],
    )


def normalize_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Zero-pad the vectors to `dimensions` and scale them to unit L2 norm."""
    values, offsets = arrays.from_lists(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def assign_blocks(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (arrays.mix64(ids.view(np.uint64)) % np.uint64(blocks)).view(np.int64)


def build_graph(
    vectors: DataFrame,
    degree: int = 24,
    num_trees: int = 4,
    leaf_size: int = 512,
    max_passes: int = 10,
    convergence_threshold: float = 0.1,
    block_size: int = 4096,
) -> NeighbourGraph:
    """Connect each vector that passes `filter_valid_vectors` to its approximate `degree` nearest neighbours.

    Neighbours are initialised from the leaves of random projection trees. Iteration stops once the
    fraction of new edges is at most `convergence_threshold`, or after `max_passes`.
    """
    points = materialize(filter_valid_vectors(vectors), "vectors")
    num_points, dimensions = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = num_points // block_size + 1
    planes = np.random.default_rng(0).normal(
        size=(num_trees, (num_points // leaf_size).bit_length(), dimensions or 1)
    )
    schema = (
        "id long, block long, vector array<double>, code binary, leaves array<long>"
    )
    points = materialize(
        map_batches(points, partial(_prepare_points, blocks, planes), schema), "points"
    )

    state = LoopState("neighbours")
    adjacency = state.replace(
        _select_top_edges(
            _local_join(_group_by_leaf(points, leaf_size), degree), degree
        )
    )
    for _ in range(max_passes):
        if (
            _explode_edges(adjacency).where("is_new").count()
            <= convergence_threshold * num_points * degree
        ):
            break
        candidates = _local_join(
            _build_neighbourhoods(points, adjacency, degree), degree
        )
        existing = adjacency.drop("are_new").withColumn("is_new", F.lit(False))
        adjacency = state.replace(
            _select_top_edges(existing.unionByName(candidates), degree)
        )

    edges = _add_reverse_edges(adjacency, degree)
    neighbour_sets = edges.groupBy("id").agg(
        F.collect_set("neighbour").alias("neighbours")
    )
    nodes = points.join(neighbour_sets, "id", "left")
    nodes = nodes.select(
        "id", "block", "vector", F.coalesce("neighbours", F.array()).alias("neighbours")
    )
    buckets = min(
        blocks, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return NeighbourGraph(bucketed(nodes, "graph", "block", buckets), blocks, buckets)


def _prepare_points(
    blocks: int, planes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Add each point's block, half-precision unit vector, and leaf id per tree (one sign bit per hyperplane)."""
    num_trees, depth, dimensions = planes.shape
    for batch in filter(len, batches):
        unit_vectors = normalize_vectors(batch["vector"], dimensions)
        leaves = (np.einsum("tdk,nk->ntd", planes, unit_vectors) > 0) @ (
            1 << np.arange(depth)
        )
        yield {
            "id": batch["id"],
            "block": assign_blocks(batch["id"].to_numpy(), blocks),
            "vector": batch["vector"],
            "code": arrays.to_binary(unit_vectors.astype(np.float16)),
            "leaves": arrays.to_lists(
                leaves.ravel(), np.arange(len(batch) + 1) * num_trees
            ),
        }


def _group_by_leaf(points: DataFrame, leaf_size: int) -> DataFrame:
    """Group points by tree leaf, salting oversized leaves to split them.

    An extra single-leaf tree is appended so that no point is left isolated.
    """
    assignments = points.select(
        "id", "code", F.posexplode(F.array_append("leaves", 0)).alias("tree", "leaf")
    )
    split_counts = assignments.groupBy("tree", "leaf").agg(
        F.ceil(F.count("*") / leaf_size).alias("parts")
    )
    salt = F.pmod(F.xxhash64("id", "tree"), F.col("parts"))
    return null_safe_join(assignments, split_counts, ["tree", "leaf"]).select(
        F.xxhash64("tree", "leaf", salt).alias("group"),
        "id",
        "code",
        F.lit(True).alias("is_new"),
        F.lit(None).cast("float").alias("worst_score"),
        F.lit(None).cast("long").alias("worst_id"),
    )


def _explode_edges(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists into one row per edge, with its 1-based `rank` within the source node."""
    edges = adjacency.select(
        "*", F.posexplode("neighbours").alias("place", "neighbour")
    )
    attribute_exprs = (
        "scores[place] AS score",
        "are_new[place] AS is_new",
        "place + 1 AS rank",
    )
    return edges.selectExpr("id", "neighbour", *attribute_exprs)


def _add_reverse_edges(adjacency: DataFrame, degree: int) -> DataFrame:
    """Return each node's outgoing edges plus its incoming edges, capped at the top `degree` to limit hub skew.

    Mutual edges are common between nearby nodes. They appear twice only if the incoming edge is new
    and the outgoing edge is not.
    """
    edges = _explode_edges(adjacency)
    reversed_edges = edges.selectExpr(
        "neighbour AS id", "id AS neighbour", "score", "is_new"
    )
    incoming = top_n_per_key(
        reversed_edges, ["id"], [F.desc("score"), "neighbour"], degree, "rank"
    )
    incoming = incoming.join(adjacency.drop("scores"), "id", "left")
    outgoing_is_new = F.expr(
        "get(are_new, int(array_position(neighbours, neighbour)) - 1)"
    )
    extra_edges = incoming.where(
        outgoing_is_new.isNull() | (F.col("is_new") & ~outgoing_is_new)
    )
    return edges.unionByName(extra_edges.select(edges.columns))


def _build_neighbourhoods(
    points: DataFrame, adjacency: DataFrame, degree: int
) -> DataFrame:
    """Group each node's neighbours and attach each member's worst edge, which a candidate must outrank."""
    edges = _explode_edges(adjacency)
    members = _add_reverse_edges(adjacency, degree).selectExpr(
        "id AS group", "neighbour AS id", "is_new"
    )
    worst_edges = edges.where(F.col("rank") == degree).selectExpr(
        "id", "score AS worst_score", "neighbour AS worst_id"
    )
    return null_safe_join(
        members, points.select("id", "code").join(worst_edges, "id", "left"), ["id"]
    )


def _local_join(members: DataFrame, degree: int) -> DataFrame:
    schema = "id long, neighbours array<long>, scores array<float>"
    return map_groups(
        members, ["group"], ["id"], partial(_propose_edges, degree), schema
    ).withColumn("is_new", F.lit(True))


def _propose_edges(
    degree: int, members: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    """Yield each member's top candidate edges within its group that outrank its current worst edge.

    Pairs in which neither member is new are skipped because they were compared in an earlier pass.
    """
    run_starts = arrays.run_offsets(
        members["group"].to_numpy(), members["id"].to_numpy()
    )[:-1]
    is_new = np.logical_or.reduceat(
        members["is_new"].to_numpy(zero_copy_only=False), run_starts
    )
    members = members.take(run_starts)
    ids = members["id"].to_numpy()
    worst_ids = members["worst_id"].fill_null(0).to_numpy()
    worst_scores = members["worst_score"].fill_null(-np.inf).to_numpy()
    unit_vectors = arrays.from_binary(members["code"], np.float16).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)

    candidates = []
    for start, end in pairwise(np.searchsorted(run_starts, offsets)):
        group = slice(start, end)
        scores = (unit_vectors[group] @ unit_vectors[group].T).astype(np.float32)
        np.fill_diagonal(scores, -np.inf)
        # Members are sorted by id, so this breaks ties in favour of the smaller id.
        rank_scores = scores - np.arange(end - start) * 1e-12
        kth = max(end - start - degree, 0)
        is_candidate = (rank_scores >= np.partition(rank_scores, kth)[:, kth, None]) & (
            scores >= worst_scores[group, None]
        )
        src, dst = np.nonzero(is_candidate)
        candidates.append((src + start, dst + start, scores[src, dst]))

    src, dst, scores = map(np.concatenate, zip(*candidates))
    is_better = (scores > worst_scores[src]) | (ids[dst] < worst_ids[src])
    keep_mask = is_better & (src != dst) & (is_new[src] | is_new[dst])
    # A hub belongs to many groups, so pre-aggregate its candidates into a single list per batch.
    yield _Links(ids[src], ids[dst], scores, np.ones(len(src), bool)).take(
        keep_mask
    ).best(degree).listed()


def _select_top_edges(adjacency: DataFrame, degree: int) -> DataFrame:
    """Merge each node's adjacency lists, keeping its top `degree` edges.

    Existing edges are sorted last so that they cannot be pruned and then re-added as new.
    """
    sorted_adjacency = adjacency.repartition("id").sortWithinPartitions(
        "id", F.desc("is_new")
    )
    return map_batches(
        sorted_adjacency, partial(_merge_adjacency_lists, degree), _ADJACENCY_SCHEMA
    )


def _merge_adjacency_lists(
    degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge a stream of adjacency lists sorted by node id.

    Only the last node's top edges carry over between batches, however many lists that node has.
    """
    carry_over = None
    for batch in filter(len, batches):
        neighbours, offsets = arrays.from_lists(batch["neighbours"])
        row_indices = arrays.offsets_to_row_indices(offsets)
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)
        edges = _Links(
            batch["id"].to_numpy()[row_indices],
            neighbours,
            batch["scores"].flatten().to_numpy(),
            is_new[row_indices],
        )
        if carry_over is not None:
            edges = _Links(*map(np.concatenate, zip(carry_over, edges)))
        edges = edges.best(degree)
        is_last_node = edges.ids == edges.ids[-1]
        yield edges.take(~is_last_node).listed()
        carry_over = edges.take(is_last_node)
    if carry_over is not None:
        yield carry_over.listed()
