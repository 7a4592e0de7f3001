"""Batched greedy beam search over a nearest-neighbour graph.

In each hop, a query is routed to the blocks containing the neighbours of its latest candidates. Each block
scores them on the original vectors and returns the best with their adjacency lists. Only requests and responses
are shuffled, never the graph. A task holds at most one block and a bounded number of its requests in memory.
"""

import logging
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join, top_n_per_key
from faretrail.llm import arrays
from faretrail.llm.corpus import bounded_sample
from faretrail.llm.neighbour_graph import (
    NeighbourGraph,
    assign_blocks,
    normalize_vectors,
    filter_valid_vectors,
)
from faretrail.llm.tasks import Columns, map_batches
from faretrail.scratch import LoopState, materialize

log = logging.getLogger(__name__)

_CANDIDATES_TYPE = "array<struct<distance: double, id: long, neighbours: array<long>>>"
_QUERY_BATCH_SIZE = 128
_BLOCKS_PER_SENDER = 256

_RequestHandler = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[Columns]]


@dataclass(frozen=True)
class GraphSearchResult:
    """The result `rows` of a graph search, the `beam` width used, and the `recall` on a sample of the queries.

    `beam` is None if no width reached the target recall, in which case `rows` comes from brute-force search.
    """

    rows: DataFrame
    beam: int | None
    recall: float


def search_with_target_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int,
    min_recall: float = 0.92,
    probes: int = 256,
    beam: int = 256,
    max_beam: int = 16_384,
) -> GraphSearchResult:
    """Search as in `search_graph`, resuming with four times the beam width until recall reaches `min_recall`.

    The required beam width grows with the table size and with how uniformly its vectors are distributed.
    Recall is therefore measured against brute force on at most `probes` queries, sampled by id hash.
    If it is still below `min_recall` at `max_beam`, which bounds per-query memory,
    all queries fall back to `search_brute_force`.
    """
    sample_df = bounded_sample(filter_valid_vectors(queries), "id", probes)
    expected_df = materialize(
        search_brute_force(graph, sample_df, count), "exact-neighbours"
    )
    beam_search = _BeamSearch(graph, queries, count)
    state = LoopState("found-neighbours")
    patience = 2
    while True:
        result_df = state.replace(beam_search.run(beam, beam // 4, patience))
        measured_recall = recall(result_df, expected_df)
        if measured_recall >= min_recall:
            return GraphSearchResult(result_df, beam, measured_recall)
        log.warning("A beam of %d has a recall of only %.3f", beam, measured_recall)
        if beam >= max_beam:
            return GraphSearchResult(
                state.replace(search_brute_force(graph, queries, count)), None, 1.0
            )
        beam = min(4 * beam, max_beam)
        patience = patience + 1


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    count: int,
    beam: int = 256,
    entry_points: int = 64,
    patience: int = 2,
) -> DataFrame:
    """Return `query_id`, `rank`, `id` and exact cosine `score` for each query's `count` approximate nearest neighbours.

    `queries` has `id` and `vector` columns and is filtered by `filter_valid_vectors`. Duplicate vectors share
    one search, and self-matches are excluded. A search starts from `entry_points` nodes in the block its id
    hashes to, plus the node with that id if it exists. It tracks the best `beam` candidates and stops when all
    are expanded or its result is unchanged for `patience` hops. Ties are broken by the smaller id. Vectors of
    different lengths are compared as if zero-padded.
    """
    return _BeamSearch(graph, queries, count).run(beam, entry_points, patience)


class _BeamSearch:
    """Runs one search per distinct query vector. Each run resumes from the beams of the previous run."""

    def __init__(self, graph: NeighbourGraph, queries: DataFrame, count: int):
        self._graph, self._count = graph, count
        self._asked = materialize(
            filter_valid_vectors(queries).withColumnRenamed("id", "query_id"), "queries"
        )
        deduplicated_df = self._asked.groupBy("vector").agg(
            F.min("query_id").alias("query_id")
        )
        self._beams = deduplicated_df.withColumn(
            "found", F.array().cast(_CANDIDATES_TYPE)
        )
        self._state = LoopState("searches")

    def run(self, beam: int, entry_points: int, patience: int) -> DataFrame:
        graph, result_size = self._graph, self._count + 1
        frontier = F.array_union(F.array("query_id"), "found.id")
        initial_columns = {
            "idle_hops": F.lit(0),
            "found": F.array().cast(_CANDIDATES_TYPE),
            "frontier": frontier,
        }
        searches_df = self._state.replace(self._beams.withColumns(initial_columns))

        width = max(beam, result_size)
        num_entry_points = max(entry_points, result_size)
        # Ids are hash-partitioned into blocks, so a block rarely holds twice its expected share of a beam.
        per_block_limit = min(width, 2 * width // graph.blocks + result_size)
        while not (active_df := searches_df.where(F.size("frontier") > 0)).isEmpty():
            responses_df = _visit(
                graph,
                _build_requests(graph, active_df, width),
                partial(_search_block, per_block_limit, num_entry_points),
            )
            searches_df = self._state.replace(
                _advance_beams(searches_df, responses_df, result_size, width, patience)
            )
            num_entry_points = 0
        self._beams = searches_df
        return self._answers()

    def _answers(self) -> DataFrame:
        nearest_df = self._beams.select(
            "vector", F.slice("found", 1, self._count + 1).alias("found")
        )
        non_self_matches = F.slice(
            F.filter("found", lambda node: node.id != F.col("query_id")), 1, self._count
        )
        joined_df = null_safe_join(self._asked, nearest_df, ["vector"])
        ranked_df = joined_df.select(
            "query_id", F.posexplode(non_self_matches).alias("place", "node")
        )
        return ranked_df.selectExpr(
            "query_id", "place + 1 AS rank", "node.id", "0 - node.distance AS score"
        )


def search_brute_force(
    graph: NeighbourGraph, queries: DataFrame, count: int
) -> DataFrame:
    """Compute the ground truth for `search_graph` by scoring every query against every node, one block at a time."""
    valid_queries_df = filter_valid_vectors(queries).repartition(
        graph.blocks // _BLOCKS_PER_SENDER + 1, "id"
    )
    requests = valid_queries_df.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(graph.blocks - 1))).alias(
            "block"
        ),
        F.col("id").alias("query_id"),
        "vector",
        F.lit(np.inf).alias("reach"),
        F.array().cast("array<long>").alias("wanted"),
    )
    responses_df = _visit(
        graph, requests, partial(_search_block, count + 1, sys.maxsize)
    )
    candidates_df = responses_df.select("query_id", F.inline("found")).where(
        "id <> query_id"
    )
    nearest_df = top_n_per_key(
        candidates_df, ["query_id"], ["distance", "id"], count, "rank"
    )
    return nearest_df.selectExpr("query_id", "rank", "id", "0 - distance AS score")


def recall(found: DataFrame, expected: DataFrame) -> float:
    """Return the fraction of expected (`query_id`, `id`) pairs that were found, or 1 if `expected` is empty."""
    total = expected.count()
    return (
        null_safe_join(expected, found, ["query_id", "id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _build_requests(
    graph: NeighbourGraph, searches_df: DataFrame, width: int
) -> DataFrame:
    """Build one request per search and block that contains part of the search's frontier.

    `reach` is the pruning threshold: a node farther than the last candidate of a full beam cannot enter it.
    """
    max_distance = F.coalesce(F.get("found.distance", width - 1), F.lit(np.inf))
    frontiers_df = searches_df.select(
        "query_id", "vector", max_distance.alias("reach"), "frontier"
    )
    schema = "block long, query_id long, vector array<double>, reach double, wanted array<long>"
    return map_batches(frontiers_df, partial(_route_requests, graph.blocks), schema)


def _visit(
    graph: NeighbourGraph, requests: DataFrame, answer: _RequestHandler
) -> DataFrame:
    """Send each request to its block and return the responses from the `answer` handler.

    Requests are co-partitioned with the graph, and the union preserves that partitioning. The window requires
    clustering by block without forcing a shuffle, so Spark adds one only if the two sides are not co-partitioned.
    """
    combined_df = requests.repartition(graph.buckets, "block").unionByName(
        graph.nodes, allowMissingColumns=True
    )
    nodes_first = F.asc_nulls_last("id")
    clustered_df = combined_df.withColumn(
        "turn", F.row_number().over(Window.partitionBy("block").orderBy(nodes_first))
    )
    sorted_df = clustered_df.sortWithinPartitions("block", nodes_first)
    return map_batches(
        sorted_df,
        partial(_serve_requests, answer),
        f"query_id long, found {_CANDIDATES_TYPE}",
    )


def _route_requests(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            searches = batch.slice(start, _QUERY_BATCH_SIZE)
            frontier_ids, offsets = arrays.from_lists(searches["frontier"])
            group_keys = arrays.offsets_to_row_indices(
                offsets
            ) * blocks + assign_blocks(frontier_ids, blocks)
            order = np.argsort(group_keys)
            group_offsets = arrays.run_offsets(group_keys[order])
            query_indices, target_blocks = np.divmod(
                group_keys[order[group_offsets[:-1]]], blocks
            )
            passthrough_columns = {
                name: searches[name].take(query_indices)
                for name in ("query_id", "vector", "reach")
            }
            yield {
                "block": target_blocks,
                **passthrough_columns,
                "wanted": arrays.to_lists(frontier_ids[order], group_offsets),
            }


def _serve_requests(
    answer: _RequestHandler, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Buffer each block's nodes, which arrive first and sorted by id, then stream its requests through `answer`."""
    current_block, node_batches = None, []
    for batch in batches:
        group_offsets = arrays.run_offsets(
            batch["block"].to_numpy(),
            batch["id"].is_valid().to_numpy(zero_copy_only=False),
        )
        for rows in map(batch.slice, group_offsets[:-1], np.diff(group_offsets)):
            if rows["block"][0].as_py() != current_block:
                current_block = rows["block"][0].as_py()
                node_batches = []
            if rows["id"][0].is_valid:
                node_batches.append(rows)
            elif node_batches:
                yield from answer(pa.concat_batches(node_batches), rows)


def _search_block(
    limit: int, num_entry_points: int, nodes: pa.RecordBatch, requests: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each request's `limit` nearest nodes within `reach`, among `wanted` and the block's first `num_entry_points`."""
    dimensions = max(
        pc.max(batch["vector"].value_lengths()).as_py() for batch in (nodes, requests)
    )
    ids = nodes["id"].to_numpy()
    unit_vectors = normalize_vectors(nodes["vector"], dimensions)
    for start in range(0, len(requests), _QUERY_BATCH_SIZE):
        request_batch = requests.slice(start, _QUERY_BATCH_SIZE)
        frontier_ids, offsets = arrays.from_lists(request_batch["wanted"])
        match_indices, match_distances = [], []
        queries = normalize_vectors(request_batch["vector"], dimensions)
        frontiers = np.split(frontier_ids, offsets[1:-1])
        for query, frontier, max_distance in zip(
            queries, frontiers, request_batch["reach"].to_numpy()
        ):
            rows = np.minimum(np.searchsorted(ids, frontier), len(ids) - 1)
            rows = np.union1d(
                rows[ids[rows] == frontier], np.arange(min(num_entry_points, len(ids)))
            )
            distances = -np.einsum("ij,j->i", unit_vectors[rows], query)
            nearest = np.argsort(distances, kind="stable")[:limit]
            nearest = nearest[distances[nearest] <= max_distance]
            match_indices.append(rows[nearest])
            match_distances.append(distances[nearest])
        node_indices = np.concatenate(match_indices)
        neighbours = nodes["neighbours"].take(node_indices)
        candidates = arrays.to_structs(
            distance=np.concatenate(match_distances),
            id=ids[node_indices],
            neighbours=neighbours,
        )
        yield {
            "query_id": request_batch["query_id"],
            "found": arrays.to_lists(
                candidates, arrays.counts_to_offsets([*map(len, match_indices)])
            ),
        }


def _advance_beams(
    searches_df: DataFrame,
    responses_df: DataFrame,
    result_size: int,
    width: int,
    patience: int,
) -> DataFrame:
    """Merge the responses into the beams. A node's neighbours are cleared once they are moved to the frontier."""
    merged_df = (
        searches_df.drop("frontier")
        .unionByName(responses_df, allowMissingColumns=True)
        .groupBy("query_id")
        .agg(
            F.first("vector", ignorenulls=True).alias("vector"),
            F.max("idle_hops").alias("idle_hops"),
            F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, width).alias(
                "beam"
            ),
        )
    )

    def clear_neighbours(node: Column) -> Column:
        return node.withField("neighbours", F.array().cast("array<long>"))

    has_improved = F.exists(
        F.slice("beam", 1, result_size), lambda node: F.size(node.neighbours) > 0
    )
    idle_hops = F.when(has_improved, 0).otherwise(F.col("idle_hops") + 1)
    frontier = F.array_except(F.flatten("beam.neighbours"), "beam.id")
    return merged_df.select(
        "query_id",
        "vector",
        idle_hops.alias("idle_hops"),
        F.transform("beam", clear_neighbours).alias("found"),
        F.when(idle_hops < patience, frontier).otherwise(F.array()).alias("frontier"),
    )
