"""Cluster sets into connected components by Jaccard similarity.

Clustering has two stages. `find_candidate_families` uses only signatures: sets that share an LSH band and
pass the odd sketch filter are grouped into candidate families. `confirm_components` then uses the full
shingle sets of those few candidates to find the exact components within each family.

Candidate pairs are never materialized as rows. They are compared inside tasks, in tiles of bounded size,
and skipped once their endpoints are connected. Each tile emits at most one edge per member.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.algorithms.graphs import connected_components
from faretrail.algorithms.keys import (
    first_per_key,
    null_safe_join,
    split_by_bloom_filter,
)
from faretrail.llm.arrays import (
    from_binary,
    from_lists,
    offsets_to_row_indices,
    run_offsets,
)
from faretrail.llm.minhash import MinHashScheme, hamming_distance, parity_bitmaps
from faretrail.llm.tasks import Columns, map_groups
from faretrail.scratch import materialize, tidy_step

BLOCK_MEMBERS = 1024
# To bound memory per block, a set counts as one block member per this many shingles, rounded up.
SHINGLES_PER_MEMBER = 1024

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def distinct_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate signatures by fingerprint, keeping the smallest `item`, so exact duplicates are never compared."""
    projected = signatures.select("item", "fingerprint", "bands", "sketch")
    return materialize(
        first_per_key(projected, ["fingerprint"], ["item"]), "distinct-sets"
    )


def find_candidate_families(
    sets: DataFrame, scheme: MinHashScheme, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return `item`, `sketch` and `family` for each distinct set that may be similar to another.

    Buckets larger than `block_members` skip the sketch filter. All their members are added to one family
    and verified later by `confirm_components`.
    """
    collisions = _find_band_collisions(sets)
    sketches = sets.select("item", "sketch")
    is_oversized = F.col("members") > block_members
    tiles = null_safe_join(collisions.where(~is_oversized), sketches, ["item"]).select(
        "bucket", "item", "sketch"
    )
    edges = _link_tiles(
        tiles.withColumn("part", F.col("item")),
        ["bucket"],
        partial(_make_sketch_predicate, scheme),
    )
    families = connected_components(
        edges.union(collisions.where(is_oversized).select("item", "least"))
    )
    roots = families.select("component").distinct().select("component", "component")
    return sketches.join(families.union(roots).toDF("item", "family"), "item")


def _find_band_collisions(sets: DataFrame) -> DataFrame:
    """Return `bucket` and `item` for shared bands, with the bucket's size (`members`) and smallest item (`least`).

    All bands are shuffled once for counting. Most collisions are pairs, whose members are already given by
    the bucket's min and max item, so only the bands of larger buckets need a second shuffle.
    """
    bands = sets.select("item", F.explode("bands").alias("bucket"))
    aggregates = (
        F.count("*").alias("members"),
        F.min("item").alias("least"),
        F.max("item").alias("greatest"),
    )
    shared_buckets = materialize(
        bands.groupBy("bucket").agg(*aggregates).where("members > 1"), "shared-buckets"
    )
    pairs = shared_buckets.where("members = 2").withColumn(
        "item", F.explode(F.array("least", "greatest"))
    )
    larger_buckets = shared_buckets.where("members > 2")
    candidates, _ = split_by_bloom_filter(bands, larger_buckets, ["bucket"])
    return materialize(
        null_safe_join(candidates, larger_buckets, ["bucket"])
        .unionByName(pairs)
        .drop("greatest"),
        "collisions",
    )


@tidy_step
def confirm_components(
    members: DataFrame, scheme: MinHashScheme, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return `item` and `component` for each non-root member. A component's root and ID is its smallest item.

    `members` must have `item`, `family`, `sketch` and `shingles` columns. A family that fits in one block
    is processed as a single tile. Larger families are hash-partitioned into blocks twice, with different
    salts, which connects their dense core at linear cost. Members left outside the core are then compared
    with every member they could be similar to, so no edge is missed.
    """
    weight = F.ceil(F.size("shingles") / SHINGLES_PER_MEMBER)
    members = materialize(
        members.select("family", "item", "sketch", "shingles", weight.alias("load")),
        "family-members",
    )
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum("load") / block_members).alias("blocks")
    )
    large_families = materialize(block_counts.where("blocks > 1"), "large-families")
    make_predicate = partial(_make_exact_predicate, scheme)

    block_ids = [
        F.pmod(F.xxhash64("item", F.lit(salt)), F.col("blocks")) * 2 + salt
        for salt in (0, 1)
    ]
    block = F.explode(
        F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
            F.array(*block_ids)
        )
    )
    tiles = null_safe_join(members, large_families, ["family"], "left").select(
        "family",
        block.alias("block"),
        F.col("item").alias("part"),
        "item",
        "sketch",
        "shingles",
    )
    components = connected_components(
        _link_tiles(tiles, ["family", "block"], make_predicate)
    ).toDF("item", "component")
    if large_families.isEmpty():
        return components

    large_family_members = null_safe_join(
        members, large_families, ["family"], "left_semi"
    )
    tiles = _build_non_core_tiles(
        large_family_members, components, scheme, block_members
    )
    non_core_edges = _link_tiles(
        tiles, ["family", "low_block", "high_block"], make_predicate
    )
    merges = connected_components(non_core_edges).toDF("component", "merged")
    relabeled = null_safe_join(components, merges, ["component"], "left").selectExpr(
        "item", "coalesce(merged, component)"
    )
    return relabeled.union(merges).toDF("item", "component")


def _build_non_core_tiles(
    members: DataFrame, components: DataFrame, scheme: MinHashScheme, block_members: int
) -> DataFrame:
    """Build tiles that pair each member outside its family's largest component with all other family members."""
    parts = members.select("family", "item", "load").join(
        _find_isolated_members(members, scheme), "item", "left_anti"
    )
    parts = parts.join(components, "item", "left").withColumn(
        "part", F.coalesce("component", "item")
    )
    parts = _split_families(
        materialize(parts.drop("component"), "parts"), members, scheme, block_members
    )
    layouts = _compute_family_layouts(parts, block_members)

    def hash_to_block(num_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("item"), F.col(num_blocks_col))

    in_core = F.col("part") == F.col("core")
    block = F.when(
        in_core, F.col("outer_blocks") + hash_to_block("core_blocks")
    ).otherwise(hash_to_block("outer_blocks"))
    num_partners = F.col("outer_blocks") + F.when(in_core, 0).otherwise(
        F.col("core_blocks")
    )
    assigned = null_safe_join(parts, layouts.where("outer_blocks > 0"), ["family"])
    assigned = assigned.select(
        "family", "item", "part", block.alias("block"), num_partners.alias("partners")
    )
    assigned = assigned.join(members.drop("family"), "item")
    return assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    ).select(
        "family",
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
        *("part", "item", "sketch", "shingles"),
    )


def _compute_family_layouts(parts: DataFrame, block_members: int) -> DataFrame:
    """Return each family's largest part (`core`) and the block counts for the core and for the remaining parts."""
    part_weights = parts.groupBy("family", "part").agg(F.sum("load").alias("load"))
    return part_weights.groupBy("family").agg(
        F.max(F.struct("load", "part")).part.alias("core"),
        F.ceil(F.max("load") / block_members).alias("core_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_members).alias("outer_blocks"),
    )


def _split_families(
    parts: DataFrame, members: DataFrame, scheme: MinHashScheme, block_members: int
) -> DataFrame:
    """Split families with more than one non-core block so that each dense group becomes its own core.

    Uses prefix filtering: with shingles sorted rarest first, the first shingle that two similar sets share
    must be in the probing prefix of both and in the shorter indexing prefix of the smaller set (Xiao, Wang,
    Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Parts stay in the same
    family only if connected by such a shingle. Members without one need no further comparisons.
    """
    families_to_split = materialize(
        _compute_family_layouts(parts, block_members)
        .where("outer_blocks > 1")
        .select("family"),
        "tangled-families",
    )
    if families_to_split.isEmpty():
        return parts
    numerator, denominator = scheme.ratio
    key = ["family", "shingle"]
    members_to_split = null_safe_join(
        parts, families_to_split, ["family"], "left_semi"
    ).join(members.select("item", "shingles"), "item")
    with_size = members_to_split.withColumn("size", F.size("shingles").cast("long"))
    shingles = with_size.select(
        "family", "item", "part", "size", F.explode("shingles").alias("shingle")
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("item").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    ranked = null_safe_join(shingles, shingles.groupBy(*key).count(), key).withColumn(
        "rest", suffix_length
    )
    prefix_shingles = materialize(
        ranked.where(f"rest * {denominator} >= size * {numerator}"), "early-shingles"
    )

    in_index_prefix = F.expr(
        f"bool_or(rest * {denominator + numerator} >= size * {2 * numerator}) AS is_very_early"
    )
    shingle_stats = prefix_shingles.groupBy(*key).agg(
        F.min("part").alias("least"), F.max("part").alias("most"), in_index_prefix
    )
    prefix_matches = null_safe_join(
        prefix_shingles, shingle_stats.where("is_very_early AND least < most"), key
    )
    prefix_matches = materialize(
        prefix_matches.select("item", "part", "least").distinct(), "meetings"
    )
    subfamilies = connected_components(prefix_matches.select("part", "least")).toDF(
        "part", "circle"
    )
    regrouped = null_safe_join(
        parts.join(prefix_matches, "item", "left_semi"), subfamilies, ["part"], "left"
    )
    regrouped = regrouped.withColumn("family", F.coalesce("circle", "part")).drop(
        "circle"
    )
    return materialize(
        null_safe_join(parts, families_to_split, ["family"], "left_anti").unionByName(
            regrouped
        ),
        "split-parts",
    )


def _find_isolated_members(members: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return members with too many unique shingles to reach the similarity threshold with any other member.

    Shared boilerplate can fill a bucket with otherwise dissimilar texts. This finds them all at linear cost.
    """
    numerator, denominator = scheme.ratio
    shingles = members.select("family", "item", F.explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("family", "shingle").agg(
        F.count("*").alias("holders"), F.min("item").alias("item")
    )
    unique_counts = (
        shingle_counts.where("holders = 1")
        .groupBy("item")
        .agg(F.count("*").alias("own"))
    )
    with_size = unique_counts.join(
        members.select("item", F.size("shingles").cast("long").alias("size")), "item"
    )
    return with_size.where(f"(size - own) * {denominator} < size * {numerator}").select(
        "item"
    )


def _make_sketch_predicate(
    scheme: MinHashScheme, members: pa.RecordBatch
) -> PairPredicate:
    sketches = from_binary(members["sketch"], np.uint64)
    return lambda left, right: scheme.may_be_similar(sketches[left], sketches[right])


def _make_exact_predicate(
    scheme: MinHashScheme, members: pa.RecordBatch
) -> PairPredicate:
    """Build a predicate that filters pairs by odd sketch and a difference bound, then compares the full sets."""
    passes_sketch_filter = _make_sketch_predicate(scheme, members)
    shingles, offsets = from_lists(members["shingles"])
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    # The Hamming distance between parity bitmaps is a lower bound on the size of the symmetric difference.
    parities = parity_bitmaps(
        shingles.view(np.uint64), offsets, int(sizes.mean()) // 16 + 1
    )
    numerator, denominator = scheme.ratio

    def meets_threshold(
        left: np.ndarray, right: np.ndarray, difference: np.ndarray
    ) -> np.ndarray:
        return difference * (denominator + numerator) <= (
            sizes[left] + sizes[right]
        ) * (denominator - numerator)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = passes_sketch_filter(left, right)
        left_rows, right_rows = left[mask], right[mask]
        mask[mask] = meets_threshold(
            left_rows,
            right_rows,
            hamming_distance(parities[left_rows], parities[right_rows]),
        )
        left_rows, right_rows = left[mask], right[mask]
        differences = [
            len(np.setxor1d(sets[a], sets[b], assume_unique=True))
            for a, b in zip(left_rows, right_rows)
        ]
        mask[mask] = meets_threshold(
            left_rows, right_rows, np.array(differences, dtype=np.int64)
        )
        return mask

    return is_similar


def _link_tiles(
    tiles: DataFrame,
    key: list[str],
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
) -> DataFrame:
    """Compare pairs within each tile and return edges between the `part`s (components found so far) they connect."""

    def find_edges(members: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        parts = members["part"].to_numpy()
        roots = parts[_label_tile_components(parts, offsets, make_predicate(members))]
        yield {"part": parts[parts != roots], "root": roots[parts != roots]}

    return map_groups(tiles, key, ["part", "item"], find_edges, "part long, root long")


def _label_tile_components(
    parts: np.ndarray, offsets: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Label each row with the index of the first row in its tile that it is connected to.

    Rows must be sorted by part within each tile. Iteration n compares every row with the n-th row after
    its own part, across all tiles at once.
    """
    tile_ids = offsets_to_row_indices(offsets)
    part_offsets = run_offsets(tile_ids, parts)
    labels = np.repeat(part_offsets[:-1], np.diff(part_offsets))
    right = np.repeat(part_offsets[1:], np.diff(part_offsets))
    left = np.arange(len(parts))
    tile_ends = offsets[1:][tile_ids]
    while (in_bounds := right < tile_ends[left]).any():
        left, right = left[in_bounds], right[in_bounds]
        unconnected = np.flatnonzero(labels[left] != labels[right])
        if len(unconnected):
            matched = unconnected[predicate(left[unconnected], right[unconnected])]
            labels = _union_components(labels, left[matched], right[matched])
        right = right + 1
    return labels


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair of rows and return the smallest label in each row's component."""
    while ((left_labels := labels[left]) != (right_labels := labels[right])).any():
        np.minimum.at(
            labels,
            np.maximum(left_labels, right_labels),
            np.minimum(left_labels, right_labels),
        )
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
