"""Align two tokenizers over a corpus to find which token ids cover the same bytes, and in how many documents.

Each text is split into groups at the token boundaries shared by both tokenizers, and every A token in a
group is linked to each of its B tokens. There are more links than tokens, so they are never exploded into
rows. Instead, each task builds an inverted index, one segment at a time, as compressed bitmaps with one row
per id pair and one bit per document. Bit plane k stores bit k of the pair's link count in that document.
ORing the planes gives the pair's document bitmap. Segments contain disjoint sets of documents, so their
popcounts sum to the corpus totals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faretrail.llm.arrays import concat_ranges, to_lists, to_structs
from faretrail.llm.bitmaps import EMPTY_BITMAP, Bitmap, to_bit_planes
from faretrail.llm.tasks import Columns, map_batches, map_cogroups, iter_text_blocks
from faretrail.llm.token_groups import (
    ID_BITS,
    SLOT_BITS,
    Alignments,
    TokenizerPair,
    aligner_for,
)
from faretrail.scratch import materialize

SEGMENT_BYTES = 2 << 20

_BLOCK_BYTES = 1_000_000
_SLOTS_PER_SEGMENT = 1 << SLOT_BITS
_DOCUMENT_COLUMNS = ["segment", "slot", "doc_id", "n_a", "n_b", "n_groups"]
_INVERTED_INDEX_SCHEMA = """
    segment long, slot int, doc_id long, n_a long, n_b long, n_groups long, groups string,
    planes array<binary>, counts array<struct<pair: long, documents: long, links: long>>
"""


@dataclass(frozen=True)
class LinkIndex:
    """Inverted index of token links: aligned `documents` keyed by segment and slot, and the bitmaps in `segments`."""

    documents: DataFrame
    segments: DataFrame

    def pair_counts(self) -> DataFrame:
        """Return the `document_count` and `link_count` of each linked (`a_id`, `b_id`) pair.

        `is_best` flags the pairs with the highest document count for their A id, including ties. Each
        segment emits one row per pair regardless of its frequency, and window partitions are bounded by
        the size of B's vocabulary.
        """
        grouped = self.segments.select(F.inline("counts")).groupBy("pair")
        pairs = grouped.agg(
            F.sum("documents").alias("document_count"),
            F.sum("links").alias("link_count"),
        ).selectExpr(
            f"int(shiftright(pair, {ID_BITS})) AS a_id",
            f"int(pair % {1 << ID_BITS}) AS b_id",
            "document_count",
            "link_count",
        )
        max_document_count = F.max("document_count").over(Window.partitionBy("a_id"))
        return pairs.withColumn(
            "is_best", F.col("document_count") == max_document_count
        )

    def score(self, weights: DataFrame) -> DataFrame:
        """Return the documents with each weight column summed over their links.

        `weights` has `a_id`, `b_id` and integer weight columns. Missing pairs and null weights count as 0.
        Each segment receives only the weights of the pairs it contains and scans their postings. To find
        the documents that link a given pair, pass just that pair with a weight of 1.
        """
        names = [name for name in weights.columns if name not in ("a_id", "b_id")]
        pair_key = F.expr(f"shiftleft(bigint(a_id), {ID_BITS}) + b_id AS pair")
        pair_weights = weights.select(
            pair_key, *(F.col(name).cast("long") for name in names)
        ).fillna(0, names)
        segment_weights = self.segments.select(
            "segment", F.explode("counts.pair").alias("pair")
        ).join(pair_weights, "pair")
        schema = ", ".join(
            ["segment long, slot int", *(f"{name} long" for name in names)]
        )
        planes = self.segments.select("segment", "planes")
        scores = map_cogroups(
            planes,
            segment_weights,
            ["segment"],
            partial(_score_postings, names),
            schema,
        )
        return (
            self.documents.join(scores, ["segment", "slot"], "left")
            .drop("segment", "slot")
            .fillna(0, names)
        )


def build_link_index(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    groups_expr: Column | str = "groups",
    segment_bytes: int = SEGMENT_BYTES,
) -> LinkIndex:
    """Encode each full text, prefixed with a space, with both tokenizers and index the links. No text is shuffled.

    Each indexed document has `doc_id`, the token counts `n_a` and `n_b`, `n_groups`, and `groups` in the
    format `a1,a2|b1;a3|b2,b3`. Because `groups` is several times larger than the text, `groups_expr` can
    specify a derived expression to store instead.

    Texts that are null, empty or not reproduced exactly by both tokenizers get no tokens and empty groups.
    Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored, and
    empty input produces an empty index. Long texts are aligned in slices of words. A segment is flushed
    once its bitmaps reach `segment_bytes`, which does not affect the results.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    index_df = map_batches(
        texts,
        partial(_build_inverted_index, tokenizers, segment_bytes),
        _INVERTED_INDEX_SCHEMA,
    )
    # Commit each task's documents and segments together so they stay consistent if the task is retried.
    table = materialize(
        index_df.select(*_DOCUMENT_COLUMNS, groups_expr, "planes", "counts"), "links"
    )
    return LinkIndex(
        table.where("slot IS NOT NULL").drop("planes", "counts"),
        table.where("slot IS NULL").select("segment", "planes", "counts"),
    )


def alignment_scores(index: LinkIndex) -> DataFrame:
    """Return the documents with their alignment scores.

    `n_links` is the number of links, `n_best` is the number of links that are best pairs, and `count_sum`
    is the sum of the pair document counts over all links.
    """
    weight_exprs = (
        "1 AS n_links",
        "int(is_best) AS n_best",
        "document_count AS count_sum",
    )
    return index.score(
        materialize(
            index.pair_counts().selectExpr("a_id", "b_id", *weight_exprs), "pairs"
        )
    )


def parse_groups(groups: Column) -> Column:
    """Parse a `groups` string into an array of structs with the token id arrays `a` and `b`."""

    def parse_group(group: Column) -> Column:
        a, b = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a.alias("a"), b.alias("b"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


class _SegmentBuilder:
    """Buffers the bit planes of consecutive document blocks and merges them into one segment."""

    def __init__(self, number: int):
        self.number = number
        self.slots = 0
        self.size = 0
        self._blocks: list[list[Bitmap]] = []

    def add(self, doc_ids: pa.Array, alignments: Alignments) -> Columns:
        """Assign the next free slots to the documents and return their output rows."""
        slots = np.arange(self.slots, self.slots + len(doc_ids), dtype=np.int32)
        self._blocks.append(
            to_bit_planes(alignments.postings + self.slots, alignments.links)
        )
        self.slots += len(slots)
        self.size += sum(len(plane.octets) for plane in self._blocks[-1])
        columns = {
            "n_a": alignments.n_a,
            "n_b": alignments.n_b,
            "n_groups": alignments.n_groups,
            "groups": alignments.groups,
        }
        return {
            "segment": np.full(len(slots), self.number),
            "slot": slots,
            "doc_id": doc_ids,
            **columns,
        }

    def merged(self) -> Columns:
        planes = [
            Bitmap.union(parts)
            for parts in zip_longest(*self._blocks, fillvalue=EMPTY_BITMAP)
        ]
        pairs, document_counts = Bitmap.union(planes).popcounts(SLOT_BITS)
        link_counts = np.zeros_like(document_counts)
        for bit, plane in enumerate(planes):
            plane_pairs, counts = plane.popcounts(SLOT_BITS)
            link_counts[np.searchsorted(pairs, plane_pairs)] += counts << bit
        counts = to_lists(
            to_structs(pair=pairs, documents=document_counts, links=link_counts),
            [0, len(pairs)],
        )
        return {
            "segment": [self.number],
            "planes": [[plane.to_bytes() for plane in planes]],
            "counts": counts,
        }


def _build_inverted_index(
    tokenizers: TokenizerPair, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    segment = _SegmentBuilder(TaskContext.get().partitionId() << 32)
    for texts, batch in iter_text_blocks(batches, _BLOCK_BYTES):
        if (
            segment.size >= segment_bytes
            or segment.slots + len(texts) > _SLOTS_PER_SEGMENT
        ):
            yield segment.merged()
            segment = _SegmentBuilder(segment.number + 1)
        yield segment.add(batch["doc_id"], aligner_for(tokenizers).align(texts))
    if segment.size:
        yield segment.merged()


def _score_postings(
    names: list[str], segment: pa.RecordBatch, weights: pa.RecordBatch
) -> Iterator[Columns]:
    weights = weights.sort_by("pair")
    row_starts = weights["pair"].to_numpy() << SLOT_BITS
    scores = {name: np.zeros(_SLOTS_PER_SEGMENT, np.int64) for name in names}
    for bit, plane in enumerate(segment["planes"][0].as_py()):
        postings = Bitmap.from_bytes(plane).positions()
        starts = np.searchsorted(postings, row_starts)
        lengths = np.searchsorted(postings, row_starts + _SLOTS_PER_SEGMENT) - starts
        slots = postings[concat_ranges(starts, lengths)] & _SLOTS_PER_SEGMENT - 1
        for name, total in scores.items():
            np.add.at(total, slots, np.repeat(weights[name].to_numpy() << bit, lengths))
    scored_slots = np.flatnonzero(np.any(list(scores.values()), axis=0)).astype(
        np.int32
    )
    key_columns = {
        "segment": pa.repeat(segment["segment"][0], len(scored_slots)),
        "slot": scored_slots,
    }
    yield key_columns | {name: total[scored_slots] for name, total in scores.items()}
