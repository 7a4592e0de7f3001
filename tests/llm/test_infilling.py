"""Test the learned index against its input offsets, and infilling against a string-slicing reference."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faretrail.llm.infilling import (
    InfillingOptions,
    fill_in_middle,
    locate_cuts,
    restore_text,
)
from faretrail.llm.rank_index import RankIndex
from tests.building import records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def reference_infill_split(doc_id, text, options):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[options.unit], text)
    digest = hashlib.sha256(
        f"{options.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in options.markers.values())
        or sample_hash % 100 >= options.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [options.prefix_marker + prefix, options.suffix_marker + suffix]
    form = "spm" if order_hash % 100 < options.spm_percent else "psm"
    output = (
        "".join(context if form == "psm" else reversed(context))
        + options.middle_marker
        + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3, 4, 90, 10**6]), st.integers(1, 1500)),
        max_size=8,
    ),
    st.sampled_from([0, 1, 15, 127]),
    st.integers(1, 4),
)
def test_predictions_are_within_max_error_and_lookups_are_exact(
    gap_runs, max_error, num_chunks
):
    offsets = np.cumsum(
        [gap for gap, count in gap_runs for _ in range(count)], dtype=np.int64
    )
    index = RankIndex.fit(np.array_split(offsets, num_chunks), max_error)
    ranks = np.arange(len(offsets))
    assert (np.abs(index.predict(ranks) - offsets) <= max_error).all()
    assert np.array_equal(index.offsets(ranks), offsets)
    probes = np.concatenate([[0], offsets, offsets + 1])
    assert np.array_equal(index.ranks(probes), np.searchsorted(offsets, probes))


def test_typical_text_needs_few_index_segments():
    offsets = np.cumsum(
        [
            len(character.encode())
            for character in generate_text(random.Random(0), 20_000)
        ]
    )
    assert (
        len(RankIndex.fit([offsets], InfillingOptions.max_error).slopes)
        < len(offsets) / 1000
    )


@pytest.mark.parametrize(
    "options",
    [
        InfillingOptions(),
        InfillingOptions(seed=5, unit="word", percent=100, spm_percent=50, max_error=0),
        InfillingOptions(
            unit="line",
            prefix_marker="⟦pre⟧",
            suffix_marker="⟦suf⟧",
            middle_marker="⟦mid⟧",
            max_error=3,
        ),
    ],
    ids=lambda options: options.unit,
)
def test_fill_in_middle_matches_reference_and_round_trips(spark, options):
    rng = random.Random(1)
    multilingual = [
        "\n".join(
            generate_text(rng, rng.randrange(200), lang) for lang in ("east", "north")
        )
        for _ in range(60)
    ]
    marker_like = ["".join(rng.choices("<>PSM", k=6)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS * 4,
        "a<S>b",
        "⟦mid⟧",
        "\n\n",
        "é🙂 a\n" * 400_000,
        *multilingual,
        *marker_like,
    ]
    texts += [multilingual[0], multilingual[0], "no id"]
    doc_ids = [*range(-5, len(texts) - 8), 2**62, 2**62, None]
    docs_df = documents(spark, texts, doc_ids).withColumns(
        dict.fromkeys(["n", "form", "cuts", "output"], F.lit("extra"))
    )
    fim_df = fill_in_middle(docs_df, options).withColumn(
        "restored", restore_text(F.col("output"), F.col("form"), options)
    )
    actual = [tuple(row.values()) for row in records(fim_df)]
    assert actual == [
        reference_infill_split(doc_id, text, options)
        for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    plan = fim_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert fill_in_middle(docs_df.limit(0), options).isEmpty()


def test_locate_cuts_peak_memory_is_under_3x_text_size():
    text = "añ🙂 ".encode() * 2_500_000
    tracemalloc.start()
    cuts = locate_cuts(
        InfillingOptions(), [text], pa.array([4_000_001]), pa.array([10_000_000])
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cuts.to_pylist() == [
        {"n": 10_000_000, "start": 8_000_001, "end": len(text)}
    ] and peak_bytes < 3 * len(text)


@pytest.mark.parametrize("marker", ["", "<P>", "<P>x", ">x", "##"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillingOptions(middle_marker=marker)
