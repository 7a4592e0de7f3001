"""Test that processing very long texts in slices bounds memory usage without changing results."""

import random
import tracemalloc

import numpy as np
import pytest

from faretrail.llm import arrays, language, text, toxicity
from faretrail.llm.licenses import train_license_scanner
from faretrail.llm.quality import text_statistics
from tests.llm.corpora import documents, generate_text


@pytest.fixture(scope="module")
def kernels(spark):
    scanner = train_license_scanner(documents(spark, []))
    return {
        "language": lambda texts: language._count_ngrams(texts, np.arange(1)),
        "licences": lambda texts: scanner._findings(texts).to_pylist(),
        "quality": text_statistics,
        "shingles": lambda texts: text.Words.between_spaces(texts).shingle_sets(5),
        "toxicity": toxicity._count_terms,
    }


@pytest.fixture(params=["language", "licences", "quality", "shingles", "toxicity"])
def kernel(request, kernels):
    return kernels[request.param]


@pytest.fixture(scope="module")
def chapter():
    rng = random.Random(0)
    parts = (generate_text(rng, 4000, lang) for lang in ("north", "east", "south"))
    return "\nReleased under the MIT License.\n".join(parts).encode()


def test_slicing_does_not_change_results(kernel, chapter, monkeypatch):
    expected = kernel([chapter])
    monkeypatch.setattr(text, "_SLICE_BYTES", 700)
    monkeypatch.setattr(arrays, "_HASH_WINDOW", 500)
    assert all(
        np.array_equal(*pair) for pair in zip(kernel([chapter]), expected, strict=True)
    )


def test_peak_memory_is_under_300_mb_for_20_mb_text(kernel, chapter):
    long_text = chapter * (20_000_000 // len(chapter))
    tracemalloc.start()
    kernel([long_text])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 300_000_000
