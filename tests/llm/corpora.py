"""Synthetic test corpora and reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["sk", "ov", "rä", "hel", "ung", "ber", "sten", "ach", "ö", "vik"],
    "south": ["la", "mi", "ció", "ra", "no", "que", "ña", "do", "es", "illo"],
    "east": ["ко", "ва", "ни", "ст", "ро", "же", "ли", "ям", "да", "пу"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 34",
    "🙂🙂",
    "a\x00b \x01 c",
    "  ",
    "w" * 5000,
]

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "text_hash item score label ids kept rows row original repeats chunks start length piece group findings _key"
).split()


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    text = ""
    remaining = words(rng, num_words, language)
    while remaining:
        sentence_length = rng.randint(5, 14)
        text += " ".join(remaining[:sentence_length]).capitalize() + rng.choice(
            [". ", ". ", ". ", ".\n"]
        )
        remaining = remaining[sentence_length:]
    return text.strip()


def apply_random_edits(
    rng: random.Random, tokens: Sequence[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"edit{rng.randrange(10**9)}" if i in edit_positions else word
        for i, word in enumerate(tokens)
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extras: list,
) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes `CONFLICTING_COLUMNS`. IDs count from 0 by default."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {
            "doc_id": ids,
            "text": texts,
            **{name: pa.array(extras[name], pa.string()) for name in extras},
        }
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def labels(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles(tokens: Sequence[str]) -> set[tuple]:
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_components(sets: list[set], threshold: Fraction) -> list[int]:
    """Label each set with the smallest index in its connected component, using all-pairs Jaccard similarity."""
    component_ids = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids
