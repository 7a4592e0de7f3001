"""Fill-in-the-middle (FIM): move a random span of each text to the end, so that a model learns to infill.

Cut points are sampled as ranks among a text's units. A learned index over all unit boundaries maps them to
byte offsets, at which Spark slices the text. Text is never decoded in Python or sent back to the JVM.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrail.llm.arrays import counts_to_offsets, to_structs
from faretrail.llm.rank_index import RankIndex
from faretrail.llm.tasks import map_text_column

_SLICE_BYTES = 1 << 16
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])

# Whether a unit starts at a UTF-8 byte, given the previous byte. Words and lines include their trailing whitespace.
UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "code_point": lambda prev_byte, byte: byte & 0xC0 != 0x80,
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillingOptions:
    """FIM settings: `percent` of the texts are transformed, and `spm_percent` of those use the suffix-first format.

    `max_error` bounds the index's prediction error, in bytes, and does not affect the output.
    """

    seed: int = 1
    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"
    max_error: int = 63

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"The unit must be one of {list(UNITS)}")
        markers = self.markers.values()
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(markers, 2)
        )
        suffixes = (
            marker[start:] for marker in markers for start in range(1, len(marker))
        )
        if has_nested_marker or any(
            marker.startswith(suffix) for suffix, marker in product(suffixes, markers)
        ):
            raise ValueError("Markers that can overlap would make the output ambiguous")

    @property
    def markers(self) -> dict[str, str]:
        return {
            "prefix": self.prefix_marker,
            "suffix": self.suffix_marker,
            "middle": self.middle_marker,
        }


def fill_in_middle(
    documents: DataFrame, options: InfillingOptions = InfillingOptions()
) -> DataFrame:
    """Apply FIM and return each row's `doc_id`, unit count `n`, `form`, `prefix_chars`, `middle_chars` and `output`.

    Sampling depends only on the seed and the id, so duplicate rows and reruns give the same output. Null ids
    and texts are treated as empty strings. Texts that are empty, contain a marker or are not sampled stay `plain`,
    with null lengths. Equal cut points give an empty middle. Other columns are ignored, and empty input gives
    empty output. No shuffle is needed. A long text is indexed in slices and uses a few times its size in memory.
    """
    doc_id = F.col("doc_id").cast("long")
    digest = F.sha2(F.concat_ws("", F.lit(f"{options.seed}:"), doc_id), 256)
    draws = (
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    draws_df = documents.select(
        doc_id, F.coalesce(F.col("text").cast("string"), F.lit("")), *draws
    )
    draws_df = draws_df.toDF(
        "doc_id", "text", "one_cut", "other_cut", "use_draw", "form_draw"
    )

    text = F.col("text")
    is_plain = (text == "") | (F.col("use_draw") % 100 >= options.percent)
    for marker in options.markers.values():
        is_plain |= text.contains(marker)
    form = (
        F.when(is_plain, "plain")
        .when(F.col("form_draw") % 100 < options.spm_percent, "spm")
        .otherwise("psm")
    )
    cuts = map_text_column(
        partial(locate_cuts, options),
        "struct<n: long, start: int, end: int>",
        text,
        draws_df.one_cut,
        draws_df.other_cut,
    )
    parts_df = draws_df.select(
        "doc_id", "text", form.alias("form"), cuts.alias("cuts")
    ).selectExpr(
        "*",
        "string(substring(binary(text), 1, cuts.start)) AS prefix",
        "string(substring(binary(text), cuts.start + 1, cuts.end - cuts.start)) AS middle",
        "string(substring(binary(text), cuts.end + 1)) AS suffix",
    )

    output = text
    for name, order in FIM_FORMATS.items():
        segments = (
            segment
            for part in order
            for segment in (F.lit(options.markers[part]), part)
        )
        output = F.when(F.col("form") == name, F.concat(*segments)).otherwise(output)
    length_exprs = (
        f"IF(form = 'plain', NULL, bigint(length({part}))) AS {part}_chars"
        for part in ("prefix", "middle")
    )
    return parts_df.select(
        "doc_id", "cuts.n", "form", *map(F.expr, length_exprs), output.alias("output")
    )


def restore_text(
    output: Column, form: Column, options: InfillingOptions = InfillingOptions()
) -> Column:
    """Reconstruct the original text from a FIM `output` and its `form`."""
    restored = output
    for name, (first, second, last) in FIM_FORMATS.items():
        after_marker = {
            part: F.substring_index(output, marker, -1)
            for part, marker in options.markers.items()
        }
        parts = {
            first: F.substring_index(after_marker[first], options.markers[second], 1),
            second: F.substring_index(after_marker[second], options.markers[last], 1),
            last: after_marker[last],
        }
        restored = F.when(
            form == name, F.concat(parts["prefix"], parts["middle"], parts["suffix"])
        ).otherwise(restored)
    return restored


def locate_cuts(
    options: InfillingOptions, texts: list[bytes], *draws: pa.Array
) -> pa.StructArray:
    """Return each text's unit count and the byte offsets of the middle span selected by its two random draws."""
    text_offsets = counts_to_offsets([len(text) for text in texts])
    index = RankIndex.fit(
        _unit_boundaries(texts, text_offsets, options.unit), options.max_error
    )
    boundary_ranks = index.ranks(text_offsets)
    unit_counts = np.diff(boundary_ranks)
    cut_ranks = np.sort([draw.to_numpy() % (unit_counts + 1) for draw in draws], axis=0)
    start, end = index.offsets(boundary_ranks[:-1] + cut_ranks) - text_offsets[:-1]
    return to_structs(n=unit_counts, start=start, end=end)


def _unit_boundaries(
    texts: list[bytes], text_offsets: np.ndarray, unit: str
) -> Iterator[np.ndarray]:
    """Yield the unit start offsets in the concatenated texts, one slice at a time, then the final end offset."""
    padded = np.frombuffer(b"".join([b"\n", *texts]), np.uint8)
    for start in range(0, text_offsets[-1], _SLICE_BYTES):
        window = padded[start : start + _SLICE_BYTES + 1]
        is_start = UNITS[unit](window[:-1], window[1:])
        first, last = np.searchsorted(text_offsets, [start, start + len(is_start)])
        is_start[text_offsets[first:last] - start] = True
        yield np.flatnonzero(is_start) + start
    yield text_offsets[-1:]
