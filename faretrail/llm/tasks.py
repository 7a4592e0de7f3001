"""Helpers for running vectorized Python in Spark tasks, over blocks of texts or batches of complete groups."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from faretrail.llm.arrays import counts_to_offsets, run_offsets
from faretrail.scratch import new_scratch_path
from faretrail.sources import filesystem

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1 << 10

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Each task holds several batches' worth of data off-heap, so Spark's 64 MB default uses too much memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"
_ARCHIVE_NAME = "faretrail-tasks.zip"
_ship_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    with _ship_lock:
        _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip this package for the executors, unless it was loaded from an archive that Spark already distributes."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
    filesystem.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _blocks(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield `(start index, texts)` blocks of at most `block_bytes`. An oversized text gets its own block."""
    weights = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES // BLOCK_ROWS
    )
    offsets = counts_to_offsets(weights)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, side="right") - 1,
        )
        yield start, [
            text or b"" for text in texts[start:end].to_numpy(zero_copy_only=False)
        ]
        start = end


def map_text_column(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Compute a column of `return_type` by calling `func(texts, *extra_arrays)` on each block.

    `func` receives at most `BLOCK_ROWS` texts as UTF-8 bytes. Nulls are passed as empty bytes.
    """
    prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def process_blocks(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunks = (
            func(
                block, *(array.slice(start, len(block)) for array in extra_arrays)
            ).cast(arrow_type)
            for start, block in _blocks(texts, BLOCK_BYTES)
        )
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return process_blocks(text.cast("binary"), *extra_cols)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields mappings of column name to values. Missing columns are null."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_batches, schema)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Split batches with a binary `text` column into blocks, yielding each block's texts and rows."""
    for batch in batches:
        for start, block in _blocks(batch["text"], block_bytes):
            yield block, batch.slice(start, len(block))


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes], pa.RecordBatch], Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func(texts, rows)` to each block of a DataFrame with a `text` column and return the yielded rows."""

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, block in iter_text_blocks(batches, block_bytes):
            yield from func(texts, block)

    return map_batches(
        df.withColumn("text", F.col("text").cast("binary")), process_blocks, schema
    )


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func(rows, offsets)` to batches of complete, sorted groups and return the yielded rows.

    Unlike `applyInArrow`, this processes many groups per call. Key columns must be non-null integers,
    and the caller is responsible for bounding the group size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for batch in filter(len, batches):
            buffered = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = run_offsets(*(buffered[name].to_numpy() for name in key_cols))
            if len(offsets) > 2:
                yield from func(buffered.slice(0, offsets[-2]), offsets[:-1])
            pending_group = buffered.slice(offsets[-2])
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return map_batches(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols, *sort_cols),
        process_groups,
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func(left_rows, right_rows)` for each key present on both sides and return the yielded rows."""
    prepare_session(left.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not (len(left_table) and len(right_table)):
            return arrow_schema.empty_table()
        results = func(
            pa.concat_batches(left_table.to_batches()),
            pa.concat_batches(right_table.to_batches()),
        )
        return pa.Table.from_batches(
            [_to_record_batch(columns, arrow_schema) for columns in results],
            arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right = right.select(*(F.col(name).alias(name) for name in right.columns))
    return (
        left.groupBy(*key_cols)
        .cogroup(right.groupBy(*key_cols))
        .applyInArrow(process_cogroup, schema)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    null_column = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [columns.get(name, null_column) for name in schema.names], schema=schema
    )
