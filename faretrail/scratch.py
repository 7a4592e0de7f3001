"""Working space in the shared folder that `spark.checkpoint.dir` names, safe from lost executors."""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from faretrail.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_step_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("step_tables")
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, ready for use. Only a single machine is given one if it has none."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="faretrail-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{ensure_checkpoint_dir(spark)}/faretrail/{purpose}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute the rows once and cut their lineage, keeping their partitions and order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows once into a scratch table.

    Unlike a checkpoint, the table can be read by column and tells the optimizer its true size,
    which matters when it is joined again and again.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, purpose))


def bucketed(
    rows: DataFrame, purpose: str, key: str, buckets: int, **options: str
) -> DataFrame:
    """Like `staged`, for a table that is grouped by `key` again and again: that shuffle is done once, here.

    Only a table of the catalog can be written in buckets. The result does not need that entry, so it is dropped.
    """
    spark = rows.sparkSession
    name = f"faretrail_scratch_{uuid4().hex}"
    path = filesystem.qualify_path(spark, new_scratch_path(spark, purpose))
    with _shuffle_cleanup_enabled(spark):
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key)
        writer.saveAsTable(name, format="parquet", path=path, **options)
    _step_tables.get([]).append((spark, path))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


@contextmanager
def tidying() -> Iterator[list[tuple[SparkSession, str]]]:
    """Delete the scratch tables that are staged within this block, once it has ended well."""
    own_tables: list[tuple[SparkSession, str]] = []
    outer = _step_tables.set(own_tables)
    try:
        yield own_tables
    finally:
        _step_tables.reset(outer)
    for spark, path in own_tables:
        _delete_scratch_table(spark, path)


def tidy_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function so that its result is staged, and the tables that it staged on the way are deleted."""

    @wraps(step)
    def tidily(*args: object, **options: object) -> DataFrame:
        with tidying() as own_tables:
            result = materialize(step(*args, **options), step.__name__.strip("_"))
            kept = own_tables.pop()
        _step_tables.get([]).append(kept)
        return result

    return tidily


class LoopState:
    """The scratch table of a loop. Each pass writes a new one, which makes the one before it obsolete."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._own_path: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Stage the rows, then delete the table that the previous call wrote."""
        path = new_scratch_path(rows.sparkSession, self._purpose)
        table = _written(rows, path)
        if self._own_path:
            _delete_scratch_table(rows.sparkSession, self._own_path)
        self._own_path = path
        return table


def _written(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    _step_tables.get([]).append((rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this module has named and written in this run."""
    file_system, table = filesystem.resolve(spark, path)
    file_system.delete(table, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark free a write's shuffle files when it ends, and not at some later garbage collection.

    A session that has the setting, as those of `build_session` do, is left alone. In any other it is on
    from the first of several concurrent writes to the last.
    """
    with _shuffle_cleanup_lock:
        is_ours = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if is_ours:
            _shuffle_cleanup_ref_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if is_ours:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
