"""Streaming readers for landing directories and stores, and support for jobs that process available data and exit."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from faretrail.sources import filesystem
from faretrail.sources.feed import read_table_stream
from faretrail.sources.schemas import OFFER_REVISIONS, Table
from faretrail.sources.store import Store

Source = Store | str


def read_stream(
    spark: SparkSession, source: Source, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream a store's table, or the Parquet files under a path using the table's declared schema.

    For a path that is not a store's table, each batch reads all new files unless limited by `max_files`.
    """
    if store := resolve_store(spark, source, table):
        return read_table_stream(store, table)
    return _file_stream_reader(spark, max_files).schema(table.ddl).parquet(source)


def resolve_store(spark: SparkSession, source: Source, table: Table) -> Store | None:
    """Return the store a source refers to, if any. A store's table path also resolves, since its data can move."""
    if isinstance(source, Store):
        return source
    folder, _, name = source.rstrip("/").rpartition("/")
    store = Store(spark, folder or ".")
    is_store_table = name == f"{table.name}.parquet" and filesystem.exists(
        spark, store.journal(table).folders[0]
    )
    return store if is_store_table else None


def read_revision_stream(store: Store) -> DataFrame | None:
    """Stream each of the store's price revisions once, or return None if there are none yet.

    The revision log is append-only, so it can be read directly as a file stream.
    """
    log_path = store.path(OFFER_REVISIONS)
    return (
        read_stream(store.spark, log_path, OFFER_REVISIONS)
        if filesystem.exists(store.spark, log_path)
        else None
    )


def read_line_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the lines of the text files under `folder`. `file_name` is the file's path relative to `folder`.

    Files must appear atomically, e.g. by a rename. Pass each batch through `add_line_ids`.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no landing folder {folder}")
    depth = len(
        [
            segment
            for segment in filesystem.qualify_path(spark, folder).split("/")
            if segment
        ]
    )
    path_segments = F.array_remove(F.split("_metadata.file_path", "/"), "")
    encoded_name = F.array_join(
        F.slice(path_segments, depth + 1, F.size(path_segments)), "/"
    )
    # Spark orders files by modification time. Glob matches are sorted, so ties are broken by name.
    lines_df = _file_stream_reader(spark, max_files).text(f"{folder}/[^_.]*")
    return lines_df.select(
        F.expr(
            "struct(_metadata.file_modification_time, _metadata.file_path, _metadata.file_block_start) AS block"
        ),
        F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("line_text"),
    )


def add_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a `line_id` that orders a batch's lines by file modification time, file path and position in the file.

    Batches follow the same order, so it holds across the whole stream regardless of batch boundaries.
    """
    line_id = F.struct("block", F.monotonically_increasing_id().alias("place"))
    return lines_df.select(line_id.alias("line_id"), "file_name", "line_text")


def _file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, which could skip backfills.
    reader = spark.readStream.option("recursiveFileLookup", "true").option(
        "maxFileAge", "36500d"
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch that is new since the last checkpoint, then stop."""
    log_listings = (
        filesystem.list_directory(
            stream_df.sparkSession, f"{checkpoint_dir}/{log_name}"
        )
        for log_name in ("offsets", "commits")
    )
    last_started, last_committed = (
        max(map(int, filter(str.isdigit, names)), default=-1) for names in log_listings
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    # A Python data source yields one batch per query start, so replaying an uncommitted batch needs a second start.
    for _ in range(1 if last_started == last_committed else 2):
        _run_with_retries(writer.trigger(availableNow=True))


def _run_with_retries(writer: DataStreamWriter, attempts: int = 4) -> None:
    try:
        writer.start().awaitTermination()
    except StreamingQueryException as exc:
        # Spark allows a Python data source worker ten seconds to start, which can time out on a busy machine.
        if attempts == 1 or "failed to connect back" not in str(exc):
            raise
        _run_with_retries(writer, attempts - 1)


class StreamJob(ABC):
    """Base class for jobs that update a table from landed files or a store. Table and checkpoint share a directory."""

    reads_documents = False

    def __init__(self, spark: SparkSession, folder: str, table: Table) -> None:
        self.spark = spark
        self.progress = f"{folder}/{table.name}/progress"

    @abstractmethod
    def update(self, *sources: Source) -> None:
        """Process the data added to the sources since the last call."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""
