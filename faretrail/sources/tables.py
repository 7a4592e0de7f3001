"""Table readers and writers. Each table is a Parquet file or directory named `<name>.parquet`."""

from collections.abc import Collection
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faretrail.functions.times import utc_date
from faretrail.metrics import ObservedMetrics
from faretrail.sources.filesystem import HadoopFileSystem
from faretrail.sources.layout import NULL_PARTITION, Day, LayoutSnapshot
from faretrail.sources.schemas import Table
from faretrail.sources.versions import VersionedFolder

# Documents compress much better with zstd than with Snappy, Spark's default codec.
COMPRESSION = "zstd"

_CLUSTERED_MARKER = "_is_gathered"
_ROWS_PER_TASK = 100_000
_FILES_PER_SMALL_DAY = 4
_ROWS_PER_EXTRA_FILE = 5_000


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and lets each task sort its rows, documents included, in memory."""
    return max(spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK + 1)


def day_partition_value(table: Table) -> Column:
    """Return a row's day partition value as it appears in the directory name."""
    return F.coalesce(utc_date(table.by_day_of).cast("string"), F.lit(NULL_PARTITION))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    columns = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. `folder` may be a store or a plain export, and must contain the table."""
    path = f"{folder}/{table.name}.parquet"
    if (
        table.by_day_of
        and (layout := LayoutSnapshot(HadoopFileSystem(spark), [folder])).rewrites
    ):
        return read_days(spark, layout, table)
    if table.versioned and (latest := VersionedFolder(spark, path).latest()):
        path = latest[1]
    df = spark.read.schema(table.ddl).parquet(path)
    return df.drop(table.day_partition) if table.by_day_of else df


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def read_days(
    spark: SparkSession,
    layout: LayoutSnapshot,
    table: Table,
    days: Collection[Day] | None = None,
) -> DataFrame:
    """Read the given UTC days, or all days. For a partitioned table, only the requested partitions are listed."""
    location = layout.locate(table, days)
    dfs = (
        [spark.read.schema(table.ddl).parquet(*location.day_folders)]
        if location.day_folders
        else []
    )
    for path, replaced_days in location.plain.items():
        df = spark.read.schema(table.ddl).parquet(path)
        if days is not None:
            df = _filter_to_days(df, table, set(map(str, days)) - replaced_days)
        elif replaced_days:
            df = _filter_by_day(df, table, "NOT IN", replaced_days)
        dfs.append(df)
    return reduce(DataFrame.unionByName, dfs) if dfs else empty_table(spark, table)


def gathered_by_day(rows: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows by day, so that a small partition gets one file and a large one is split across tasks."""
    partition_col = table.day_partition
    return (
        rows.withColumn(partition_col, utc_date(table.by_day_of))
        .hint("rebalance", partition_col)
        .drop(partition_col)
    )


def mark_clustered(rows: DataFrame) -> DataFrame:
    """Mark rows as already clustered by day (only a few days per task), so that the write skips the shuffle."""
    return rows.withColumn(_CLUSTERED_MARKER, F.lit(True))


def is_clustered_by_day(rows: DataFrame, table: Table) -> bool:
    """Return whether the rows can be written by day without a shuffle, in memory and without many small files.

    A write sorts all rows in each task, and a decoded input split of documents is many times its size on disk.
    """
    file_key = F.spark_partition_id().alias("task"), day_partition_value(table).alias(
        "day"
    )
    file_sizes_df = rows.groupBy(*file_key).agg(F.count("*").alias("size"))
    file_sizes_df = file_sizes_df.withColumn(
        "task_size", F.sum("size").over(Window.partitionBy("task"))
    )
    max_files = (
        F.count_distinct("day") * _FILES_PER_SMALL_DAY
        + F.sum("size") / _ROWS_PER_EXTRA_FILE
    )
    return bool(
        file_sizes_df.select(
            (F.count("*") <= max_files) & (F.max("task_size") <= _ROWS_PER_TASK)
        ).first()[0]
    )


def write_rows(
    rows: DataFrame, table: Table, path: str, by_day: bool
) -> ObservedMetrics:
    """Append rows using the table's schema, filling any missing metadata columns with nulls.

    Returns the `row_count` and `days` metrics, both observed during the write itself.
    """
    is_clustered = _CLUSTERED_MARKER in rows.columns
    null_defaults = dict.fromkeys(table.bookkeeping.keys() - set(rows.columns), "NULL")
    columns = table.in_full.columns.items()
    rows = rows.selectExpr(
        *(
            f"CAST({null_defaults.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in columns
        )
    )
    metrics = ObservedMetrics(
        row_count=F.count("*"),
        days=F.collect_set(
            day_partition_value(table) if table.by_day_of else F.lit(NULL_PARTITION)
        ),
    )
    if by_day:
        partition_col = table.day_partition
        clustered_df = rows if is_clustered else gathered_by_day(rows, table)
        observed_df = metrics.watch(
            clustered_df.withColumn(partition_col, utc_date(table.by_day_of))
        )
        # Sorting by route keeps similar documents adjacent, which improves compression.
        writer = observed_df.sortWithinPartitions(
            partition_col, "route_id", *table.key
        ).write.partitionBy(partition_col)
    else:
        writer = metrics.watch(rows).write
    # Writes with the same attempt ID share a staging directory, so a commit would also
    # publish any files left there by a killed job.
    writer = writer.option("mapreduce.job.application.attempt.id", uuid4().int % 2**31)
    writer.mode("append").parquet(path, compression=COMPRESSION)
    return metrics


def _filter_to_days(rows: DataFrame, table: Table, days: set[str]) -> DataFrame:
    if NULL_PARTITION not in days:
        # Unlike the IN filter on days, a timestamp range is pushed down to the Parquet reader.
        bounds = f"TIMESTAMP '{min(days)} 00:00:00Z' AND TIMESTAMP '{max(days)} 23:59:59.999999Z'"
        rows = rows.where(f"{table.by_day_of} BETWEEN {bounds}")
    return _filter_by_day(rows, table, "IN", days)


def _filter_by_day(
    rows: DataFrame, table: Table, operator: str, days: set[str]
) -> DataFrame:
    day_literals = ", ".join(f"'{day}'" for day in sorted(days))
    return (
        rows.withColumn("_day", day_partition_value(table))
        .where(f"_day {operator} ({day_literals})")
        .drop("_day")
    )
