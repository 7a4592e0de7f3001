"""The fare store: a single-writer directory of Parquet tables."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join, split_by_bloom_filter
from faretrail.functions.times import utc_date
from faretrail.scratch import new_scratch_path
from faretrail.sources import filesystem, tables
from faretrail.sources.layout import Day, LayoutSnapshot
from faretrail.sources.notes import CommitLog, MetadataStore
from faretrail.sources.schemas import ARCHIVE_INDEX, LIVE_TABLES, OFFERS, Table
from faretrail.sources.tables import (
    day_partition_value,
    empty_table,
    read_days,
    read_table,
)
from faretrail.sources.versions import VersionedFolder

# Number of IDs reserved per insert: about 10^12, which leaves room for eight million inserts.
ID_BLOCK_SIZE = 2**40

_MISMATCHED_ROUTES = "_stray_routes"
_ID_RESERVATIONS = "_reserved_ids"


class StoreError(Exception):
    """Raised when the store path is missing or the store's state does not allow the job to run."""


class PartitionRewrite(NamedTuple):
    """Rows that overwrite the given day partitions of a table. If `days` is empty, they are appended."""

    table: Table
    rows: DataFrame
    days: Collection[Day] = ()


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct UTC dates of a timestamp column. Dates are few enough to collect safely."""
    return sorted(df.select(F.collect_set(utc_date(column))).first()[0])


class Store:
    """The tables under `root`. A table that does not exist yet reads as empty.

    A store can overlay a read-only `base`, such as an archive or another store. Reads then return the
    union of both and writes go to `root`, so historical data can be extended without copying it.
    """

    def __init__(
        self, spark: SparkSession, root: str | None, base: str | None = None
    ) -> None:
        if not root:
            raise StoreError("A store path is required")
        self.spark = spark
        self.root = root
        self.folders = [root, base] if base else [root]
        self._files = filesystem.HadoopFileSystem(spark)

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> "Store":
        """Create a store in the shared scratch directory, for running a job without modifying `base`."""
        return cls(spark, new_scratch_path(spark, "store"), base)

    def layout(self) -> LayoutSnapshot:
        return LayoutSnapshot(self._files, self.folders)

    def journal(self, table: Table) -> CommitLog:
        return CommitLog(self._files, self.folders, table.name)

    def notes(self, namespace: str) -> MetadataStore:
        """Return the metadata store in which a job persists its state for this store."""
        return MetadataStore(self._files, f"{self.root}/_{namespace}")

    def path(self, table: Table) -> str:
        """Return the directory that the table's new rows are written to."""
        return self.layout().target(table)

    def create_missing(self, *tables: Table) -> None:
        for table in tables:
            filesystem.create_directory(self.spark, self.path(table))
            if table in LIVE_TABLES:
                filesystem.create_directory(self.spark, self.journal(table).folders[0])

    def require(self, *tables: Table) -> None:
        if missing := [table.name for table in tables if not self._folders_with(table)]:
            raise StoreError(f"No store at {self.root}: it lacks {', '.join(missing)}")

    def read(self, table: Table) -> DataFrame:
        if table.by_day_of:
            return self.read_days(table, None)
        if table.versioned and self._versions(table).latest():
            return read_table(self.spark, self.root, table)
        dfs = [
            read_table(self.spark, folder, table)
            for folder in self._folders_with(table)
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_table(self.spark, table)
        )

    def read_days(self, table: Table, days: Collection[Day] | None) -> DataFrame:
        """Read the rows for the given UTC days, or all rows if `days` is None."""
        return read_days(self.spark, self.layout(), table, days)

    def read_known(
        self, table: Table, days: Collection[Day] | None = None
    ) -> DataFrame:
        """Read both live and archived journeys or offers, without their document columns."""
        layout = self.layout()
        index_table = ARCHIVE_INDEX[table.name]
        live_df, archived_df = (
            read_days(self.spark, layout, source, days)
            for source in (table, index_table)
        )
        return live_df.select(*index_table.columns).union(archived_df)

    def read_inserts(self, table: Table, after: int, up_to: int) -> DataFrame:
        """Read the live rows added by inserts in `(after, up_to]`, scanning only the partitions they wrote to."""
        df = self.read_days(table.in_full, self.journal(table).days(after, up_to))
        return df.where(
            F.coalesce("insert_no", F.lit(0)).between(after + 1, up_to)
        ).select(*table.columns)

    def read_referred(self, table: Table, offers_df: DataFrame) -> DataFrame:
        """Read the arrival-day partitions of a journey table referenced by these `OFFERS.in_full` rows.

        Spark's dynamic partition pruning would list every partition first, and by default needs a broadcast join.
        An offer with a null `arrival`, such as one from a plain export, may reference any partition.
        """
        if not self.layout().locate(table).day_folders:
            return self.read(table)
        days = [
            day for (day,) in offers_df.select(utc_date("arrival")).distinct().collect()
        ]
        return self.read_days(table, None if None in days else days)

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows and return the row count. The caller must ensure that their keys and IDs are new.

        An offer must include its journey's route, and should include its `arrival`.
        """
        layout = self.layout()
        path = layout.target(table)
        # An unpartitioned table stays unpartitioned, since Spark cannot read both layouts in one directory.
        by_day = bool(table.by_day_of) and not layout.is_plain(path, table)
        if table not in LIVE_TABLES:
            return tables.write_rows(df, table, path, by_day)["row_count"]
        commit_log = self.journal(table)
        insert_no = self.settle_inserts(table) + 1
        commit_log.begin(insert_no)
        metrics = tables.write_rows(
            df.withColumn("insert_no", F.lit(insert_no)), table, path, by_day
        )
        commit_log.finish(insert_no, metrics["row_count"], metrics["days"])
        return metrics["row_count"]

    def append_missing(self, table: Table, df: DataFrame) -> int:
        """Append only the rows whose key is not stored yet, which makes the call idempotent."""
        return self.append(table, self.missing(table, df))

    def missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not stored yet."""
        if not self._may_hold_rows(table):
            return df
        if table.by_day_of:
            keys_df = df.select(
                *(F.col(name).cast(table.columns[name]) for name in table.key)
            )
            existing_df, _ = split_by_bloom_filter(
                self.read_days(table, collect_distinct_days(df, table.by_day_of)),
                keys_df,
                table.key,
            )
        else:
            existing_df = self.read(table)
        return null_safe_join(
            df, existing_df.select(*table.key).distinct(), table.key, "left_anti"
        )

    def settle_inserts(self, table: Table) -> int:
        """Return the last insert number. If that insert was interrupted, first record its writes in the commit log."""
        commit_log = self.journal(table)
        insert_no = commit_log.last_begun()
        if insert_no > commit_log.last_finished():
            written_df = self.read(table.in_full).where(F.col("insert_no") == insert_no)
            commit_log.finish(
                insert_no,
                *written_df.select(
                    F.count("*"), F.collect_set(day_partition_value(table))
                ).first(),
            )
        return insert_no

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically replace a versioned table with a new version."""
        self._versions(table).write_next(df.select(*table.columns))

    def rewrite(
        self, *rewrites: PartitionRewrite, archive: "Store | None" = None
    ) -> None:
        """Atomically overwrite day partitions of the journeys and offers and append to their archive index.

        The superseded files are left for a retention policy to delete; see `LayoutSnapshot.obsolete_folders`.
        """
        if not self.offers_follow_routes():
            self.note_stray_routes()
        layout = self.layout()
        rewrite_dir = f"live-{layout.rewrites + 1:08d}-{uuid4().hex[:8]}"
        for table, df, _ in rewrites:
            tables.write_rows(
                df,
                table,
                f"{self.root}/{rewrite_dir}/{table.name}.parquet",
                by_day=True,
            )
        for table in LIVE_TABLES:
            filesystem.create_directory(
                self.spark, f"{self.root}/{rewrite_dir}/{table.name}.parquet"
            )
        archive_paths = (
            [filesystem.qualify_path(self.spark, folder) for folder in archive.folders]
            if archive
            else []
        )
        layout.switch(
            rewrite_dir,
            {table.name: days for table, _, days in rewrites},
            archive_paths,
        )

    def highest_id(self, table: Table, *child_tables: Table) -> int:
        """Return the table's maximum ID, at least 0. Child tables count too, so orphaned foreign keys are not reused."""
        dfs = (
            self.read_known(source) if source in LIVE_TABLES else self.read(source)
            for source in (table, *child_tables)
        )
        ids_df = reduce(DataFrame.union, (df.select(table.id_column) for df in dfs))
        return ids_df.selectExpr(f"greatest(max({table.id_column}), 0)").first()[0]

    def reserve_ids(self, table: Table, *child_tables: Table) -> int:
        """Reserve a block of IDs for one insert and return the ID immediately before the block.

        The end of each block is persisted in the store, so only the first insert scans existing IDs.
        """
        reservations_dir = f"{self.root}/{_ID_RESERVATIONS}/{table.name}"
        block_ends = filesystem.list_directory(self.spark, reservations_dir)
        id_offset = (
            int(block_ends[-1]) if block_ends else self.highest_id(table, *child_tables)
        )
        filesystem.create_file(
            self.spark, f"{reservations_dir}/{id_offset + ID_BLOCK_SIZE:019d}"
        )
        return id_offset

    def has_own_ids(self) -> bool:
        return filesystem.exists(self.spark, f"{self.root}/{_ID_RESERVATIONS}")

    def note_stray_routes(self) -> None:
        """Record that some imported offers have a different route than their journey."""
        filesystem.create_directory(self.spark, f"{self.root}/{_MISMATCHED_ROUTES}")

    def offers_follow_routes(self) -> bool:
        """Return whether every offer is known to match its journey's route. Plain exports do not guarantee this."""
        has_mismatch_marker = any(
            filesystem.exists(self.spark, f"{folder}/{_MISMATCHED_ROUTES}")
            for folder in self.folders
        )
        return not (has_mismatch_marker or self.layout().locate(OFFERS).plain)

    def _versions(self, table: Table) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(table))

    def _folders_with(self, table: Table) -> list[str]:
        layout = self.layout()
        return [
            folder
            for folder in self.folders
            if filesystem.exists(self.spark, layout.target(table, folder))
        ]

    def _may_hold_rows(self, table: Table) -> bool:
        if table.by_day_of:
            return any(self.layout().locate(table))
        exists_in_base = any(
            folder != self.root for folder in self._folders_with(table)
        )
        return exists_in_base or bool(
            filesystem.list_directory(self.spark, self.path(table))
        )
