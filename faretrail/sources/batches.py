"""Tables written by a streaming query, one micro-batch at a time.

Spark may replay a batch after a restart. Each batch is written as a version numbered by its batch id,
so replays are idempotent and a batch can read the table exactly as of the previous batch.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.algorithms.keys import first_per_key, null_safe_join
from faretrail.functions.times import DAY_SECONDS
from faretrail.sources import filesystem
from faretrail.sources.schemas import Table
from faretrail.sources.tables import empty_table
from faretrail.sources.versions import VersionedFolder

# Prime, so the id blocks of successive inserts, which are a power of two apart, map to different partitions.
MAX_PARTITIONS = 32_749


def partition_by_id_range(column: str, ids_per_partition: int = 1 << 22) -> Column:
    """Partition by fixed-size id range. Each insert has its own ids, so a batch touches only recent partitions."""
    return F.expr(f"{column} DIV {ids_per_partition}")


def partition_by_period(column: str, days: int) -> Column:
    """Partition a timestamp column into intervals of `days` days."""
    return F.expr(f"unix_seconds({column}) DIV {days * DAY_SECONDS}")


class _BatchTable:
    def __init__(self, spark: SparkSession, folder: str, table: Table) -> None:
        self.spark = spark
        self.table = table
        self._batches = VersionedFolder(spark, f"{folder}/{table.name}/batches")

    def _write(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        if self._batches.between(batch_id, batch_id):
            # A replayed batch must still be evaluated, or upstream stateful operators lose its state updates.
            df.write.format("noop").mode("append").save()
        else:
            self._batches.write(df, batch_id, partition_by)


class AppendTable(_BatchTable):
    """Append-only table that writes each batch exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._write(df.select(*self.table.columns), batch_id)

    def read(self) -> DataFrame:
        paths = self._batches.between(0).values()
        return (
            self.spark.read.schema(self.table.ddl).parquet(*paths)
            if paths
            else empty_table(self.spark, self.table)
        )


class UpsertTable(_BatchTable):
    """Merge-on-read table: each batch writes only changed rows, and reads return the latest row per key.

    Rows are partitioned by `part`, an integer derived from their key, so a lookup scans only the partitions
    of its keys. Every `compact_every` batches, the changed partitions are compacted into a snapshot that
    omits deleted rows. Earlier batches are then needed only for time travel.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        part: Column | None = None,
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, folder, table)
        self.compact_every = compact_every
        self._part = (
            F.lit(0)
            if part is None
            else F.coalesce(F.pmod(part, F.lit(MAX_PARTITIONS)), F.lit(0))
        )
        self._snapshots = VersionedFolder(spark, f"{folder}/{table.name}/snapshots")

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert a batch that has one row per key, and write tombstones for the keys in `deleted`."""
        changes = self._stamped(df, batch_id)
        if deleted is not None:
            deleted_keys = empty_table(self.spark, self.table).unionByName(
                deleted.select(*self.table.key), True
            )
            changes = changes.union(
                self._stamped(deleted_keys, batch_id, is_deleted=True)
            )
        self._write(changes, batch_id, ["part"])
        last_compacted_id, _ = self._snapshots.latest(batch_id) or (-1, None)
        if batch_id - max(last_compacted_id, 0) >= self.compact_every:
            self._fold(
                self._batches.between(last_compacted_id + 1, batch_id).values(),
                batch_id,
            )

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the current table, or its state as of batch `up_to`."""
        return self._newest(self._rows(up_to))

    def lookup(self, keys: DataFrame, up_to: int) -> DataFrame:
        """Return the rows matching `keys` as of batch `up_to`. `keys` needs the columns that `part` derives from."""
        partitions = {
            f"part={part}" for part in keys.select(F.collect_set(self._part)).first()[0]
        }
        return self._newest(
            null_safe_join(
                self._rows(up_to, partitions),
                keys.distinct(),
                keys.columns,
                "left_semi",
            )
        )

    def _fold(self, batch_paths: Collection[str], batch_id: int) -> None:
        changed_partitions = {
            name for path in batch_paths for name in self._part_folders(path)
        }
        compacted = self._stamped(
            self._newest(self._rows(batch_id, changed_partitions)), batch_id
        )
        # Add a sentinel row per partition, ignored on read, so an emptied one doesn't fall back to an older snapshot.
        partition_ids = ", ".join(
            name.removeprefix("part=") for name in changed_partitions
        )
        sentinels = self.spark.sql(
            f"SELECT -1L AS batch_id, true AS is_deleted, explode(array({partition_ids})) AS part"
        )
        self._snapshots.write(
            compacted.unionByName(sentinels, allowMissingColumns=True),
            batch_id,
            ["part"],
        )

    def _stamped(
        self, df: DataFrame, batch_id: int, is_deleted: bool = False
    ) -> DataFrame:
        metadata_cols = F.lit(batch_id).cast("long").alias("batch_id"), F.lit(
            is_deleted
        ).alias("is_deleted")
        return df.select(*self.table.columns, *metadata_cols, self._part.alias("part"))

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_df = first_per_key(
            df, self.table.key, [F.desc("batch_id"), "is_deleted"]
        )
        return latest_df.where("is_deleted IS NOT TRUE").drop("batch_id", "is_deleted")

    def _rows(
        self, up_to: int | None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read each partition's latest snapshot and the changes written since."""
        snapshots = self._snapshots.between(0, up_to)
        snapshot_dirs = {
            name: folder
            for path in snapshots.values()
            for name, folder in self._part_folders(path).items()
        }
        batch_dirs = map(
            self._part_folders,
            self._batches.between(max(snapshots, default=-1) + 1, up_to).values(),
        )
        paths = [
            path
            for dirs in (snapshot_dirs, *batch_dirs)
            for name, path in dirs.items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return self._stamped(empty_table(self.spark, self.table), 0).drop("part")
        return self.spark.read.schema(
            f"{self.table.ddl}, batch_id bigint, is_deleted boolean"
        ).parquet(*paths)

    def _part_folders(self, version_path: str) -> dict[str, str]:
        names = filesystem.list_directory(self.spark, version_path)
        return {
            name: f"{version_path}/{name}" for name in names if name.startswith("part=")
        }
