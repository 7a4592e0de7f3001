"""Versioned tables that are replaced atomically, without overwriting any file.

Each write goes to a new directory, `v<number>-<attempt>`, and becomes visible only once Spark has written
its `_SUCCESS` marker. An interrupted write therefore leaves the previous version current.
"""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from faretrail.sources import filesystem

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class VersionedFolder:
    """A directory of numbered table versions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def latest(self, max_version: int | None = None) -> tuple[int, str] | None:
        """Return the number and path of the latest complete version, optionally capped at `max_version`."""
        for version, path in reversed(self._attempts()):
            if (max_version is None or version <= max_version) and self._is_complete(
                path
            ):
                return version, path
        return None

    def between(
        self, min_version: int, max_version: int | None = None
    ) -> dict[int, str]:
        """Return the paths of the complete versions in the inclusive range, keyed by version number."""
        return {
            version: path
            for version, path in self._attempts()
            if min_version <= version
            and (max_version is None or version <= max_version)
            and self._is_complete(path)
        }

    def write(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> str:
        """Write a version and return its path."""
        path = f"{self.folder}/v{version:08d}-{uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(path)
        return path

    def write_next(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        latest = self.latest()
        return self.write(df, latest[0] + 1 if latest else 1, partition_by)

    def _attempts(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            filesystem.list_directory(self.spark, self.folder),
        )
        return sorted(
            (int(match[1]), f"{self.folder}/{match[0]}") for match in matches if match
        )

    def _is_complete(self, path: str) -> bool:
        return filesystem.exists(self.spark, f"{path}/_SUCCESS")


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as the next version in `folder` and return a DataFrame that reads it back."""
    path = VersionedFolder(df.sparkSession, folder).write_next(df, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_latest_version(
    spark: SparkSession, folder: str, ddl: str | None = None
) -> DataFrame:
    """Read the latest complete version in `folder`."""
    latest = VersionedFolder(spark, folder).latest()
    if latest is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return (spark.read.schema(ddl) if ddl else spark.read).parquet(latest[1])
