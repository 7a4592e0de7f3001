"""Tracks which directories hold the current data of each day-partitioned table.

Files are immutable. To remove rows, a job rewrites the affected day partitions into the directory of a new
*generation*, then commits one manifest that swaps them in. Other partitions stay in place, and subsequent
inserts go to the latest generation.
"""

from collections.abc import Collection, Iterable, Mapping
from datetime import date
from typing import NamedTuple

from faretrail.sources.notes import FileSystem, MetadataStore
from faretrail.sources.schemas import ARCHIVE_INDEX, LIVE_TABLES, Table

Day = date | str

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

REWRITTEN_TABLES = (*LIVE_TABLES, *ARCHIVE_INDEX.values())

_INITIAL_GENERATION = {
    "number": 0,
    "folder": "",
    "kept": {},
    "replaced": {},
    "archives": [],
}


class DataLocation(NamedTuple):
    """Day partition directories, and unpartitioned (`plain`) paths mapped to their superseded days."""

    day_folders: list[str]
    plain: dict[str, set[str]]


def parse_partition_day(partition_path: str) -> str:
    return partition_path.rpartition("=")[2]


class LayoutSnapshot:
    """A point-in-time view of the table layout in a root directory and the base directories it extends."""

    def __init__(self, fs: FileSystem, folders: Iterable[str]) -> None:
        self._files = fs
        self._generations = {
            folder: self._notes(folder).latest() or _INITIAL_GENERATION
            for folder in folders
        }
        self._root = next(iter(self._generations))

    @property
    def rewrites(self) -> int:
        return sum(generation["number"] for generation in self._generations.values())

    @property
    def archives(self) -> list[str]:
        """The directories to which rows have been archived."""
        return sorted(
            {
                archive
                for generation in self._generations.values()
                for archive in generation["archives"]
            }
        )

    def target(self, table: Table, folder: str | None = None) -> str:
        """Return the directory to which the table's new rows are written."""
        return f"{folder or self._root}/{self._newest(folder or self._root, table)}"

    def locate(self, table: Table, days: Collection[Day] | None = None) -> DataLocation:
        """Return the data paths for the given days (default: all), without listing individual partitions."""
        requested = None if days is None else set(map(str, days))
        location, replaced = DataLocation([], {}), set()
        for folder, generation in self._generations.items():
            for path in self._day_folders(folder, table):
                if parse_partition_day(path) not in replaced and (
                    requested is None or parse_partition_day(path) in requested
                ):
                    location.day_folders.append(f"{folder}/{path}")
            replaced = replaced.union(generation["replaced"].get(table.name, ()))
            initial_path = f"{folder}/{table.name}.parquet"
            if (requested is None or requested - replaced) and self.is_plain(
                initial_path, table
            ):
                location.plain[initial_path] = replaced
        return location

    def is_plain(self, path: str, table: Table) -> bool:
        """Return whether the path contains data that is not partitioned by day, such as an export."""
        ignored_prefixes = ("_", ".", f"{table.day_partition}=")
        return self._files.is_file(path) or not all(
            name.startswith(ignored_prefixes) for name in self._files.names(path)
        )

    def switch(
        self,
        folder_name: str,
        replaced: Mapping[str, Collection[Day]],
        archives: Collection[str],
    ) -> None:
        """Atomically commit an already written generation, superseding the `replaced` days of each table."""
        previous = self._generations[self._root]
        manifest = {
            "number": previous["number"] + 1,
            "folder": folder_name,
            "kept": {},
            "replaced": {},
        }
        for table in REWRITTEN_TABLES:
            days = set(map(str, replaced.get(table.name, ())))
            current_paths = self._day_folders(self._root, table)
            manifest["kept"][table.name] = [
                path for path in current_paths if parse_partition_day(path) not in days
            ]
            manifest["replaced"][table.name] = sorted(
                days.union(previous["replaced"].get(table.name, ()))
            )
        self._notes(self._root).write(
            manifest["number"],
            manifest | {"archives": sorted({*previous["archives"], *archives})},
        )

    def obsolete_folders(self) -> list[str]:
        """Return unreferenced partition directories, either superseded or orphaned by an interrupted job."""
        generation_prefixes = [
            "",
            *(
                f"{name}/"
                for name in self._files.names(self._root)
                if name.startswith("live-")
            ),
        ]
        obsolete = set()
        for table in REWRITTEN_TABLES:
            for prefix in generation_prefixes:
                obsolete.update(
                    self._listed_days(
                        self._root, f"{prefix}{table.name}.parquet", table
                    )
                )
            obsolete.difference_update(self._day_folders(self._root, table))
        return [f"{self._root}/{path}" for path in sorted(obsolete)]

    def _notes(self, folder: str) -> MetadataStore:
        return MetadataStore(self._files, f"{folder}/_generations")

    def _newest(self, folder: str, table: Table) -> str:
        generation = self._generations[folder]
        return (
            f"{generation['folder']}/" * (table.name in generation["kept"])
            + f"{table.name}.parquet"
        )

    def _day_folders(self, folder: str, table: Table) -> list[str]:
        retained_paths = self._generations[folder]["kept"].get(table.name, [])
        return retained_paths + self._listed_days(
            folder, self._newest(folder, table), table
        )

    def _listed_days(self, folder: str, path: str, table: Table) -> list[str]:
        names = self._files.names(f"{folder}/{path}")
        return [
            f"{path}/{name}"
            for name in names
            if name.startswith(f"{table.day_partition}=")
        ]
