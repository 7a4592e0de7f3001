"""Numbered JSON metadata files that record the operations applied to a store.

This module and `layout` do not need a Spark session, so a streaming source can use them in its own process.
"""

import json
from collections.abc import Iterable
from typing import Protocol


class FileSystem(Protocol):
    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""

    def is_file(self, path: str) -> bool: ...

    def read(self, path: str) -> bytes: ...

    def publish(self, path: str, content: bytes) -> None:
        """Write a small file atomically, failing if it exists."""


class MetadataStore:
    """A directory of numbered, immutable JSON metadata files."""

    def __init__(self, fs: FileSystem, folder: str, suffix: str = ".json") -> None:
        self._files = fs
        self._folder = folder
        self._suffix = suffix

    def numbers(self) -> list[int]:
        stems = (
            name.removesuffix(self._suffix) for name in self._files.names(self._folder)
        )
        return [int(stem) for stem in stems if stem.isdigit()]

    def last_number(self) -> int:
        return max(self.numbers(), default=0)

    def latest(self) -> dict | None:
        return self.read(number) if (number := self.last_number()) else None

    def read(self, number: int) -> dict:
        return json.loads(self._files.read(self._path(number)))

    def write(self, number: int, content: dict) -> None:
        self._files.publish(self._path(number), json.dumps(content).encode())

    def write_next(self, content: dict) -> None:
        self.write(self.last_number() + 1, content)

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}{self._suffix}"


class CommitLog:
    """Log of the inserts into one table of a store and its base store, numbered from 1.

    An insert reserves a number, writes it to its rows as `insert_no`, then commits with its row count and
    days. A row keeps its insert number when it is moved. Rows without one belong to insert 0.
    """

    def __init__(self, fs: FileSystem, folders: Iterable[str], table_name: str) -> None:
        self.folders = [f"{folder}/_inserts/{table_name}" for folder in folders]
        self._begun = [MetadataStore(fs, folder, ".begun") for folder in self.folders]
        self._finished = [MetadataStore(fs, folder) for folder in self.folders]

    def last_begun(self) -> int:
        return max(log.last_number() for log in self._begun)

    def last_finished(self) -> int:
        return max(log.last_number() for log in self._finished)

    def begin(self, insert_no: int) -> None:
        self._begun[0].write(insert_no, {})

    def finish(self, insert_no: int, row_count: int, days: Iterable[str]) -> None:
        self._finished[0].write(
            insert_no, {"row_count": row_count, "days": sorted(days)}
        )

    def days(self, after: int, up_to: int) -> set[str] | None:
        """Return the days written by inserts in `(after, up_to]`, or None (any day) if that includes insert 0."""
        if after < 0:
            return None
        commits = (
            (log, number)
            for log in self._finished
            for number in log.numbers()
            if after < number <= up_to
        )
        return {day for log, number in commits for day in log.read(number)["days"]}
