"""Streaming source that delivers each row of a store's journeys or offers exactly once.

A file source would reprocess a row whenever its day partition is rewritten, and miss one that was archived
before being read. This source uses insert numbers as offsets instead. A micro-batch contains the rows in a
range of insert numbers, read from their current location: the live partitions or the archive index.

Tasks access the store through `pyarrow.fs`, so it must be on HDFS, an object store or a shared mount.
"""

import json
import re
import threading
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import faretrail.sources
from faretrail.sources import filesystem
from faretrail.sources.layout import LayoutSnapshot
from faretrail.sources.notes import CommitLog
from faretrail.sources.schemas import ARCHIVE_INDEX, LIVE_TABLES, PAST_DOCUMENTS, Table
from faretrail.sources.store import Store

# Pickle the source by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(faretrail.sources)

TASK_BYTES = 64 << 20

_FILE_OPEN_COST_BYTES = 1 << 20
_BATCH_ROWS = 8192
_DOCUMENT_POINTER_FIELDS = [
    ("digest", pa.binary()),
    ("arrival", pa.timestamp("us", "UTC")),
]

# Spark rejects a data source that two threads register concurrently.
_registration_lock = threading.Lock()


def read_table_stream(
    store: Store, table: Table, payloads: bool = False, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return a streaming DataFrame of all past and future rows inserted into the table.

    A row is delivered in the first micro-batch after its insert commits, regardless of its date. Moving or
    revising a row never redelivers it. Offers include their payloads only if `payloads` is set, in which
    case the payloads of archived offers are fetched from the archive.
    """
    store.require(table)
    with _registration_lock:
        store.spark.dataSource.register(StoreFeed)
    folders = [filesystem.qualify_path(store.spark, folder) for folder in store.folders]
    reader = store.spark.readStream.format(StoreFeed.name())
    reader = reader.schema((table if payloads else ARCHIVE_INDEX[table.name]).ddl)
    return reader.load(
        folders=json.dumps(folders), table_name=table.name, task_bytes=task_bytes
    )


class StoreFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return "faretrail_store"

    def streamReader(self, schema: StructType) -> "InsertReader":
        (table,) = (
            table for table in LIVE_TABLES if table.name == self.options["table_name"]
        )
        folders = json.loads(self.options["folders"])
        task_bytes = int(self.options["task_bytes"])
        return InsertReader(folders, table, to_arrow_schema(schema), task_bytes)


class _FileSplit(NamedTuple):
    """One of `shares` equal splits of a file's row groups. Rows on `replaced` days are superseded and skipped."""

    path: str
    share: int
    shares: int
    size: int
    replaced: set[str]
    is_archived: bool


class _ReadTask(NamedTuple):
    inserts: range
    splits: list[_FileSplit]
    archives: list[str]


class InsertReader(DataSourceStreamReader):
    def __init__(
        self, folders: list[str], table: Table, schema: pa.Schema, task_bytes: int
    ) -> None:
        self._files = ArrowFileReader()
        self._folders = folders
        self._table = table
        self._schema = schema
        self._task_bytes = task_bytes
        self._journal = CommitLog(self._files, folders, table.name)

    def initialOffset(self) -> dict:
        return {"insert": -1}

    def latestOffset(self) -> dict:
        return {"insert": self._journal.last_finished()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Pack the file splits for the days written in this offset range into tasks of roughly equal size."""
        inserts = range(start["insert"] + 1, end["insert"] + 1)
        layout = LayoutSnapshot(self._files, self._folders)
        split_groups, group_bytes = [[]], 0
        for split in self._splits(
            layout, self._journal.days(start["insert"], end["insert"])
        ):
            if group_bytes >= self._task_bytes:
                split_groups.append([])
                group_bytes = 0
            split_groups[-1].append(split)
            group_bytes += split.size + _FILE_OPEN_COST_BYTES
        return [
            InputPartition(_ReadTask(inserts, splits, layout.archives))
            for splits in split_groups
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        task = partition.value
        for split in task.splits:
            if split.is_archived and "payload" in self._schema.names:
                offers = list(
                    self._rows(
                        split,
                        task.inserts,
                        pa.schema([*self._schema, *_DOCUMENT_POINTER_FIELDS]),
                    )
                )
                yield from (
                    self._with_documents(pa.Table.from_batches(offers), task.archives)
                    if offers
                    else ()
                )
            else:
                yield from self._rows(split, task.inserts, self._schema)

    def _splits(
        self, layout: LayoutSnapshot, days: set[str] | None
    ) -> Iterator[_FileSplit]:
        for table in (self._table, ARCHIVE_INDEX[self._table.name]):
            location = layout.locate(table, days)
            for data_path, replaced in (
                dict.fromkeys(location.day_folders, frozenset()) | location.plain
            ).items():
                for path, size in self._files.data_files(data_path):
                    num_splits = size // self._task_bytes + 1
                    for index in range(num_splits):
                        yield _FileSplit(
                            path,
                            index,
                            num_splits,
                            size // num_splits,
                            replaced,
                            table is not self._table,
                        )

    def _rows(
        self, split: _FileSplit, inserts: range, schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        read_schema = schema.append(pa.field("insert_no", pa.int64()))
        insert_no = pc.coalesce(pc.field("insert_no"), pc.scalar(0))
        predicate = (insert_no >= inserts.start) & (insert_no < inserts.stop)
        if split.replaced:
            predicate &= ~_to_utc_day(pc.field(self._table.by_day_of)).isin(
                sorted(split.replaced)
            )
        with self._files.open(split.path) as source:
            file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
            row_groups = range(split.share, file.num_row_groups, split.shares)
            row_groups = [
                index
                for index in row_groups
                if _may_contain_inserts(file.metadata.row_group(index), inserts)
            ]
            for batch in file.iter_batches(
                _BATCH_ROWS, row_groups, read_schema.names, use_threads=False
            ):
                rows = (
                    _conform_to_schema(batch, read_schema)
                    .filter(predicate)
                    .drop_columns("insert_no")
                )
                yield from filter(len, rows.to_batches())

    def _with_documents(
        self, offers: pa.Table, archives: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Join offers to their archived payloads in a single scan of the matching arrival-date partitions."""
        yield from offers.filter(pc.is_null(offers["digest"])).select(
            self._schema.names
        ).to_batches(_BATCH_ROWS)
        pending = offers.filter(pc.is_valid(offers["digest"]))
        pending = pending.append_column("document", _build_document_keys(pending))
        days = pc.unique(_to_utc_day(pending["arrival"])).to_pylist()
        for documents in self._documents(
            LayoutSnapshot(self._files, archives)
            .locate(PAST_DOCUMENTS, days)
            .day_folders
        ):
            indices = pc.index_in(pending["document"], _build_document_keys(documents))
            for matched in (
                pending.append_column("place", indices)
                .filter(pc.is_valid(indices))
                .to_batches(_BATCH_ROWS)
            ):
                payloads = documents["payload"].take(matched["place"])
                yield matched.drop_columns("payload").append_column(
                    "payload", payloads
                ).select(self._schema.names)
            pending = pending.filter(pc.is_null(indices))
            if not len(pending):
                break
        if len(pending):
            raise FileNotFoundError(
                f"The documents of {len(pending)} archived offers are not in {archives}"
            )

    def _documents(self, folders: Iterable[str]) -> Iterator[pa.RecordBatch]:
        for path, _ in (
            file for folder in folders for file in self._files.data_files(folder)
        ):
            with self._files.open(path) as source:
                yield from pq.ParquetFile(source).iter_batches(
                    _BATCH_ROWS, columns=[*PAST_DOCUMENTS.key, "payload"]
                )


def _build_document_keys(rows: pa.Table | pa.RecordBatch) -> pa.ChunkedArray | pa.Array:
    """Build join keys from `journey_id` and `digest`. Digests may be truncated, so are unique only per journey."""
    return pc.binary_join_element_wise(
        rows["journey_id"].cast(pa.string()).cast(pa.binary()), rows["digest"], b":"
    )


def _to_utc_day(
    timestamps: pc.Expression | pa.ChunkedArray,
) -> pc.Expression | pa.ChunkedArray:
    return timestamps.cast(pa.timestamp("us")).cast(pa.date32()).cast(pa.string())


def _may_contain_inserts(row_group: pq.RowGroupMetaData, inserts: range) -> bool:
    for column in map(row_group.column, range(row_group.num_columns)):
        if column.path_in_schema == "insert_no":
            stats = column.statistics
            if stats is None or (stats.null_count and 0 in inserts):
                return True
            return (
                stats.has_min_max
                and stats.min < inserts.stop
                and stats.max >= inserts.start
            )
    return 0 in inserts


def _conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.Table:
    existing_columns = batch.schema.names
    columns = [
        batch[name] if name in existing_columns else pa.nulls(len(batch))
        for name in schema.names
    ]
    return pa.table(columns, names=schema.names).cast(schema)


class ArrowFileReader:
    """Read-only access to fully qualified paths, for processes without a JVM."""

    def names(self, folder: str) -> list[str]:
        return sorted(entry.base_name for entry in self._entries(folder))

    def is_file(self, path: str) -> bool:
        return self._info(path).is_file

    def open(self, path: str) -> pa.NativeFile:
        fs, fs_path = self._resolve(path)
        return fs.open_input_file(fs_path)

    def read(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    def data_files(self, path: str) -> Iterator[tuple[str, int]]:
        """Yield the path and size of each file that Spark would read at `path`, which must exist."""
        info = self._info(path)
        if info.type == FileType.NotFound:
            raise FileNotFoundError(path)
        if info.is_file:
            yield path, info.size
        for entry in self._entries(path):
            if not entry.base_name.startswith(("_", ".")):
                child_path = f"{path}/{entry.base_name}"
                yield from (
                    [(child_path, entry.size)]
                    if entry.is_file
                    else self.data_files(child_path)
                )

    def _entries(self, folder: str) -> list[FileInfo]:
        fs, fs_path = self._resolve(folder)
        is_directory = self._info(folder).type == FileType.Directory
        return fs.get_file_info(FileSelector(fs_path)) if is_directory else []

    def _info(self, path: str) -> FileInfo:
        fs, fs_path = self._resolve(path)
        return fs.get_file_info(fs_path)

    @staticmethod
    def _resolve(path: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))
