"""Write pages to a sorted, sharded WARC archive and read them back.

Output is deterministic: given the same zlib, the same rows produce byte-identical files regardless of
partitioning or cluster size. Each file is written under a temporary name and then renamed to include its
content hash, so task retries are idempotent. An archive is committed once its manifest is published, and
consists of the files listed there.

Tasks access the folder through `pyarrow.fs`, so it must be on HDFS, an object store or a shared mount.
"""

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.algorithms.keys import null_safe_join
from faretrail.algorithms.numbering import add_row_numbers
from faretrail.llm.tasks import Columns, map_batches, map_text_column
from faretrail.llm.warc_records import (
    UNKNOWN_DATE,
    Capture,
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    parse_pages,
)
from faretrail.scratch import materialize, tidy_step
from faretrail.sources import filesystem
from faretrail.sources.versions import publish, read_latest_version

MANIFEST_SCHEMA = """
    file string, bytes long, sha256 string, records long, first_url string, last_url string,
    splits array<struct<start: long, length: long, records: long>>
"""
RECORD_SCHEMA = """
    page_id long, url string, date string, record_type string, record_id string, original_id string,
    payload binary, file string, offset long, length long
"""

_HEADER_BYTES = 512
_SHARD_UNIT_BYTES = 1 << 18
_SAMPLES_PER_SHARD = 64
_SAMPLING_HASH_RANGE = 1 << 53
_READ_BATCH_BYTES = 2 << 20
_MAX_READ_TASKS = 1 << 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for distributing records across files.

    A shard is a URL range written by one task. Unless `shards` is set, shard count and shard size both
    scale with the square root of the data size: 64 shards for 1 GB and 2,048 for 1 TB. Files roll over
    before exceeding `file_bytes`, unless a single record is larger. They are read in splits of about
    `split_bytes`. Payloads shorter than `revisit_bytes` are too small to be worth deduplicating.
    """

    prefix: str = "pages"
    shards: int | None = None
    file_bytes: int = 10**9
    split_bytes: int = 16 << 20
    revisit_bytes: int = 1000
    compression_level: int = 6


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    fetched_at: str | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row, sorted by URL and ID, and return the manifest.

    Large payloads are deduplicated: the page with the highest ID becomes the response record and the rest
    become revisits, with ties broken by greatest URL, then latest date. Duplicate rows each get a record
    with a unique ID. Null `html` is written as an empty payload; null IDs and URLs round-trip as null. The
    date comes from the timestamp column named by `fetched_at` and defaults to the Unix epoch. Other columns
    are ignored, and empty input produces an empty manifest. Each task holds one batch of rows, or a single
    large row, in memory.

    Writing to the same folder again adds a new manifest version and leaves existing files unchanged.
    """
    file_system, path = filesystem.resolve(pages.sparkSession, folder)
    file_system.mkdirs(path)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    manifest = _write_files(_prepare_captures(pages, fetched_at), uri, layout)
    return publish(manifest.orderBy("file"), f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str, url_prefix: str = "") -> DataFrame:
    """Read the page records in the latest manifest, with their file locations. Revisits have null payloads.

    `url_prefix` filters the records and prunes files whose URL range cannot contain a match. A missing
    record or a digest mismatch fails the job.
    """
    file_system, path = filesystem.resolve(spark, folder)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    files = read_latest_version(spark, f"{folder}/manifest", MANIFEST_SCHEMA)
    files = files.where(
        (F.left("first_url", F.lit(len(url_prefix))) <= url_prefix)
        & (F.col("last_url") >= url_prefix)
    )
    splits = files.select("file", F.inline("splits"))
    num_tasks = min(max(splits.count(), 1), _MAX_READ_TASKS)
    records = map_batches(
        splits.repartitionByRange(num_tasks, "file", "start"),
        partial(_read_splits, uri),
        RECORD_SCHEMA,
    )
    return records.where(F.col("url").startswith(url_prefix)) if url_prefix else records


def resolve_revisits(records: DataFrame, *payload_exprs: Column) -> DataFrame:
    """Evaluate the named `payload_exprs` for each record, resolving revisits to their original's payload.

    For revisits, `refers_to` holds the original's page ID. Pass the `payload` column to restore full pages.
    Only the expression results are materialized and shuffled, rather than the payloads themselves.
    """
    metadata_cols = ["page_id", "url", "date", "record_type"]
    payload_cols = records.select(*payload_exprs).columns
    projected = materialize(
        records.select(*metadata_cols, "record_id", "original_id", *payload_exprs),
        "records",
    )
    responses = projected.where("original_id IS NULL")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        *payload_cols,
        F.col("page_id").alias("refers_to"),
    )
    revisits = projected.where("original_id IS NOT NULL").select(
        *metadata_cols, "original_id"
    )
    resolved = revisits.join(originals, "original_id", "left").drop("original_id")
    return resolved.unionByName(
        responses.select(*metadata_cols, *payload_cols), allowMissingColumns=True
    )


def _prepare_captures(pages: DataFrame, fetched_at: str | None) -> DataFrame:
    """Return each page's `capture`, `payload`, `content` hash and a binary `key` that sorts in archive order."""
    fetch_ts = (F.col(fetched_at) if fetched_at else F.lit(None)).cast("timestamp")
    fetch_ts_utc = F.timestamp_add(
        "SECOND",
        F.unix_seconds(fetch_ts),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.coalesce(
            F.regexp_replace(fetch_ts_utc.cast("string"), " (.*)", "T$1Z"),
            F.lit(UNKNOWN_DATE),
        ).alias("date"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Deduplicate on SHA-256: WARC headers use SHA-1 by convention, but crawls contain known SHA-1 collisions.
    hashed = normalized.withColumn("content", F.sha2("payload", 256))
    unsigned_id = "coalesce(lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0'), '')"
    sort_key = f"binary(concat_ws(char(0), coalesce(url, ''), {unsigned_id}, date, isnull(url), content)) AS key"
    return hashed.selectExpr(
        sort_key,
        "struct(page_id, url, date) AS capture",
        "payload",
        "unhex(content) AS content",
    )


@tidy_step
def _write_files(captures: DataFrame, uri: str, layout: ArchiveLayout) -> DataFrame:
    """Write the archive files and return their manifest entries.

    Payloads are shuffled only once, by key range. Each duplicated payload is preceded in sort order by
    a marker row that identifies its original capture.
    """
    sizes = materialize(
        captures.selectExpr("key", "capture", "content", "length(payload) AS size"),
        "captures",
    )
    by_content = sizes.where(F.col("size") >= layout.revisit_bytes).groupBy("content")
    duplicates = by_content.agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    markers = null_safe_join(sizes, duplicates, ["content"]).select("key", "original")

    boundaries = _compute_shard_boundaries(sizes, layout.shards)
    shard_id = map_text_column(
        lambda keys: pa.array([bisect_left(boundaries, key) for key in keys]),
        "int",
        F.col("key"),
    )
    sharded = (
        captures.drop("content")
        .unionByName(markers, allowMissingColumns=True)
        .withColumn("shard", shard_id)
    )
    sorted_df = sharded.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("key", F.isnull("original"))
    return map_batches(sorted_df, partial(_write_shards, uri, layout), MANIFEST_SCHEMA)


def _compute_shard_boundaries(sizes: DataFrame, shards: int | None) -> list[bytes]:
    """Return the inclusive upper bound of every shard but the last, roughly balancing shards by bytes.

    Keys are sampled by hash because Spark's range partitioner samples differently on each run.
    """
    record_bytes = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = sizes.select(F.sum(record_bytes)).first()[0] or 0
    shards = shards or math.isqrt(total_bytes // _SHARD_UNIT_BYTES)
    if shards < 2 or not total_bytes:
        return []
    is_sampled = F.pmod(
        F.xxhash64("key"), F.lit(_SAMPLING_HASH_RANGE)
    ) < record_bytes * (
        _SAMPLING_HASH_RANGE * _SAMPLES_PER_SHARD * shards / total_bytes
    )
    sample = add_row_numbers(
        sizes.where(is_sampled).select("key").distinct(), ["key"], "place"
    )
    sample_size = sample.count()
    boundaries = sample.where(
        f"place < {sample_size} AND place * {shards} % {max(sample_size, 1)} < {shards}"
    )
    return sorted(bytes(row.key) for row in boundaries.collect())


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shards(
    uri: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    file_system, folder = _open_folder(uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
        assignments = _assign_members_to_files(
            _compress_records(shard_rows, layout.compression_level),
            f"{layout.prefix}-{shard_id:06d}",
            layout,
        )
        for stem, members in groupby(assignments, itemgetter(0)):
            entry = _write_file(file_system, folder, stem, members, layout.split_bytes)
            yield {name: [value] for name, value in entry.items()}


def _compress_records(
    rows: Iterable[dict], compression_level: int
) -> Iterator[tuple[Capture, bytes]]:
    for _, key_rows in groupby(rows, itemgetter("key")):
        original, copy_index = None, 0
        for row in key_rows:
            if row["original"]:
                original = Capture(**row["original"])
                continue
            capture = Capture(**row["capture"])
            is_original = capture == original and copy_index == 0
            yield capture, build_page_record(
                capture,
                copy_index,
                row["payload"],
                None if is_original else original,
                compression_level,
            )
            copy_index += 1


def _assign_members_to_files(
    members: Iterable[tuple[Capture, bytes]], shard_name: str, layout: ArchiveLayout
) -> Iterator[tuple[str, Capture | None, bytes]]:
    """Yield (file stem, capture, gzip member) tuples, starting each new file with a warcinfo record."""
    file_count, remaining_bytes = 0, 0
    for capture, member in members:
        if len(member) > remaining_bytes:
            stem = f"{shard_name}-{file_count:05d}"
            warcinfo = build_warcinfo_record(
                stem + hashlib.sha256(member).hexdigest(), layout.compression_level
            )
            file_count = file_count + 1
            remaining_bytes = layout.file_bytes - len(warcinfo)
            yield stem, None, warcinfo
        remaining_bytes -= len(member)
        yield stem, capture, member


def _write_file(
    file_system: FileSystem,
    folder: str,
    stem: str,
    members: Iterable[tuple],
    split_bytes: int,
) -> dict:
    """Write one file and return its manifest entry."""
    temp_path = f"{folder}/.{stem}-{uuid4().hex}.open"
    checksum = hashlib.sha256()
    entry = {"bytes": 0, "records": 0, "splits": []}
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for _, capture, member in members:
                if not entry["splits"] or entry["splits"][-1]["length"] >= split_bytes:
                    entry["splits"].append(
                        {"start": entry["bytes"], "length": 0, "records": 0}
                    )
                stream.write(member)
                checksum.update(member)
                entry["bytes"] += len(member)
                entry["splits"][-1]["length"] += len(member)
                if capture:
                    entry["records"] += 1
                    entry["splits"][-1]["records"] += 1
                    entry["last_url"] = capture.url or ""
                    entry.setdefault("first_url", entry["last_url"])
        file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        if not _exists(file_system, f"{folder}/{file_name}"):
            file_system.move(temp_path, f"{folder}/{file_name}")
    finally:
        if _exists(file_system, temp_path):
            file_system.delete_file(temp_path)
    return {"file": file_name, "sha256": checksum.hexdigest(), **entry}


def _exists(file_system: FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type != FileType.NotFound


def _read_splits(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    file_system, folder = _open_folder(uri)
    buffer, buffered_bytes = {}, 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        for record in _read_split(file_system, folder, **split):
            for name, value in record.items():
                buffer.setdefault(name, []).append(value)
            buffered_bytes += _HEADER_BYTES + len(record["payload"] or b"")
            if buffered_bytes >= _READ_BATCH_BYTES:
                yield buffer
                buffer, buffered_bytes = {}, 0
    if buffer:
        yield buffer


def _read_split(
    file_system: FileSystem,
    folder: str,
    file: str,
    start: int,
    length: int,
    records: int,
) -> Iterator[dict]:
    with file_system.open_input_file(f"{folder}/{file}") as stream:
        data = stream.read_at(length, start)
    records_read = 0
    try:
        for record in parse_pages(data):
            records_read += 1
            yield record | {"file": file, "offset": start + record["offset"]}
        if records_read != records:
            raise CorruptArchiveError(
                f"{records_read} records where the manifest lists {records}"
            )
    except CorruptArchiveError as error:
        raise CorruptArchiveError(
            f"{file} is damaged after byte {start}: {error}"
        ) from error
