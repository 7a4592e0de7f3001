"""Test that WARC archives round-trip, can be read by an independent parser, and are identical across reruns."""

import base64
import gzip
import hashlib
import io
import random
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faretrail.llm import warc
from faretrail.llm.warc import (
    ArchiveLayout,
    read_archive,
    resolve_revisits,
    write_archive,
)
from tests.building import make_df, records, tuples, utc
from tests.llm.corpora import generate_text

PAGE_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "seen": "timestamp",
}
SMALL_FILE_LAYOUT = ArchiveLayout(shards=4, file_bytes=20_000, split_bytes=5_000)
LONG, SHORT = "é" * 500, "x" * 999

# Synthetic pages, including a URL and a payload that deliberately imitate WARC record headers.
EDGE_CASE_PAGES = [
    (1, "https://example.org/a", LONG, utc("2026-03-08 02:30:00.900")),
    (7, "https://example.org/b", LONG),
    (7, "https://example.org/b", LONG),
    (7, None, LONG),
    (None, "", LONG),
    (-2, "https://example.org/a", SHORT),
    (3, "https://example.org/a", SHORT),
    (
        4,
        "https://example.org/ü ?\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, "https://example.org/none", None),
    (6, "https://example.org/empty", ""),
    (8, "https://example.org/huge", "🙂\x00" * 4_000_000),
]


def pages(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["key", "payload", "content", "capture", "original", "shard", "date"],
        F.lit("extra"),
    )
    return make_df(spark, PAGE_COLUMNS, rows).withColumns(conflicting_columns)


@pytest.fixture(scope="module")
def crawl():
    """Return a skewed crawl in which a third of the pages share a URL and another third share a payload."""
    rng = random.Random(0)
    shared_payload = generate_text(rng, 300)
    return [
        (
            page_id,
            f"https://example.org/{'hot' if page_id % 3 == 0 else rng.randrange(10**6)}",
            shared_payload if page_id % 3 == 1 else generate_text(rng, 300),
        )
        for page_id in range(300)
    ]


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


def reference_parse_warc(data):
    """Headers and block of each record, found by Content-Length as the standard prescribes."""
    stream = io.BytesIO(gzip.decompress(data))
    while version := stream.readline():
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        block = stream.read(int(headers["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        assert (
            base64.b32decode(headers["WARC-Block-Digest"].removeprefix("sha1:"))
            == hashlib.sha1(block).digest()
        )
        yield headers, block


def test_edge_case_pages_round_trip_and_long_duplicates_refer_to_max_page_id(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "an archive")
    write_archive(
        pages(spark, EDGE_CASE_PAGES), archive_dir, SMALL_FILE_LAYOUT, fetched_at="seen"
    )
    restored_df = resolve_revisits(
        read_archive(spark, archive_dir), F.col("payload").cast("string").alias("html")
    )
    expected_df = pages(spark, EDGE_CASE_PAGES).fillna("", ["html"])
    assert tuples(restored_df, "page_id", "url", "html") == tuples(
        expected_df, "page_id", "url", "html"
    )
    revisits_df = restored_df.where("record_type = 'revisit' OR refers_to IS NOT NULL")
    assert tuples(revisits_df, "page_id", "url", "refers_to") == [
        (None, "", 7),
        (1, "https://example.org/a", 7),
        (7, None, 7),
        (7, "https://example.org/b", 7),
    ]
    assert set(tuples(restored_df, "date")) == {
        ("1970-01-01T00:00:00Z",),
        ("2026-03-08T02:30:00Z",),
    }
    record_ids = [
        headers["WARC-Record-ID"]
        for data in read_warc_files(archive_dir).values()
        for headers, _ in reference_parse_warc(data)
    ]
    assert len(set(record_ids)) == len(EDGE_CASE_PAGES) + len(
        read_warc_files(archive_dir)
    )


def test_files_are_sorted_rotated_by_size_and_match_manifest(spark, crawl, tmp_path):
    manifest = records(
        write_archive(pages(spark, crawl), str(tmp_path), SMALL_FILE_LAYOUT).orderBy(
            "file"
        )
    )
    files = read_warc_files(tmp_path)
    manifest_files = [
        (entry["file"], entry["bytes"], entry["sha256"]) for entry in manifest
    ]
    assert manifest_files == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert 18_000 < max(map(len, files.values())) <= SMALL_FILE_LAYOUT.file_bytes

    shards = [
        [entry for entry in manifest if entry["file"].startswith(f"pages-{n:06d}")]
        for n in range(4)
    ]
    assert all(
        len(shard) > 1 and 50 < sum(entry["records"] for entry in shard) < 100
        for shard in shards
    )
    parsed_files = [list(reference_parse_warc(data)) for data in files.values()]
    assert {file_records[0][0]["WARC-Type"] for file_records in parsed_files} == {
        "warcinfo"
    }
    page_records = [
        record for file_records in parsed_files for record in file_records[1:]
    ]
    assert [headers["WARC-Target-URI"] for headers, _ in page_records] == sorted(
        url for _, url, _ in crawl
    )
    assert sum(block.endswith(crawl[1][2].encode()) for _, block in page_records) == 1

    for record in records(read_archive(spark, str(tmp_path))):
        ((headers, _),) = reference_parse_warc(
            files[record["file"]][record["offset"] :][: record["length"]]
        )
        assert headers["WARC-Record-ID"] == record["record_id"]


def test_output_is_byte_identical_across_row_orders_and_retries(
    spark, crawl, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped")

    baseline_dir = str(tmp_path / "one")
    retry_dir = str(tmp_path / "other")
    write_archive(pages(spark, crawl).coalesce(1), baseline_dir, SMALL_FILE_LAYOUT)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warc, "publish", fail_publish)
        write_archive(pages(spark, crawl), retry_dir, SMALL_FILE_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, retry_dir)

    write_archive(
        pages(spark, crawl[::-1]).repartition(7), retry_dir, SMALL_FILE_LAYOUT
    )
    assert read_warc_files(baseline_dir) == read_warc_files(retry_dir) and not list(
        tmp_path.rglob("*.open")
    )


def test_reads_only_files_in_latest_manifest(spark, crawl, tmp_path):
    for rows in (crawl[:20], crawl[10:15], []):
        write_archive(pages(spark, rows), str(tmp_path), SMALL_FILE_LAYOUT)
        assert tuples(read_archive(spark, str(tmp_path)), "page_id") == [
            row[:1] for row in rows
        ]


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:900] + b"??" + data[902:],
        lambda data: data[:-9],
        lambda _: b"",
    ],
)
def test_corrupt_file_fails_read_unless_pruned_by_url_filter(
    spark, crawl, tmp_path, damage
):
    write_archive(pages(spark, crawl[:90]), str(tmp_path), SMALL_FILE_LAYOUT)
    name, data = next(iter(read_warc_files(tmp_path).items()))
    # The file is corrupted on purpose.
    (tmp_path / name).write_bytes(damage(data))
    assert read_archive(spark, str(tmp_path), "https://example.org/hot").count() == 30
    with pytest.raises(PySparkException, match=f"{name} is damaged"):
        read_archive(spark, str(tmp_path)).count()
