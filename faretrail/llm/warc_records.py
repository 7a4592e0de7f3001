"""Build and parse WARC 1.1 records. Each is a separate gzip member, so readers can seek to any record."""

import base64
import hashlib
import json
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Defined by the WARC standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DECOMPRESS_CHUNK_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Capture(NamedTuple):
    """The page ID, URL and date of a single fetch."""

    page_id: int | None
    url: str | None
    date: str

    @property
    def target_uri(self) -> str:
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    def record_id(self, payload_digest: str, copy_index: int) -> str:
        return _make_record_id(*self, payload_digest, copy_index)


def build_warcinfo_record(label: str, compression_level: int) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(label),
        "WARC-Date": UNKNOWN_DATE,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields,
        b"software: faretrail\r\nformat: WARC File Format 1.1\r\n",
        compression_level,
    )


def build_page_record(
    capture: Capture,
    copy_index: int,
    payload: bytes,
    original: Capture | None,
    compression_level: int,
) -> bytes:
    """Build a response record, or a revisit record if the `original` capture holding the payload is given.

    `copy_index` gives duplicate rows distinct record IDs.
    """
    digest = _compute_digest(payload)
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest, copy_index),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-JSON-Metadata": json.dumps(
            {"page_id": capture.page_id, "url": capture.url}
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _build_gzip_member(fields, http_header + payload, compression_level)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest, 0),
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": original.date,
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(fields | revisit_fields, http_header, compression_level)


def parse_pages(data: bytes) -> Iterator[dict]:
    """Yield response and revisit records from concatenated gzip members, validating lengths and digests."""
    for offset, length, record in _iter_gzip_members(data):
        header, _, body = record.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body.removesuffix(_BLANK_LINE)
        declared = (
            version,
            fields.get("Content-Length"),
            fields.get("WARC-Block-Digest"),
        )
        if declared != (_VERSION, str(len(block)), _compute_digest(block)):
            raise CorruptArchiveError("a record does not match its header")
        if fields["WARC-Type"] == "warcinfo":
            continue
        payload = (
            block.partition(_BLANK_LINE)[2]
            if fields["WARC-Type"] == "response"
            else None
        )
        if (
            payload is not None
            and _compute_digest(payload) != fields["WARC-Payload-Digest"]
        ):
            raise CorruptArchiveError("a payload does not match its digest")
        yield {
            **json.loads(fields["WARC-JSON-Metadata"]),
            "date": fields["WARC-Date"],
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "original_id": fields.get("WARC-Refers-To"),
            "payload": payload,
            "offset": offset,
            "length": length,
        }


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _build_gzip_member(
    fields: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    header = _encode_header(
        _VERSION,
        fields
        | {"WARC-Block-Digest": _compute_digest(block), "Content-Length": len(block)},
    )
    # Unlike the gzip module, zlib writes no timestamp in the member header, so the output is deterministic.
    return zlib.compress(header + block + _BLANK_LINE, compression_level, _GZIP_WBITS)


def _iter_gzip_members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    view, end = memoryview(data), 0
    while end < len(view):
        start = end
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = view[end : end + _DECOMPRESS_CHUNK_BYTES]
            if not chunk:
                raise CorruptArchiveError("the last record is cut off")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptArchiveError("a record cannot be decompressed") from error
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)
