"""Tests that archives are valid WARC, deduplicate payloads and round-trip every page."""

from __future__ import annotations

import base64
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cellcast.llm import queries, warc
from cellcast.sources.tables import read_table
from tests.llm.samples import (
    PAGE_SCHEMA,
    nothing_fits_a_broadcast,
    with_conflicting_columns,
)
from tests.support import rows, table

WARC_LIKE_PAYLOAD = "é\0😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (9, "http://a.example/9", "<p>same</p>"),
    (3, "http://a.example/ü b\r\nX: y", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (5, None, None),
    (6, "http://a.example/6", ""),
    (-7, "http://a.example/7", WARC_LIKE_PAYLOAD),
    (8, "http://a.example/8", "twice"),
    (8, "http://a.example/8", "twice"),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(path: Path) -> list[tuple[dict, bytes]]:
    """Parse an archive into (headers, block) records, asserting that each is a separate gzip member."""
    records, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        assert decompressor.eof and version == "WARC/1.1" and body.endswith(b"\r\n\r\n")
        records.append((dict(line.split(": ", 1) for line in lines), body[:-4]))
        remaining = decompressor.unused_data
    return records


def round_trip(spark, records, output_dir, **options):
    path = warc.write_archives(
        with_conflicting_columns(table(spark, records, PAGE_SCHEMA)),
        str(output_dir),
        "crawl",
        **options,
    )
    return warc.resolve_revisits(warc.read_archives(spark, path), with_payloads=True)


def test_all_pages_round_trip_through_valid_archives(spark, tmp_path):
    with nothing_fits_a_broadcast():
        restored_df = round_trip(
            spark,
            PAGES,
            tmp_path,
            captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
        )
    assert rows(
        restored_df.select(
            "page_id", "record_type", "refers_to", restored_df.payload.cast("string")
        )
    ) == [
        (-7, "response", None, WARC_LIKE_PAYLOAD),
        (3, "response", None, "<p>same</p>"),
        (5, "response", None, ""),
        (6, "revisit", 5, ""),
        (8, "response", None, "twice"),
        (8, "response", None, "twice"),
        (9, "revisit", 3, "<p>same</p>"),
        (None, "revisit", 3, "<p>same</p>"),
    ]

    archives = [
        read_gzip_members(path) for path in (tmp_path / "crawl").glob("*.warc.gz")
    ]
    assert all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in archives if records
    )
    headers_by_id = {
        headers["WARC-Record-ID"]: headers
        for records in archives
        for headers, _ in records
    }
    for headers, block in sum(archives, []):
        assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{digest(block)}",
        )
        assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"
        if headers["WARC-Type"] == "revisit":
            original_headers = headers_by_id[headers["WARC-Refers-To"]]
            assert (
                original_headers["WARC-Payload-Digest"]
                == headers["WARC-Payload-Digest"]
            )
            assert (
                original_headers["WARC-Target-URI"]
                == headers["WARC-Refers-To-Target-URI"]
            )
            assert block.partition(b"\r\n\r\n")[2] == b""
    target_uris = {headers.get("WARC-Target-URI") for headers in headers_by_id.values()}
    assert {"http://a.example/%C3%BC%20b%0D%0AX:%20y", "about:blank"} < target_uris


def test_small_payloads_skip_deduplication_and_large_payloads_round_trip(
    spark, tmp_path
):
    large_payload = "0123456789" * 1_700_000
    restored_df = round_trip(
        spark,
        [
            (1, "u", "ab"),
            (2, "u", "ab"),
            (3, "u", large_payload),
            (4, "u", large_payload),
        ],
        tmp_path,
        min_bytes=3,
    )
    assert rows(
        restored_df.select("page_id", "refers_to", "payload_bytes", "payload_digest")
    ) == [
        (1, None, 2, digest(b"ab")),
        (2, None, 2, digest(b"ab")),
        (3, None, len(large_payload), digest(large_payload.encode())),
        (4, 3, len(large_payload), digest(large_payload.encode())),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).count() == 0


def test_orphan_revisit_stays_unresolved_and_truncated_file_raises(spark, tmp_path):
    # Synthetic data: an uncompressed archive from another writer, then a truncated copy of it.
    revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:abc\r\nContent-Length: 2\r\n\r\nxy\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(revisit)
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert rows(resolved_df.select("payload_digest", "payload_bytes", "refers_to")) == [
        ("ABC", None, None)
    ]
    (tmp_path / "cut.warc").write_bytes(revisit[:-5])
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_archived_pages_query_matches_python_reference(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in rows(
        read_table(spark, data_dir, "pages").select("page_id", "html")
    ):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    assert rows(queries.archived_pages(spark, data_dir)) == expected
