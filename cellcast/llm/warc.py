"""Read and write deduplicated WARC 1.1 archives of web pages.

Only headers are shuffled by payload digest. The first page with a given payload is stored as a ``response`` record;
its duplicates become ``revisit`` records, which reference that response and omit the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import require_columns
from cellcast.functions.hashing import fingerprint
from cellcast.llm.batches import arrow_schema, rows_to_batches, batches_to_rows
from cellcast.llm.corpus import measured_for_join
from cellcast.llm.salting import with_group_aggregates
from cellcast.sources.files import MetadataFolder, child_path
from cellcast.workspace import checkpoint

RECORD_SCHEMA = (
    "record_type string, record_id string, page_id long, url string, captured_at string, "
    "payload_digest string, refers_to_record string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_INFO = b"software: cellcast\r\nformat: WARC File Format 1.1\r\n"
_UNKNOWN_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"

# Spark's text writer appends a separator to every value. A gzip member ends with its uncompressed size, whose
# last byte is zero up to this limit, so we strip that byte and let the writer emit it as the separator. The output
# is standard record-compressed WARC that Spark can commit to any supported file system.
_MEMBER_BYTES = (1 << 24) - 1
_LAST_GZIP_BYTE = "\0"


def _prepare_captures(pages: DataFrame) -> DataFrame:
    require_columns(pages, ["page_id", "url", "html"])
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    hash_high, hash_low = fingerprint(["page_id", "url", "payload"])
    capture_id = F.format_string("%016x%016x", hash_high, hash_low)
    return pages.select(F.col("page_id").cast("long"), "url", payload).withColumn(
        "capture", capture_id
    )


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Return the headers of pages that duplicate an earlier page's payload of at least ``min_bytes`` bytes.

    ``original`` identifies the first page with that payload, ordered by ``page_id`` (nulls last) and then ``url``.
    """
    sort_key = F.struct(
        F.isnull("page_id").alias("lacks_id"), "page_id", "url", "capture"
    )
    captures = _prepare_captures(pages).withColumns(
        {"payload_bytes": F.length("payload"), "sha1": F.unhex(F.sha1("payload"))}
    )
    headers = checkpoint(captures.drop("payload")).filter(
        F.col("payload_bytes") >= min_bytes
    )
    duplicates = with_group_aggregates(
        headers, ["sha1"], "capture", {"original": F.min(sort_key)}, F.count("*") > 1
    )
    return duplicates.filter(F.col("capture") != F.col("original.capture"))


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record_id(record_key: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, record_key + date).urn}>"


def _target(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _UNKNOWN_URL


def _build_compressed_record(headers: Mapping[str, object], block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    chunks = (
        record[start : start + _MEMBER_BYTES]
        for start in range(0, len(record), _MEMBER_BYTES)
    )
    return b"".join(zlib.compress(chunk, level=3, wbits=31) for chunk in chunks)[:-1]


def _build_page_record(page: dict, date: str) -> bytes:
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["capture"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + _base32(page["sha1"] if original else hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_compressed_record(
            headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload
        )
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["capture"], date),
        "WARC-Refers-To-Target-URI": _target(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_compressed_record(
        headers | revisit_headers, _HTTP_HEADER_TEMPLATE % page["payload_bytes"]
    )


def _serialize_archive(pages: Iterator[dict], date: str) -> Iterator[tuple[bytes]]:
    for index, page in enumerate(pages):
        if index == 0:
            headers = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": _record_id(f"info {page['capture']}", date),
            }
            headers |= {"WARC-Date": date, "Content-Type": "application/warc-fields"}
            yield (_build_compressed_record(headers, _ARCHIVE_INFO),)
        yield (_build_page_record(page, date),)


def write_archives(
    pages: DataFrame,
    folder: str,
    name: str,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
) -> str:
    """Write one record per page to ``<folder>/<name>/*.warc.gz``, one archive per task, and return the output folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads below ``min_bytes`` are never deduplicated.
    Record IDs, lengths and digests are regenerated, and all records are dated ``captured_at`` (default: now).
    A missing URL becomes ``about:blank``; spaces, control and non-ASCII characters in URLs are percent-encoded.
    A null ``page_id`` is omitted from the header. Rows with the same ID, URL and HTML produce identical records, and
    empty input produces no records. Archives are never overwritten: the output folder must not already exist.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    revisits = checkpoint(find_revisits(pages, min_bytes))
    responses = _prepare_captures(pages).join(
        measured_for_join(revisits.select("capture")), "capture", "left_anti"
    )
    schema = arrow_schema("record binary")
    records = responses.unionByName(revisits, allowMissingColumns=True).mapInArrow(
        lambda batches: rows_to_batches(
            _serialize_archive(batches_to_rows(batches, "payload"), date), schema
        ),
        "record binary",
    )
    path = child_path(folder, name)
    records.select(F.col("record").cast("string")).write.text(
        path, compression="none", lineSep=_LAST_GZIP_BYTE
    )
    MetadataFolder(spark, path).change_suffix(".txt", ".warc.gz")
    return path


def _parse_raw_records(
    path: str, content: pa.Buffer
) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"{path} holds {version[:40]!r} where a record should begin"
            )
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"{path} ends inside a record")
        yield headers, block


def _parse_page_rows(path: str, content: pa.Buffer) -> Iterator[tuple]:
    for headers, block in _parse_raw_records(path, content):
        if headers.get("warc-type") == "response":
            payload = (
                block.partition(_BLANK_LINE)[2] if block.startswith(b"HTTP/") else block
            )
            digest = _base32(hashlib.sha1(payload).digest())
        elif headers.get("warc-type") == "revisit":
            payload = None
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2].upper()
        else:
            continue
        page_id = headers.get("warc-page-id", "")
        yield (
            headers["warc-type"],
            headers.get("warc-record-id"),
            int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            headers.get("warc-target-uri"),
            headers.get("warc-date"),
            digest,
            headers.get("warc-refers-to"),
            payload,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all ``.warc`` and ``.warc.gz`` files under a folder.

    The result follows ``RECORD_SCHEMA``. Response digests are recomputed from the payload bytes. Each task loads one
    compressed file at a time, up to 2 GB. A corrupt or truncated file fails the job.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from rows_to_batches(
                    _parse_page_rows(path, content.as_buffer()), schema
                )

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return (
        reader.load(folder)
        .select("path", "content")
        .mapInArrow(parse_batches, RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Join each revisit to its response on payload digest, choosing the lowest ``page_id`` if several match.

    Adds ``payload_bytes`` to every record and ``refers_to``, the response's ``page_id``, to revisits. Both are null
    for a revisit with no matching response in the archives. Only headers are shuffled unless ``with_payloads``
    is set, which includes the full ``payload`` for every record.
    """
    records_with_size = records.select(
        *arrow_schema(RECORD_SCHEMA).names,
        F.length("payload").cast("long").alias("payload_bytes"),
    )
    inherited_columns = (
        ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    )
    checkpointed = checkpoint(
        records_with_size if with_payloads else records_with_size.drop("payload")
    )
    is_response = F.col("record_type") == "response"
    response = F.when(
        is_response,
        F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", *inherited_columns),
    )
    joined = with_group_aggregates(
        checkpointed, ["payload_digest"], "record_id", {"original": F.min(response)}
    )
    resolved_columns = {name: F.col("original")[name] for name in inherited_columns}
    refers_to = F.when(~is_response, F.col("original.page_id"))
    return joined.withColumns(resolved_columns | {"refers_to": refers_to}).drop(
        "original"
    )
