"""List, read and write whole files on the cluster's file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark doesn't support custom output file names, so a named file may also be a partition directory
# ``file=<name>`` containing a single part file. The readers in this module support both layouts.
FILE_PARTITION_COLUMN = "file"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9]([A-Za-z0-9._-]*[A-Za-z0-9])?")


def child_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, rejecting names that could resolve to the directory itself or outside it."""
    if not folder or any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(
            f"{name!r} doesn't name something inside the folder {folder!r}"
        )
    return f"{str(folder).rstrip('/')}/{name}"


class MetadataFolder:
    """A directory of small metadata files, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(str(path))
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._to_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        entries = self._fs.listStatus(self._root) if self._fs.exists(self._root) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def discard(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Use only for paths the caller created during this run."""
        self._fs.delete(self._to_path(child_path(self.uri, name)), True)

    def read_text(self, name: str) -> str:
        """Read an entire file as a string."""
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a file, creating the directory if needed."""
        stream = self._fs.create(self._to_path(self._root, name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename newly written part files so that their extension matches their format."""
        for name in self.names():
            if name.startswith("part-") and name.endswith(old_suffix):
                target = self._to_path(
                    self._root, name.removesuffix(old_suffix) + new_suffix
                )
                if not self._fs.rename(self._to_path(self._root, name), target):
                    raise OSError(f"Could not create {target.toString()}")

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        target = self._to_path(self._root, name)
        self.write_text(temp_name, text)
        if self.has(name) or not self._fs.rename(
            self._to_path(self._root, temp_name), target
        ):
            raise FileExistsError(
                f"Another writer has already published {target.toString()}"
            )


def _get_ownership_marker_location(
    spark: SparkSession, folder: str, name: str
) -> tuple[MetadataFolder, str]:
    parent_path, _, basename = child_path(folder, name).rpartition("/")
    return MetadataFolder(spark, parent_path or "/"), f".{basename}.cellcast"


def is_own_output(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``<folder>/<name>`` has this library's ownership marker."""
    parent, marker_name = _get_ownership_marker_location(spark, folder, name)
    return parent.has(marker_name)


def claim_output(spark: SparkSession, folder: str, name: str) -> str:
    """Claim and return an output path, failing if it exists and is not owned by this library.

    A hidden marker file next to the output records ownership, even if the subsequent write is interrupted.
    """
    path = child_path(folder, name)
    parent, marker_name = _get_ownership_marker_location(spark, folder, name)
    if not parent.has(marker_name):
        if parent.has(path.rpartition("/")[2]):
            raise FileExistsError(
                f"{path} exists and is not an earlier output of this library"
            )
        parent.write_text(marker_name, "")
    return path


def write_json(
    spark: SparkSession, folder: str, name: str, content: Mapping[str, Any]
) -> None:
    """Write settings or a small fitted model as JSON to ``<folder>/<name>``."""
    claim_output(spark, folder, name)
    MetadataFolder(spark, folder).write_text(
        name, json.dumps(content, indent=2, default=str)
    )


def read_json(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read a JSON file written by ``write_json``."""
    return json.loads(MetadataFolder(spark, folder).read_text(name))


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all non-empty files in parallel as ``file_name`` and ``file_text``."""
    return _decode_files(_read_binary_files(spark, folder))


def stream_text_files(
    spark: SparkSession, folder: str, **options: str | int
) -> DataFrame:
    """Stream files as they arrive in ``folder``, with the same schema as ``read_text_files``."""
    return _decode_files(
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(folder)
    )


def _list_empty_files(files: DataFrame) -> DataFrame:
    """Return the zero-byte files that Spark lists but skips during a scan.

    Reuses the scan's file listing, which Spark builds on executors for large directory trees, without leaving the JVM.
    """
    spark = files.sparkSession
    jvm = spark._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    listed_paths = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    decoded_path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    normalized_paths = listed_paths.select(
        F.regexp_replace(decoded_path, r"^(\w+):///", "$1:/").alias("path")
    )
    return normalized_paths.join(files.select("path"), "path", "left_anti").withColumn(
        "content", F.lit("")
    )


def read_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte files that ``read_text_files`` skips, with the same schema."""
    return _decode_files(_list_empty_files(_read_binary_files(spark, folder)))


def read_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files, including empty ones, with the same schema as ``read_text_files``."""
    files = _read_binary_files(spark, folder)
    return _decode_files(files).union(_decode_files(_list_empty_files(files)))


def _decode_files(files: DataFrame) -> DataFrame:
    partition_value = F.nullif(
        F.regexp_extract("path", f"/{FILE_PARTITION_COLUMN}=([^/]+)/part-[^/]+$", 1),
        F.lit(""),
    )
    stored_name = F.coalesce(partition_value, F.substring_index("path", "/", -1))
    decoded_name = F.when(
        stored_name.like("~%~"),
        F.try_url_decode(F.substring(stored_name, 2, F.length(stored_name) - 2)),
    )
    return files.select(
        F.coalesce(decoded_name, stored_name).alias("file_name"),
        F.col("content").cast("string").alias("file_text"),
    )


def unpack_files(files: DataFrame, folder: str) -> str:
    """Write each ``(file_name, file_text)`` row to its own file, byte for byte, and return ``folder``.

    Writes run on executors and are atomic and idempotent across task retries, so a stream can safely
    be watching the directory. Names that Spark would treat as hidden or that would resolve outside the
    directory are URL-encoded and wrapped in tildes; ``read_text_files`` decodes them.
    """
    target = MetadataFolder(files.sparkSession, folder)
    target.write_text("_UNPACKED", "")
    uri = target.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open_file_system(uri)
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
                stored_name = (
                    name
                    if _SAFE_NAME_PATTERN.fullmatch(name)
                    else f"~{quote(name, safe='')}~"
                )
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, f"{root}/{stored_name}")
            yield batch.select(["file_name"])

    written_files = files.select("file_name", "file_text").mapInArrow(
        write_files, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
    return folder


def _open_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
