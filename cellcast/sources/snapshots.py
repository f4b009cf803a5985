"""A partitioned Parquet table with atomic partition overwrites.

Each write goes to a new directory and is committed by publishing a small manifest that maps
partitions to directories. An interrupted job therefore leaves the previous snapshot readable, and
existing DataFrames remain valid. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellcast.sources.files import MetadataFolder, child_path
from cellcast.sources.tables import create_empty_df

_PARTITION_COLUMN = "snapshot_part"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: str = StructType().json()
    folders: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))

    @property
    def writes(self) -> set[str]:
        """The write IDs (directory names under ``data``) referenced by this manifest."""
        return {folder.split("/")[1] for folder in self.folders.values()}


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


class SnapshotTable:
    """A versioned table at ``path``, partitioned by ``partition_expr``.

    Superseded files are retained by default. If ``kept_versions`` is set, this instance deletes files that it
    wrote once none of the latest ``kept_versions`` versions references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        kept_versions: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition = partition_expr.cast("string")
        self._manifests = MetadataFolder(spark, child_path(path, "manifests"))
        self._kept_versions = kept_versions
        self._seen: _Manifest | None = None
        self._own_manifests: deque[_Manifest] = deque()
        self._own_writes: set[str] = set()

    def _latest(self) -> _Manifest:
        """Return the latest manifest, listing the directory only if the cached manifest is missing or stale."""
        cached = self._seen
        manifest_exists = self._manifests.has
        if (
            not cached
            or manifest_exists(_manifest_name(cached.version + 1))
            or not manifest_exists(_manifest_name(cached.version))
        ):
            manifest_names = [
                name for name in self._manifests.names() if name.endswith(".json")
            ]
            manifest_data = (
                json.loads(self._manifests.read_text(manifest_names[-1]))
                if manifest_names
                else asdict(_Manifest())
            )
            self._seen = _Manifest(
                manifest_data["version"],
                manifest_data["schema"],
                manifest_data["folders"],
            )
        return self._seen

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest().version > 0

    def folders(self) -> dict[str, str]:
        """Return the current mapping of partition names to directories."""
        return self._latest().folders

    def unused_folders(self) -> list[str]:
        """List data directories the current snapshot doesn't reference. Delete them only while no writer is active."""
        active_write_ids = self._latest().writes
        data_dir = child_path(self.path, "data")
        return [
            child_path(data_dir, name)
            for name in MetadataFolder(self.spark, data_dir).names()
            if name not in active_write_ids
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Columns missing from a partition are null."""
        latest = self._latest()
        if not latest.version:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        selected_folders = [
            folder
            for name, folder in latest.folders.items()
            if partitions is None or name in partitions
        ]
        if not selected_folders:
            return create_empty_df(self.spark, latest.columns)
        return self.spark.read.schema(latest.columns).parquet(
            *(child_path(self.path, folder) for folder in selected_folders)
        )

    def replace(self, df: DataFrame, emptied: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, and drop any partitions in ``emptied`` that receive no rows.

        Each task writes one file per table partition it holds, so repartition first if ``df`` spans many partitions.
        """
        latest = self._latest()
        version = latest.version + 1
        write_id = f"{version}-{uuid.uuid4().hex}"
        write_dir = f"data/{write_id}"
        df.withColumn(_PARTITION_COLUMN, self.partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(child_path(self.path, write_dir))

        folders = {
            name: folder
            for name, folder in latest.folders.items()
            if name not in emptied
        }
        for entry in MetadataFolder(
            self.spark, child_path(self.path, write_dir)
        ).names():
            if entry.startswith(f"{_PARTITION_COLUMN}="):
                folders[unquote(entry.partition("=")[2])] = f"{write_dir}/{entry}"
        new_columns = [
            column for column in df.schema if column.name not in latest.columns.names
        ]
        self._publish(
            _Manifest(
                version, StructType([*latest.columns, *new_columns]).json(), folders
            ),
            write_id,
        )

    def _publish(self, manifest: _Manifest, write_id: str) -> None:
        self._manifests.publish_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._seen = manifest
        if not self._kept_versions:
            return
        self._own_manifests.append(manifest)
        self._own_writes.add(write_id)
        if len(self._own_manifests) > self._kept_versions:
            self._manifests.discard(
                _manifest_name(self._own_manifests.popleft().version)
            )
            for expired_write_id in self._own_writes.difference(
                *(retained.writes for retained in self._own_manifests)
            ):
                MetadataFolder(self.spark, child_path(self.path, "data")).discard(
                    expired_write_id
                )
                self._own_writes.remove(expired_write_id)
