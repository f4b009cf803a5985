"""A log-structured table for streaming upserts, whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.joins import latest_per_key
from cellcast.sources.snapshots import SnapshotTable

FAN_IN = 8

_BATCH_COLUMN = "log_batch"
_KEPT_VERSIONS = 2 * FAN_IN


class BatchLog:
    """A merge-on-read table that appends each batch as a separate run and merges the runs by ``keys``.

    Reads return the latest row per key or, if ``merged`` is given, combine each key's rows with those aggregates.
    Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so on. After n batches,
    each row has been rewritten at most log8(n) times, and at most 7 runs of each size remain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merged: Sequence[Column] | None = None,
    ):
        self.table = SnapshotTable(spark, path, F.col(_BATCH_COLUMN), _KEPT_VERSIONS)
        self._keys, self._merged = list(keys), merged

    def _merge(self, rows: DataFrame) -> DataFrame:
        if self._merged is None:
            return latest_per_key(rows, self._keys, [_BATCH_COLUMN]).drop(_BATCH_COLUMN)
        return rows.groupBy(self._keys).agg(*self._merged)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch with at most one row per key. Batch IDs start at 0; replayed batches are ignored."""
        runs = self.table.folders()
        if any(int(run) >= batch_id for run in runs):
            # Force evaluation: a stateful stream commits its state only after the batch has been computed.
            rows.write.format("noop").mode("append").save()
            return
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * FAN_IN) == 0:
            compaction_span *= FAN_IN
        runs_to_compact = [run for run in runs if int(run) > batch_id - compaction_span]
        batch_id_col = F.lit(batch_id).cast("long")
        if runs_to_compact:
            rows = self._merge(
                self.table.read(runs_to_compact).unionByName(
                    rows.withColumn(_BATCH_COLUMN, batch_id_col)
                )
            )
        self.table.replace(
            rows.withColumn(_BATCH_COLUMN, batch_id_col), emptied=runs_to_compact
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merge(self.table.read())
