"""Export a season's laps and maintain an archive of all seasons."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.joins import union_by_name
from cellcast.plans.racing.laps import (
    SESSION_KEYS,
    SESSION_TYPES,
    RaceTables,
    enriched_laps,
)
from cellcast.sources.csv import write_csv
from cellcast.sources.snapshots import SnapshotTable
from cellcast.workspace import checkpoint_with_metrics, run_concurrently, scratch_path

log = logging.getLogger(__name__)


def export_season(
    spark: SparkSession,
    data_dir: str,
    season: int,
    session_types: str | Sequence[str] = SESSION_TYPES,
    output: str | None = None,
) -> DataFrame:
    """Write ``<output>/laps_<season>_<type>.csv`` for one or more session types and return the written laps.

    Meetings with no laps for a session type are listed in ``<output>/skipped_<season>_<type>.csv``.
    ``output`` defaults to a new scratch directory under the shared directory.
    """
    requested_types = (
        [session_types]
        if isinstance(session_types, str)
        else list(dict.fromkeys(session_types))
    )
    if not requested_types or not set(requested_types) <= set(SESSION_TYPES):
        raise ValueError(
            f"Session types must be among {', '.join(SESSION_TYPES)}, not {session_types!r}"
        )
    output = output or scratch_path(spark, "season")
    tables = RaceTables.read(spark, data_dir)
    sessions = tables.sessions(requested_types).filter(F.col("season") == season)
    sessions_without_laps = sessions.join(
        tables.laps, SESSION_KEYS, "left_anti"
    ).select(*SESSION_KEYS, "event_name")
    count_exprs = {
        session_type: F.count_if(F.col("session_type") == session_type)
        for session_type in requested_types
    }
    (laps, lap_counts), (skipped, skipped_counts) = run_concurrently(
        spark,
        lambda: checkpoint_with_metrics(
            enriched_laps(tables, sessions).drop("season"), **count_exprs
        ),
        lambda: checkpoint_with_metrics(sessions_without_laps, **count_exprs),
    )

    def export_session_type(session_type: str) -> DataFrame:
        skipped_filename = f"skipped_{season}_{session_type}.csv"
        write_csv(
            skipped.filter(F.col("session_type") == session_type),
            output,
            skipped_filename,
            quote_empty=True,
        )
        log.info(
            "Skipped %d meetings without laps; all are listed in %s/%s",
            skipped_counts[session_type],
            output,
            skipped_filename,
        )
        laps_filename = f"laps_{season}_{session_type}.csv"
        exported_laps = write_csv(
            laps.filter(F.col("session_type") == session_type),
            output,
            laps_filename,
            quote_empty=True,
        )
        log.info(
            "Wrote %d rows and %d columns to %s/%s",
            lap_counts[session_type],
            len(laps.columns),
            output,
            laps_filename,
        )
        return exported_laps

    return union_by_name(
        run_concurrently(
            spark,
            *(
                partial(export_session_type, session_type)
                for session_type in requested_types
            ),
        )
    )


def _partition_key() -> Column:
    return F.concat_ws("-", "season", "session_type")


class LapArchive:
    """Archive of enriched laps, partitioned by season and session type."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, _partition_key())

    def missing_parts(self, tables: RaceTables) -> list[str]:
        """Return the partitions that have laps in the source but are not yet committed to the archive."""
        source_partitions = (
            tables.sessions()
            .join(tables.laps, SESSION_KEYS, "left_semi")
            .agg(F.collect_set(_partition_key()))
            .first()[0]
        )
        return sorted(set(source_partitions) - self.table.folders().keys())

    def backfill_steps(
        self, tables: RaceTables, parts_per_step: int | None = None
    ) -> Iterator[list[str]]:
        """Backfill missing partitions in batches of ``parts_per_step``, yielding each batch's keys after it commits.

        Each batch is committed atomically, so a run can be interrupted at any point and resumed.
        """
        missing = self.missing_parts(tables)
        while batch := missing[:parts_per_step]:
            laps = enriched_laps(
                tables, tables.sessions().filter(_partition_key().isin(batch))
            )
            self.table.replace(laps.hint("rebalance", "season", "session_type"))
            log.info("Archived %s", ", ".join(batch))
            yield batch
            missing = missing[len(batch) :]

    def backfill(
        self, tables: RaceTables, parts_per_step: int | None = None
    ) -> list[str]:
        """Backfill all missing partitions and return their keys."""
        added_partitions = [
            partition
            for batch in self.backfill_steps(tables, parts_per_step)
            for partition in batch
        ]
        if not self.table.exists():
            self.table.replace(
                enriched_laps(tables, tables.sessions().filter(F.lit(False)))
            )
        return added_partitions
