"""Ingest events from delivered files and export them in chronological order."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.dates import parse_day
from cellcast.operators.ordering import number_rows
from cellcast.plans.events.cleaning import REQUIRED_COLUMNS
from cellcast.reporting import log_table
from cellcast.sources.deliveries import DeliveryFormat
from cellcast.sources.files import read_all_files
from cellcast.sources.schemas import EVENT_RECORD_SCHEMA
from cellcast.sources.tables import write_parquet
from cellcast.workspace import run_concurrently

log = logging.getLogger(__name__)

FILES_TABLE = "event_files"
EVENT_DELIVERY = DeliveryFormat(EVENT_RECORD_SCHEMA, REQUIRED_COLUMNS)
CHRONOLOGICAL_ORDER = ("start_day", "event_id", "reported_at", "best")

_PREVIEW_ROWS = 10


class IngestedTables(NamedTuple):
    """The two tables written by an ingestion run."""

    events: DataFrame
    quarantine: DataFrame


def ingest_deliveries(
    files: DataFrame, output_dir: str, subfolder: str = ""
) -> IngestedTables:
    """Parse files once into ``<output_dir>/events`` and ``<output_dir>/quarantine``, or into a subfolder of each."""
    parsed_df = EVENT_DELIVERY.parse(files).persist()
    tables = {
        "events": EVENT_DELIVERY.accepted(parsed_df),
        "quarantine": EVENT_DELIVERY.quarantined(parsed_df),
    }
    write_tasks = [
        partial(write_parquet, df, output_dir, f"{name}/{subfolder}".rstrip("/"))
        for name, df in tables.items()
    ]
    try:
        return IngestedTables(*run_concurrently(files.sparkSession, *write_tasks))
    finally:
        parsed_df.unpersist()


def ingest(spark: SparkSession, landing_dir: str, output_dir: str) -> IngestedTables:
    """Load a directory of event CSVs into ``<output_dir>/events``; invalid input goes to ``<output_dir>/quarantine``."""
    return ingest_deliveries(read_all_files(spark, landing_dir), output_dir)


def rows_per_file(ingested_df: DataFrame) -> DataFrame:
    """Compute per-file control totals for reconciliation with the source."""
    return ingested_df.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("event_id").alias("n_event_ids"),
        F.count_if(
            F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        ).alias("n_located"),
        F.sum("best").alias("best_sum"),
    )


def with_start_day(raw_df: DataFrame) -> DataFrame:
    """Add ``start_day``, which is null where ``date_start`` can't be parsed."""
    return raw_df.withColumn("start_day", parse_day(F.col("date_start")))


def export_sorted(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``<output_dir>/sorted_events`` with a sequential ``position``; file names also follow the sort order."""
    numbered_df = number_rows(
        with_start_day(raw_df), CHRONOLOGICAL_ORDER, "position", start=1
    )
    stored_df = write_parquet(numbered_df, output_dir, "sorted_events")
    preview = stored_df.filter(F.col("position") <= _PREVIEW_ROWS).select(
        "position", *CHRONOLOGICAL_ORDER
    )
    log_table(log, "First events", preview.orderBy("position"))
    return stored_df
