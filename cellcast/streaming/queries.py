"""Streaming queries that replay a data directory's tables in micro-batches and run to completion."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.cleaning import nans_to_null
from cellcast.plans.events.cleaning import EVENTS_TABLE, read_raw_events
from cellcast.plans.events.files import FILES_TABLE, rows_per_file
from cellcast.plans.events.reports import fit_train_cap
from cellcast.plans.events.store import REVISIONS_TABLE
from cellcast.plans.heatmap import severity
from cellcast.plans.racing.laps import LAPS_TABLE, TELEMETRY_TABLE
from cellcast.sources.files import unpack_files
from cellcast.sources.schemas import (
    EVENT_REPORT_SCHEMA,
    EVENT_REVISION_SCHEMA,
    TELEMETRY_SCHEMA,
    select_fields,
)
from cellcast.sources.tables import read_table, table_path
from cellcast.streaming import jobs
from cellcast.streaming.runner import REPLAY_BATCHES, replay_table
from cellcast.workspace import scratch_path


def _replay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, EVENTS_TABLE), EVENT_REPORT_SCHEMA)


def stream_event_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files from a landing directory and summarize the stored rows per file."""
    files_df = read_table(spark, data_dir, FILES_TABLE)
    landing_dir = unpack_files(files_df, scratch_path(spark, "landing"))
    files_per_batch = math.ceil(files_df.count() / REPLAY_BATCHES)
    return rows_per_file(
        jobs.ingest_files(
            spark, landing_dir, scratch_path(spark, "stream"), files_per_batch
        ).catch_up()
    )


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the event stream, including late-arriving duplicates."""
    return jobs.clean_reports(
        _replay_reports(spark, data_dir), scratch_path(spark, "stream")
    ).catch_up()


def stream_month_cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly totals per cell, using the cap fitted on the training period."""
    cap = fit_train_cap(read_raw_events(spark, data_dir))
    return jobs.month_cell_totals(
        _replay_reports(spark, data_dir), scratch_path(spark, "stream"), cap
    ).catch_up()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each cell's rolling three-month totals as reports arrive."""
    return jobs.rolling_totals(
        _replay_reports(spark, data_dir), scratch_path(spark, "stream")
    ).catch_up()


def stream_severity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the severity heatmap as reports arrive."""
    reports = replay_table(
        spark,
        table_path(data_dir, EVENTS_TABLE),
        select_fields(EVENT_REPORT_SCHEMA, severity.REQUIRED),
    )
    return jobs.live_heatmap(reports, scratch_path(spark, "stream")).catch_up()


def stream_event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each revised event, handling late, duplicate and out-of-order revisions."""
    schema = select_fields(
        EVENT_REVISION_SCHEMA,
        ["event_id", "revision_id", "revised_at", "withdrawn", *severity.REQUIRED],
    )
    revisions = replay_table(spark, table_path(data_dir, REVISIONS_TABLE), schema)
    return nans_to_null(
        jobs.current_revisions(revisions, scratch_path(spark, "stream")).catch_up()
    )


def stream_lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each lap's speed, throttle and brake summary as telemetry arrives."""
    telemetry = replay_table(
        spark, table_path(data_dir, TELEMETRY_TABLE), TELEMETRY_SCHEMA
    )
    laps = read_table(spark, data_dir, LAPS_TABLE)
    return jobs.lap_summaries(telemetry, laps, scratch_path(spark, "stream")).catch_up()
