"""Racing jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.plans.racing import laps, reports
from cellcast.plans.racing.exports import LapArchive, export_season
from cellcast.plans.racing.laps import (
    DRIVING_COLUMNS,
    SESSION_KEYS,
    WEATHER_COLUMNS,
    RaceTables,
)
from cellcast.sources.tables import read_table
from cellcast.workspace import scratch_path

EXPORTED_SEASON = 2024


def season_lap_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a season's sprint, qualifying and race laps with their weather and telemetry."""
    return export_season(spark, data_dir, EXPORTED_SEASON)


def lap_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the sprint, qualifying and race laps of all seasons at once."""
    tables = RaceTables.read(spark, data_dir)
    return laps.enriched_laps(tables, tables.sessions())


def lap_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lap to the weather reading nearest to its start time within the same session."""
    lap_starts = read_table(spark, data_dir, laps.LAPS_TABLE).select(
        "lap_id", *SESSION_KEYS, "lap_start_us"
    )
    joined = laps.with_nearest_weather(
        lap_starts, read_table(spark, data_dir, laps.WEATHER_TABLE)
    )
    return joined.select("lap_id", "reading_id", "gap_s", *WEATHER_COLUMNS)


def lap_telemetry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise speed, throttle and braking within each lap."""
    all_laps, telemetry = (
        read_table(spark, data_dir, name)
        for name in (laps.LAPS_TABLE, laps.TELEMETRY_TABLE)
    )
    return laps.with_telemetry(all_laps, telemetry).select(
        "lap_id", "n_samples", *DRIVING_COLUMNS
    )


def session_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which scheduled sessions would be skipped and how many laps lack weather or telemetry."""
    return reports.audit_session_coverage(RaceTables.read(spark, data_dir))


def lap_condition_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-session rank correlations of lap time with weather and driving measures."""
    return reports.lap_time_correlations(RaceTables.read(spark, data_dir))


def lap_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive for all seasons, interrupting the run after its first batch and then resuming it."""
    tables = RaceTables.read(spark, data_dir)
    path = scratch_path(spark, "lap-archive")
    next(LapArchive(spark, path).backfill_steps(tables, parts_per_step=2), None)
    resumed_archive = LapArchive(spark, path)
    resumed_archive.backfill(tables)
    return reports.session_summaries(resumed_archive.table.read())
