"""Heat map jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.levels import legend_columns
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.events.store import REVISIONS_TABLE
from cellcast.plans.heatmap import severity
from cellcast.plans.heatmap.refresh import StoredHeatmap
from cellcast.plans.heatmap.series import (
    FRAME_PREFIX,
    HeatmapSeries,
    find_episodes,
    summarize_cell_activity,
)
from cellcast.sources.matrices import explode_matrix_lines, build_series_file_name
from cellcast.sources.tables import read_table
from cellcast.workspace import scratch_path


def severity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly severity level of each world grid cell from its death count."""
    return severity.heatmap(read_raw_events(spark, data_dir)).withColumns(
        legend_columns(F.col("level"))
    )


def spread_events_over_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each event's deaths evenly across the months it is attributed to."""
    shares = severity.monthly_shares(read_raw_events(spark, data_dir))
    return shares.select(
        "event_id",
        "month",
        "latitude",
        "longitude",
        "n_months",
        F.col("share").alias("deaths"),
    )


def month_attribution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly death totals under the three attribution rules."""
    return severity.totals_by_attribution(read_raw_events(spark, data_dir))


def multi_resolution_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heat map on grids from 25 x 50 to 1600 x 3200 cells."""
    return severity.heatmap_pyramid(read_raw_events(spark, data_dir))


def frame_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the observed months, assign them to train or test and count their cells by level."""
    return HeatmapSeries.build(read_raw_events(spark, data_dir)).index()


def ever_active_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the cells with deaths in any month, with the count and range of their active months."""
    return summarize_cell_activity(severity.heatmap(read_raw_events(spark, data_dir)))


def severity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active cells that are adjacent in space or time into episodes."""
    return find_episodes(severity.heatmap(read_raw_events(spark, data_dir)))


def severity_frames_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the heat maps as numbered matrix files and return the lines of those files."""
    series = HeatmapSeries.build(read_raw_events(spark, data_dir))
    lines = explode_matrix_lines(series.export(scratch_path(spark, "heatmap")))
    month_lookup = series.frame_table().select(
        build_series_file_name(FRAME_PREFIX, F.col("frame")), "month"
    )
    matrix_name = F.substring_index("file_name", ".", 1).alias("matrix")
    return lines.join(month_lookup, "file_name", "left").select(
        matrix_name, "month", "grid_r", "line"
    )


def heatmap_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the heat map, refresh the months affected by revisions and return the changed cells."""
    events = read_raw_events(spark, data_dir).select("event_id", *severity.REQUIRED)
    revisions = read_table(spark, data_dir, REVISIONS_TABLE)
    stored_heatmap = StoredHeatmap(spark, scratch_path(spark, "heatmap"))
    stored_heatmap.rebuild(events)
    return stored_heatmap.refresh(events, revisions)
