"""Steps that assign events to calendar months and grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.dates import calendar_parts, month_end, parse_day
from cellcast.functions.grid import CELL, WORLD
from cellcast.functions.levels import TOP_LEVEL, legend_columns, severity_level
from cellcast.functions.numbers import scale_by_constant
from cellcast.operators.splits import split_by_date
from cellcast.operators.spreading import AttributionRule
from cellcast.plans.events.cleaning import clean, read_raw_events
from cellcast.plans.heatmap.series import HeatmapSeries
from cellcast.plans.heatmap.severity import MAP_KEY, heatmap, monthly_shares
from cellcast.plans.panel.features import PANEL_KEYS, MonthlyTotals


def reports_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reports by start month."""
    month = month_end(parse_day(F.col("date_start"))).alias("month")
    return (
        read_raw_events(spark, data_dir)
        .groupBy(month)
        .agg(F.count("*").alias("n_reports"))
    )


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from each report's ``reported_at``."""
    reports = read_raw_events(spark, data_dir).select("event_id", "reported_at")
    return reports.withColumns(calendar_parts(F.col("reported_at")))


def reports_per_panel_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reports by ``cell_id``, with cells numbered from the south."""
    cell = WORLD.cell_id(F.col("latitude"), F.col("longitude")).alias("cell_id")
    return (
        read_raw_events(spark, data_dir)
        .groupBy(cell)
        .agg(F.count("*").alias("n_reports"))
    )


def reports_per_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reports by grid row and column, with rows numbered from the north."""
    cell = WORLD.locate(F.col("latitude"), F.col("longitude"))
    return (
        read_raw_events(spark, data_dir)
        .groupBy(cell)
        .agg(F.count("*").alias("n_reports"))
    )


def labelled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class label for each month and cell with events."""
    totals = MonthlyTotals.build(read_raw_events(spark, data_dir))
    return totals.rows.withColumns(totals.settings.label_and_split()).select(
        *PANEL_KEYS, "deaths", "label"
    )


def event_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a severity level, name and colour based on its own death count."""
    events = read_raw_events(spark, data_dir).select(
        "event_id", "best", severity_level(F.col("best")).alias("level")
    )
    return events.withColumns(legend_columns(F.col("level")))


def scaled_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the heatmap levels to single-precision floats in [0, 1]."""
    scaled = scale_by_constant(F.col("level"), TOP_LEVEL).alias("scaled")
    return heatmap(read_raw_events(spark, data_dir)).select(*MAP_KEY, scaled)


def heatmap_at_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cell centre coordinates to the heatmap for plotting."""
    return heatmap(read_raw_events(spark, data_dir)).withColumns(WORLD.centre())


def shares_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each event's deaths across all months it overlaps."""
    shares = monthly_shares(
        read_raw_events(spark, data_dir), rule=AttributionRule.OVERLAP
    )
    return shares.select("event_id", "month", *CELL, "n_months", "share")


def deaths_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths by month and cell, allocating each event across all months it overlaps."""
    return heatmap(read_raw_events(spark, data_dir), rule=AttributionRule.OVERLAP).drop(
        "level"
    )


def full_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity level of every cell in every observed month."""
    return HeatmapSeries.build(read_raw_events(spark, data_dir)).dense_levels()


def events_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned event to a split by its start date."""
    events = clean(read_raw_events(spark, data_dir), ["event_id", "date_start"])
    return events.withColumn("split", split_by_date(F.col("date_start")))


def heatmap_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap with each month's frame number and split."""
    return HeatmapSeries.build(read_raw_events(spark, data_dir)).numbered_cells()
