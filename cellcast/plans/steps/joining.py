"""Spatial, temporal and key-based join steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.grid import CELL, WORLD
from cellcast.operators.asof import join_nearest
from cellcast.operators.cleaning import nans_to_null
from cellcast.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from cellcast.operators.splits import SPLITS, union_splits
from cellcast.operators.stencil import CROSS, gather_neighbours
from cellcast.plans.covariates.countries import SHAPES_TABLE, locate_events
from cellcast.plans.covariates.grids import load_covariate_cells, normalized
from cellcast.plans.events.cleaning import clean, read_raw_events
from cellcast.plans.events.store import REVISIONS_TABLE
from cellcast.plans.heatmap.series import HeatmapSeries, summarize_cell_activity
from cellcast.plans.heatmap.severity import heatmap
from cellcast.plans.racing import laps
from cellcast.plans.racing.laps import (
    CAR_KEYS,
    DRIVING_COLUMNS,
    SESSION_KEYS,
    RaceTables,
)
from cellcast.plans.stencil.training import COVARIATES, StencilSet, read_exported
from cellcast.sources.tables import read_table
from cellcast.workspace import scratch_path


def _load_located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = clean(
        read_raw_events(spark, data_dir), ["latitude", "longitude", "country", "best"]
    )
    return locate_events(events, read_table(spark, data_dir, SHAPES_TABLE))


def _with_cell_values(df: DataFrame, cells: DataFrame, *columns: str) -> DataFrame:
    return df.join(
        broadcast_if_small(cells.select(*CELL, *columns), WORLD.size),
        list(CELL),
        "left",
    )


def deaths_by_located_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events and sum deaths by the country containing their coordinates."""
    located_events = _load_located_events(spark, data_dir)
    return located_events.groupBy("country_code").agg(
        F.count("*").alias("n_events"), F.sum("best").alias("deaths")
    )


def shape_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape's country, rings as text, bounding box and number of cleaned events assigned to it."""

    def format_vertex(vertex: Column) -> Column:
        return F.concat_ws(" ", *(vertex[axis].cast("decimal(18,9)") for axis in "xy"))

    def format_ring(ring: Column) -> Column:
        return F.format_string(
            "(%s)", F.array_join(F.transform(ring, format_vertex), ", ")
        )

    vertices = F.flatten("rings")
    extents = read_table(spark, data_dir, SHAPES_TABLE).select(
        "shape_id",
        "country_code",
        "country_name",
        F.coalesce(F.array_size("rings"), F.lit(0)).alias("n_rings"),
        F.array_join(F.transform("rings", format_ring), ", ").alias("rings"),
        F.array_min(vertices["x"]).alias("west"),
        F.array_max(vertices["x"]).alias("east"),
        F.array_min(vertices["y"]).alias("south"),
        F.array_max(vertices["y"]).alias("north"),
    )
    event_counts = (
        _load_located_events(spark, data_dir)
        .groupBy("shape_id")
        .agg(F.count("*").alias("n_events"))
    )
    return extents.join(event_counts, "shape_id", "left").fillna(0, subset=["n_events"])


def heatmap_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the heatmap to the base-year GDP and population density of each cell's country."""
    cells = load_covariate_cells(spark, data_dir)
    return _with_cell_values(
        heatmap(read_raw_events(spark, data_dir)),
        cells,
        "country_code",
        "gdp",
        "pop_density",
    )


def heatmap_with_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the heatmap to each cell's normalized population density and GDP."""
    cells = normalized(load_covariate_cells(spark, data_dir))
    return _with_cell_values(
        heatmap(read_raw_events(spark, data_dir)), cells, *COVARIATES
    )


def covariates_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cell's number of months with deaths to its normalized population density and GDP."""
    activity = summarize_cell_activity(
        heatmap(read_raw_events(spark, data_dir))
    ).select(*CELL, "active_months")
    return _with_cell_values(
        activity, normalized(load_covariate_cells(spark, data_dir)), *COVARIATES
    )


def neighbouring_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels of each cell and its four neighbours, where at least one is above 0."""
    return gather_neighbours(
        HeatmapSeries.build(read_raw_events(spark, data_dir)).active_levels(),
        "level",
        CROSS,
    )


def stored_features_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stencil features and targets separately, then read them back and join them by key."""
    export_dir = scratch_path(spark, "stencil")
    StencilSet.from_folder(spark, data_dir).export(export_dir)
    return union_splits(*(read_exported(spark, export_dir, split) for split in SPLITS))


def sample_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each telemetry sample to the ID and time of the nearest weather reading in its session."""
    race = RaceTables.read(spark, data_dir)
    samples = race.telemetry.select(*CAR_KEYS, "time_us")
    readings = race.weather.select(*SESSION_KEYS, "reading_id", "time_us")
    return join_nearest(
        samples,
        readings,
        SESSION_KEYS,
        "time_us",
        "time_us",
        "reading_id",
        suffix="_weather",
    )


def first_sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed, throttle and braking over the first sector of each lap."""
    race = RaceTables.read(spark, data_dir)
    sectors = race.laps.withColumn(
        "lap_end_us", F.try_add("lap_start_us", "sector1_us")
    )
    return laps.with_telemetry(sectors, race.telemetry).select(
        "lap_id", "n_samples", *DRIVING_COLUMNS
    )


def laps_with_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap with the number of rows sharing its car and lap number, treating null keys as equal."""
    laps_df = read_table(spark, data_dir, laps.LAPS_TABLE)
    keys = [*CAR_KEYS, "lap_number"]
    key_counts = laps_df.groupBy(keys).agg(
        F.count("*").alias("n_rows"), F.min("lap_id").alias("first_lap_id")
    )
    return null_safe_join(laps_df.select("lap_id", *keys), key_counts, keys)


def laps_with_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sprint, qualifying and race lap to its meeting's name and date."""
    race = RaceTables.read(spark, data_dir)
    return race.restricted_to(race.sessions()).laps.select(
        "lap_id", *SESSION_KEYS, "event_name", "event_date"
    )


def lap_times_in_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each lap's times to fractional seconds."""
    laps_df = read_table(spark, data_dir, laps.LAPS_TABLE)
    return laps_df.select("lap_id", *laps.times_in_seconds(laps_df))


def reports_and_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw events with their revisions. Columns missing from either source are null."""
    return nans_to_null(
        union_by_name(
            [
                read_raw_events(spark, data_dir),
                read_table(spark, data_dir, REVISIONS_TABLE),
            ]
        )
    )
