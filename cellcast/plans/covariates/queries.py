"""Country and covariate jobs that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.functions.grid import CELL
from cellcast.plans.covariates import countries, grids
from cellcast.plans.covariates.countries import SHAPES_TABLE
from cellcast.plans.covariates.indicators import INDICATORS_TABLE
from cellcast.plans.events.cleaning import clean, read_raw_events
from cellcast.plans.heatmap.severity import heatmap
from cellcast.sources.tables import read_table
from cellcast.workspace import scratch_path


def covariate_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cell with its country's code, GDP per capita and population density, and write the grids."""
    cells = grids.load_covariate_cells(spark, data_dir)
    grids.write_covariates(cells, scratch_path(spark, "covariates"))
    return cells


def covariate_grids_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the GDP and density grids to [0, 1] for use as features, and write them."""
    return grids.export_normalized(
        grids.load_covariate_cells(spark, data_dir), scratch_path(spark, "covariates")
    )


def covariate_log_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale the GDP and density grids for plotting."""
    return grids.with_log_scaled_covariates(
        grids.load_covariate_cells(spark, data_dir)
    ).select(*CELL, *grids.LOG_SCALED_COLUMNS.values())


def event_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cleaned event to a country polygon and compare the result with its reported country."""
    events = clean(
        read_raw_events(spark, data_dir),
        ["event_id", "latitude", "longitude", "country"],
    )
    return countries.locate_events(events, read_table(spark, data_dir, SHAPES_TABLE))


def yearly_covariate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each heat map cell with GDP and population density as of its year."""
    shapes, indicators = (
        read_table(spark, data_dir, name) for name in (SHAPES_TABLE, INDICATORS_TABLE)
    )
    return grids.with_yearly_covariates(
        heatmap(read_raw_events(spark, data_dir)).drop("deaths"), shapes, indicators
    )


def country_month_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the heat map by country and month, including the fraction of each country's cells affected."""
    shapes = read_table(spark, data_dir, SHAPES_TABLE)
    return countries.severity_by_country(
        heatmap(read_raw_events(spark, data_dir)), shapes
    )
