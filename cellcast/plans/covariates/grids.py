"""GDP per capita and population density grids. As in the heat maps, row 0 is the northernmost row."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.grid import CELL, WORLD, Grid
from cellcast.operators.distributions import describe_small_groups
from cellcast.operators.joins import broadcast_if_small
from cellcast.operators.scaling import log_scale, min_max_scale
from cellcast.plans.covariates.countries import SHAPES_TABLE, cell_countries
from cellcast.plans.covariates.indicators import (
    BASE_YEAR,
    INDICATORS_TABLE,
    get_indicators_for_year,
    with_indicators_as_of_year,
)
from cellcast.reporting import log_table
from cellcast.sources.files import read_text_files
from cellcast.sources.matrices import all_cells, write_layers
from cellcast.sources.tables import read_table
from cellcast.workspace import checkpoint

log = logging.getLogger(__name__)

NORMALIZED_COLUMNS = {"gdp": "gdp_norm", "pop_density": "pop_norm"}
LOG_SCALED_COLUMNS = {"gdp": "gdp_log", "pop_density": "pop_log"}


def covariate_cells(
    shapes: DataFrame, indicators: DataFrame, year: int = BASE_YEAR, grid: Grid = WORLD
) -> DataFrame:
    """Return every cell with its centre, ``country_code``, ``gdp`` and ``pop_density``. Missing values stay null."""
    year_values = get_indicators_for_year(indicators, year)
    countries = cell_countries(shapes, grid)
    return checkpoint(
        countries.join(year_values, "country_code", "left").select(
            *countries.columns, *NORMALIZED_COLUMNS
        )
    )


def load_covariate_cells(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR, grid: Grid = WORLD
) -> DataFrame:
    """Build ``covariate_cells`` from the shape and indicator tables in ``data_dir``."""
    shapes, indicators = (
        read_table(spark, data_dir, name) for name in (SHAPES_TABLE, INDICATORS_TABLE)
    )
    return covariate_cells(shapes, indicators, year, grid)


def _value_files(year: int) -> dict[str, str]:
    return {f"gdp_grid_{year}.csv": "gdp", f"pop_grid_{year}.csv": "pop_density"}


def write_covariates(
    cells: DataFrame, output_dir: str, year: int = BASE_YEAR, grid: Grid = WORLD
) -> DataFrame:
    """Write the country, GDP and density matrices to ``<output_dir>/covariates`` and return the files."""
    return write_layers(
        cells,
        {"country_codes.csv": "country_code", **_value_files(year)},
        output_dir,
        "covariates",
        grid,
    )


def read_covariates(
    spark: SparkSession, input_dir: str, year: int = BASE_YEAR, grid: Grid = WORLD
) -> DataFrame:
    """Read stored GDP and density matrices into one row per cell. Non-numeric values become null."""
    columns = _value_files(year)
    cells = all_cells(
        read_text_files(spark, input_dir).filter(F.col("file_name").isin(*columns)),
        grid,
    )
    values = [
        F.max(F.when(F.col("file_name") == file, F.col("value"))).alias(name)
        for file, name in columns.items()
    ]
    return checkpoint(cells.groupBy(*CELL).agg(*values))


def normalized(cells: DataFrame) -> DataFrame:
    """Add ``gdp_norm`` and ``pop_norm``, each min-max scaled to [0, 1] over the whole grid."""
    return min_max_scale(cells, NORMALIZED_COLUMNS)


def with_log_scaled_covariates(cells: DataFrame) -> DataFrame:
    """Add ``gdp_log`` and ``pop_log``, each log-transformed and scaled to [0, 1]."""
    return log_scale(cells, LOG_SCALED_COLUMNS)


def export_normalized(
    cells: DataFrame, output_dir: str, grid: Grid = WORLD
) -> DataFrame:
    """Scale both grids, log their statistics before and after, and write them to ``<output_dir>/normalized``."""
    scaled = normalized(cells)
    long_df = scaled.unpivot(
        [], [*NORMALIZED_COLUMNS, *NORMALIZED_COLUMNS.values()], "grid", "value"
    )
    summary = describe_small_groups(long_df, ["grid"], "value")
    log_table(log, "Covariates before and after scaling", summary.orderBy("grid"))
    column_by_file = {
        "gdp_grid_normalized.csv": "gdp_norm",
        "pop_grid_normalized.csv": "pop_norm",
    }
    write_layers(scaled, column_by_file, output_dir, "normalized", grid)
    return scaled.select(*CELL, *NORMALIZED_COLUMNS.values())


def with_yearly_covariates(
    cells: DataFrame, shapes: DataFrame, indicators: DataFrame, grid: Grid = WORLD
) -> DataFrame:
    """Enrich each heat map row with its country's latest available indicators as of the row's year."""
    country_lookup = cell_countries(shapes, grid).select(*CELL, "country_code")
    geocoded_df = cells.join(
        broadcast_if_small(country_lookup, grid.size), list(CELL), "left"
    )
    return with_indicators_as_of_year(geocoded_df, indicators, F.year("month")).select(
        *cells.columns,
        "country_code",
        F.col("gdp.value").alias("gdp"),
        F.col("gdp.year").alias("gdp_year"),
        F.col("pop_density.value").alias("pop_density"),
        F.col("pop_density.year").alias("pop_year"),
    )
