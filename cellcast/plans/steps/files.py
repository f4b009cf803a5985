"""File I/O steps. Each query returns the contents of the files it reads or writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.grid import CELL
from cellcast.operators.joins import union_by_name
from cellcast.plans.archive.frames import (
    read_archived_files,
    frame_cells,
    frame_numbers,
)
from cellcast.plans.archive.layers import filter_layer_files
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.heatmap.series import FRAME_PREFIX, HeatmapSeries
from cellcast.plans.heatmap.severity import heatmap
from cellcast.plans.panel.bundle import BundleSettings, write_bundle
from cellcast.plans.profiling.census import census_records, read_census
from cellcast.plans.racing.laps import LAPS_TABLE, WEATHER_TABLE
from cellcast.sources import matrices
from cellcast.sources.csv import write_csv
from cellcast.sources.files import child_path, read_text_files, unpack_files
from cellcast.sources.tables import read_table, write_parquet
from cellcast.workspace import scratch_path


def census_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census from CSV, resolving columns and their types by header name."""
    csv_dir = scratch_path(spark, "csv")
    write_csv(census_records(spark, data_dir), csv_dir, "census.csv")
    return read_census(spark, child_path(csv_dir, "census.csv"))


def weather_read_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather data from headerless CSV with an explicit schema."""
    weather = read_table(spark, data_dir, WEATHER_TABLE)
    return write_csv(weather, scratch_path(spark, "csv"), "weather.csv", header=False)


def laps_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw laps as CSV with a header."""
    return write_csv(
        read_table(spark, data_dir, LAPS_TABLE),
        scratch_path(spark, "csv"),
        f"{LAPS_TABLE}.csv",
    )


def heatmap_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the heatmap as a Parquet table."""
    return write_parquet(
        heatmap(read_raw_events(spark, data_dir)),
        scratch_path(spark, "parquet"),
        "heatmap",
    )


def layers_read_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numeric cells of all map layers from a directory of matrix files."""
    archive_dir = unpack_files(
        read_archived_files(spark, data_dir), scratch_path(spark, "archive")
    )
    return matrices.parse_numeric_cells(
        filter_layer_files(read_text_files(spark, archive_dir))
    )


def deaths_as_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each frame's death counts, rather than its severity levels, as a matrix file."""
    series = HeatmapSeries.build(read_raw_events(spark, data_dir))
    file_name = matrices.build_series_file_name("deaths", F.col("frame"))
    cells = series.numbered_cells().select(
        file_name, *CELL, F.col("deaths").alias("value")
    )
    files = matrices.write_matrices(
        matrices.serialize_matrices(cells, fill="0.0"),
        scratch_path(spark, "matrices"),
        "deaths",
    )
    return matrices.parse_nonzero_cells(
        matrices.filter_numbered_files(files, "deaths", "frame")
    )


def frames_in_standard_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived frames into cells and reserialize them as dense, consistently formatted lines."""
    files = read_archived_files(spark, data_dir)
    name = matrices.build_series_file_name(FRAME_PREFIX, F.col("frame"))
    serialized = matrices.serialize_matrices(
        frame_cells(files).select(name, "*"),
        frame_numbers(files).select(name),
        fill="0.0",
    )
    return matrices.explode_matrix_lines(serialized)


def undersampled_bundle_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bundle with an undersampled training set and count its rows by table, split and label."""
    settings = BundleSettings(balancing="undersample")
    bundle = write_bundle(
        read_raw_events(spark, data_dir), scratch_path(spark, "bundle"), settings
    )
    tables = {
        name: getattr(bundle, name)
        for name in ("panel", "features", "labels", "scores", "embedding")
    }
    combined = union_by_name(
        df.select(F.lit(name).alias("artifact"), "split", "label")
        for name, df in tables.items()
    )
    return combined.groupBy(combined.columns).agg(F.count("*").alias("n_rows"))
