"""Map layers stored as ``layer_<n>.csv``. Group sizes are bounded by the size of one grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import explode_range
from cellcast.functions.grid import CELL, WORLD, Grid
from cellcast.functions.numbers import unit_interval
from cellcast.operators.distributions import describe_small_groups
from cellcast.operators.joins import union_by_name
from cellcast.sources.matrices import (
    serialize_matrices,
    filter_numbered_files,
    parse_numeric_cells,
    build_series_file_name,
    write_matrices,
)
from cellcast.workspace import checkpoint, repartition_by_keys

LAYER_PREFIX = "layer"


def filter_layer_files(files: DataFrame) -> DataFrame:
    """Filter to layer files and return their ``layer`` and ``file_text``."""
    return filter_numbered_files(files, LAYER_PREFIX, "layer")


def normalized_cells(layers: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Return each numeric cell with its raw ``value`` and its ``normalized`` value, min-max scaled per layer."""
    layer_window = Window.partitionBy("layer")
    scaled = unit_interval(
        F.col("value"),
        F.min("value").over(layer_window),
        F.max("value").over(layer_window),
    )
    return repartition_by_keys(parse_numeric_cells(layers, grid), "layer").withColumn(
        "normalized", scaled
    )


def export_normalized(
    layers: DataFrame, output_dir: str, grid: Grid = WORLD
) -> DataFrame:
    """Write the scaled layers to ``<output_dir>/normalized`` and return their cells."""
    cells = checkpoint(normalized_cells(layers, grid))
    file_name = build_series_file_name(LAYER_PREFIX, F.col("layer"))
    scaled = cells.select(file_name, *CELL, F.col("normalized").alias("value"))
    write_matrices(
        serialize_matrices(scaled, layers.select(file_name), grid=grid),
        output_dir,
        "normalized",
    )
    return cells


def describe_columns(layers: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Summary statistics of every grid column of each layer, before and after scaling."""
    column_spine = layers.select(
        "layer", explode_range(range(grid.cols)).alias("grid_c")
    )
    cells = union_by_name(
        [normalized_cells(layers, grid).withColumnRenamed("value", "raw"), column_spine]
    )
    long_df = cells.unpivot(
        ["layer", "grid_c"], ["raw", "normalized"], "stage", "value"
    )
    return describe_small_groups(long_df, ["layer", "stage", "grid_c"], "value")
