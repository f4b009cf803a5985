"""Severity frames stored as ``grid_<n>.csv``. Input DataFrames have ``file_name`` and ``file_text`` columns."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.grid import CELL, WORLD, Grid
from cellcast.functions.levels import TOP_LEVEL
from cellcast.functions.numbers import scale_by_constant
from cellcast.operators.joins import union_by_name
from cellcast.operators.ordering import number_rows
from cellcast.operators.splits import (
    SPLITS,
    TRAIN_SHARE,
    filter_split,
    split_by_position,
)
from cellcast.operators.stencil import CROSS, NEXT_FRAME, gather_neighbours
from cellcast.plans.heatmap.series import FRAME_PREFIX
from cellcast.sources.matrices import (
    serialize_matrices,
    parse_nonzero_cells,
    filter_numbered_files,
    build_series_file_name,
    write_matrices,
)
from cellcast.sources.tables import read_table
from cellcast.workspace import (
    checkpoint,
    checkpoint_with_count,
    run_concurrently,
    repartition_by_keys,
)

ARCHIVE_TABLE = "grid_files"
SCALED_PREFIX = "grid_scaled"


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and repartition the matrix files, as high compression leaves too few input splits for parallel parsing."""
    return repartition_by_keys(read_table(spark, data_dir, ARCHIVE_TABLE), "file_name")


def frame_numbers(files: DataFrame) -> DataFrame:
    """Return the ``frame`` number of every file in the series. Uses only file names, so no file is opened."""
    return filter_numbered_files(files, FRAME_PREFIX, "frame").select("frame")


def frame_cells(files: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Return the ``frame``, cell coordinates and ``value`` of every null or non-zero cell."""
    return parse_nonzero_cells(
        filter_numbered_files(files, FRAME_PREFIX, "frame"), grid
    )


def frame_splits(files: DataFrame, train_share: Fraction = TRAIN_SHARE) -> DataFrame:
    """Assign each existing ``frame`` to a ``split``, ignoring gaps in the numbering."""
    frames, n_frames = checkpoint_with_count(frame_numbers(files))
    ranked = number_rows(frames, ["frame"], "position")
    return ranked.select(
        "frame",
        split_by_position(F.col("position"), n_frames, train_share).alias("split"),
    )


def rescale(
    files: DataFrame,
    output_dir: str,
    grid: Grid = WORLD,
    train_share: Fraction = TRAIN_SHARE,
) -> DataFrame:
    """Scale levels to [0, 1] and write each frame to ``<output_dir>/train`` or ``<output_dir>/test``.

    Returns the written cells that are null or non-zero.
    """
    spark = files.sparkSession
    scaled = frame_cells(files, grid).withColumn(
        "value", scale_by_constant(F.col("value"), TOP_LEVEL)
    )
    splits, cells = run_concurrently(
        spark, lambda: frame_splits(files, train_share), lambda: checkpoint(scaled)
    )

    def write_split(split: str) -> DataFrame:
        names = filter_split(splits, split).select(
            "frame", build_series_file_name(SCALED_PREFIX, F.col("frame"))
        )
        written = write_matrices(
            serialize_matrices(cells.join(names, "frame"), names, "0.0", grid),
            output_dir,
            split,
        )
        parsed = parse_nonzero_cells(
            filter_numbered_files(written, SCALED_PREFIX, "frame"), grid
        )
        return parsed.select(
            "frame",
            F.lit(split).alias("split"),
            *CELL,
            F.col("value").cast("float").alias("scaled"),
        )

    return union_by_name(
        run_concurrently(spark, *(partial(write_split, split) for split in SPLITS))
    )


def stencil_rows(files: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Return scaled levels for each cell, its four neighbours and its next-frame target, where any is non-zero.

    A frame is included only if the next frame number exists, so targets never span a gap.
    """
    offsets = {**CROSS, "target": NEXT_FRAME}
    levels = frame_cells(files, grid).withColumn("value", F.col("value") / TOP_LEVEL)
    frames = frame_numbers(files)
    frames_with_successor = frames.intersect(frames.select(F.col("frame") - 1))
    stencil_df = gather_neighbours(levels, "value", offsets, grid).join(
        frames_with_successor, "frame", "left_semi"
    )
    return stencil_df.filter(F.greatest(*(F.abs(name) for name in offsets)) > 0)
