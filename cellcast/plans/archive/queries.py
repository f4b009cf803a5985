"""Archive jobs that run on a data directory, where matrix files are stored as table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.plans.archive import frames, layers
from cellcast.plans.archive.frames import read_archived_files
from cellcast.sources.files import read_all_files, unpack_files
from cellcast.workspace import scratch_path


def grid_series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of numbered matrix files into one sparse table of frames and cells."""
    archive_dir = unpack_files(
        read_archived_files(spark, data_dir), scratch_path(spark, "archive")
    )
    return frames.frame_cells(read_all_files(spark, archive_dir))


def grid_frames_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale levels to [0, 1] and write the frames to train and test directories."""
    return frames.rescale(
        read_archived_files(spark, data_dir), scratch_path(spark, "scaled-frames")
    )


def grid_series_stencil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build neighbour features and next-frame targets directly from the stored frames."""
    return frames.stencil_rows(read_archived_files(spark, data_dir))


def grid_layers_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored map layers containing leftover codes to numeric grids scaled to [0, 1]."""
    layer_files = layers.filter_layer_files(read_archived_files(spark, data_dir))
    return layers.export_normalized(layer_files, scratch_path(spark, "layers"))


def grid_layers_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every grid column of each map layer before and after scaling."""
    return layers.describe_columns(
        layers.filter_layer_files(read_archived_files(spark, data_dir))
    )
