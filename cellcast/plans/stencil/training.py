"""Build training data that pairs each cell's neighbourhood and covariates with its severity in the next frame.

The full dataset has one row per frame and cell. Nearly all rows are inactive: the cell, its neighbours and
its target are all zero. Only active rows (``busy``) are computed. Inactive rows are generated for export
and represented in statistics by one weighted row per cell.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import explode_range
from cellcast.functions.grid import CELL
from cellcast.functions.levels import TOP_LEVEL
from cellcast.operators.joins import broadcast_if_small, join_one_to_one, union_by_name
from cellcast.operators.series import densify, build_cell_spine
from cellcast.operators.splits import SPLITS, TEST, TRAIN, in_frames
from cellcast.operators.stencil import CROSS, NEXT_FRAME, gather_neighbours
from cellcast.plans.covariates.grids import load_covariate_cells, normalized
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.heatmap.series import HeatmapSeries
from cellcast.sources.csv import read_csv, write_csv
from cellcast.sources.files import child_path
from cellcast.workspace import checkpoint, checkpoint_with_count, run_concurrently

ROW_KEY = ["frame", *CELL]
NEIGHBOURHOOD = list(CROSS)
COVARIATES = ["pop_norm", "gdp_norm"]
FEATURES = [*NEIGHBOURHOOD, *COVARIATES]
FOCUS_CELL = (45, 120)

_SCALED_LEVELS = [*NEIGHBOURHOOD, "target"]
_COLUMNS_BY_FILE = {"features": FEATURES, "targets": ["target"]}


def unscale_level(scaled_col: str) -> Column:
    """Convert a scaled feature or target back to its integer level from 0 to 3."""
    return F.rint(F.col(scaled_col) * TOP_LEVEL).cast("int")


@dataclass(frozen=True)
class StencilSet:
    """Stencil dataset with levels scaled to [0, 1]. ``covariates`` has one row per cell and any number of features."""

    series: HeatmapSeries
    busy: DataFrame
    n_busy: int
    covariates: DataFrame

    @classmethod
    def build(cls, series: HeatmapSeries) -> StencilSet:
        """Build the dataset without covariates."""
        levels = series.active_levels().withColumn("level", F.col("level") / TOP_LEVEL)
        active, count = checkpoint_with_count(
            gather_neighbours(
                levels, "level", {**CROSS, "target": NEXT_FRAME}, series.grid
            )
        )
        return cls(series, active, count, series.grid.cells(series.spark))

    def with_covariates(self, cells: DataFrame) -> StencilSet:
        """Return a copy with each cell's normalized population density and GDP as covariates."""
        return replace(self, covariates=cells.select(*CELL, *COVARIATES))

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> StencilSet:
        """Build the dataset with covariates from the tables in ``data_dir``."""
        stencil, cells = run_concurrently(
            spark,
            lambda: cls.build(HeatmapSeries.build(read_raw_events(spark, data_dir))),
            lambda: normalized(load_covariate_cells(spark, data_dir)),
        )
        return stencil.with_covariates(cells)

    @property
    def features(self) -> list[str]:
        return [*NEIGHBOURHOOD, *self.covariates.drop(*CELL).columns]

    def frames_of(self, split: str) -> range:
        """Return a split's frames except the last, whose target would fall outside the split."""
        return self.series.frames.with_successor(split)

    def _with_cell_values(self, df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(self.covariates, self.series.grid.size),
            list(CELL),
            "left",
        )

    def _with_levels(self, spine: DataFrame, frames: range) -> DataFrame:
        dense = densify(
            spine,
            broadcast_if_small(self.busy.filter(in_frames(frames)), self.n_busy),
            ROW_KEY,
        )
        return dense.select(*ROW_KEY, *self.features, "target")

    def rows(self, frames: range) -> DataFrame:
        """Return the features and target of every cell in ``frames``."""
        spine = build_cell_spine(self.series.spark, frames, self.series.grid)
        return self._with_levels(self._with_cell_values(spine), frames)

    def targets(self, frames: range) -> DataFrame:
        """Return only the target of every cell in ``frames``, without joining neighbours or covariates."""
        positive_targets = self.busy.filter(
            in_frames(frames) & (F.col("target") > 0)
        ).select(*ROW_KEY, "target")
        spine = build_cell_spine(self.series.spark, frames, self.series.grid)
        return densify(
            spine, broadcast_if_small(positive_targets, self.n_busy), ROW_KEY
        )

    def busy_rows(self) -> DataFrame:
        """Return the active rows (any level above 0) of both splits, with their ``month`` and ``split``."""
        active = self.busy.filter(
            in_frames(self.frames_of(TRAIN)) | in_frames(self.frames_of(TEST))
        )
        enriched = self._with_cell_values(active).join(
            self.series.frame_table(), "frame"
        )
        return enriched.select(
            "frame", "month", "split", *CELL, *self.features, "target"
        )

    def cell_rows(self, row: int, col: int, frames: range) -> DataFrame:
        """Return the features and target of a single cell in ``frames``."""
        if not (0 <= row < self.series.grid.rows and 0 <= col < self.series.grid.cols):
            raise ValueError(f"Cell ({row}, {col}) is not on the grid")
        cell = self.covariates.filter(
            (F.col("grid_r") == row) & (F.col("grid_c") == col)
        )
        return self._with_levels(
            cell.withColumn("frame", explode_range(frames)), frames
        )

    def patterns(self, frames: range) -> DataFrame:
        """Return the distinct feature/target combinations of ``rows(frames)``, with count ``n`` and ``next_level``."""
        active = self.busy.filter(in_frames(frames)).withColumn("n", F.lit(1))
        # A cell's inactive row count is the number of frames minus its number of active rows.
        inactive = [
            self.covariates.select(*CELL, F.lit(len(frames)).alias("n")),
            active.select(*CELL, F.lit(-1).alias("n")),
        ]
        weighted = union_by_name([active, *inactive]).fillna(0, subset=_SCALED_LEVELS)
        pattern_counts = (
            self._with_cell_values(weighted)
            .groupBy(*self.features, "target")
            .agg(F.sum("n").alias("n"))
        )
        return pattern_counts.filter(F.col("n") > 0).withColumn(
            "next_level", unscale_level("target")
        )

    def export(self, output_dir: str) -> None:
        """Write the full dataset as headerless CSV to ``<output_dir>/<split>/features`` and ``.../targets``.

        Each line starts with the join key (frame, row, column), so the files can be joined regardless of row order.
        """
        tables = {}
        for split, (name, build_table) in product(
            SPLITS, {"features": self.rows, "targets": self.targets}.items()
        ):
            tables[f"{split}/{name}"] = build_table(self.frames_of(split)).select(
                *ROW_KEY, *_COLUMNS_BY_FILE[name]
            )
        write_tasks = [
            partial(write_csv, df, output_dir, name, header=False)
            for name, df in tables.items()
        ]
        run_concurrently(self.series.spark, *write_tasks)

    def export_cell(self, row: int, col: int, output_dir: str) -> DataFrame:
        """Write one cell's training series in frame order to ``<output_dir>/cell_features`` and ``cell_targets``."""
        series = self.cell_rows(row, col, self.frames_of(TRAIN)).join(
            self.series.frame_table(), "frame"
        )
        # With one row per month the series fits in one partition, and a single file preserves the order.
        ordered = checkpoint(series.repartition(1).sortWithinPartitions("frame"))
        write_csv(
            ordered.select(self.features), output_dir, "cell_features", header=False
        )
        write_csv(ordered.select("target"), output_dir, "cell_targets", header=False)
        return ordered.select("frame", "month", *self.features, "target")


def read_exported(spark: SparkSession, input_dir: str, split: str) -> DataFrame:
    """Read one split of an exported dataset. Evaluating the result fails if a feature or target row is unmatched."""

    def read_export_csv(name: str) -> DataFrame:
        schema = ", ".join(
            [
                *(f"{key} int" for key in ROW_KEY),
                *(f"{column} double" for column in _COLUMNS_BY_FILE[name]),
            ]
        )
        return read_csv(
            spark, child_path(input_dir, f"{split}/{name}"), schema, header=False
        )

    return join_one_to_one(
        read_export_csv("features"), read_export_csv("targets"), ROW_KEY
    )
