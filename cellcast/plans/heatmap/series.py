"""A heat map as a numbered series of frames."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.dates import month_index, month_label, month_start
from cellcast.functions.grid import CELL, WORLD, Grid
from cellcast.functions.levels import LEVELS
from cellcast.functions.numbers import integer_divide
from cellcast.operators.components import with_component
from cellcast.operators.joins import broadcast_if_small
from cellcast.operators.series import densify, build_cell_spine
from cellcast.operators.splits import TRAIN_SHARE, Frames
from cellcast.operators.spreading import AttributionRule
from cellcast.plans.heatmap.severity import heatmap
from cellcast.sources.matrices import (
    serialize_matrices,
    build_series_file_name,
    write_matrices,
)
from cellcast.workspace import checkpoint_with_metrics

FRAME_PREFIX = "grid"
UNION_FILE = "union_grid.csv"


@dataclass(frozen=True)
class HeatmapSeries:
    """A materialized heat map of ``n_rows`` rows, with its frames."""

    cells: DataFrame
    n_rows: int
    frames: Frames
    grid: Grid

    @classmethod
    def build(
        cls,
        raw_df: DataFrame,
        grid: Grid = WORLD,
        rule: AttributionRule = AttributionRule.MONTH_STARTS,
        train_fraction: Fraction = TRAIN_SHARE,
    ) -> HeatmapSeries:
        """Build the series, attributing events to months first so that a long event can't make the splits overlap."""
        cells, metrics = checkpoint_with_metrics(
            heatmap(raw_df, grid, rule),
            rows=F.count("*"),
            months=F.collect_set("month"),
        )
        return cls(
            cells,
            metrics["rows"],
            Frames(tuple(sorted(metrics["months"])), train_fraction),
            grid,
        )

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    def frame_table(self) -> DataFrame:
        """Return the lookup table of ``frame``, ``month`` and ``split``."""
        return self.frames.table(self.spark)

    def numbered_cells(self) -> DataFrame:
        """Return the heat map with ``frame`` and ``split`` columns added."""
        return self.cells.join(self.frame_table(), "month")

    def active_levels(self) -> DataFrame:
        """Return ``frame``, cell and ``level`` for rows with a level above 0."""
        return (
            self.numbered_cells()
            .filter(F.col("level") > 0)
            .select("frame", *CELL, "level")
        )

    def dense_levels(self) -> DataFrame:
        """Return ``frame``, cell and ``level`` for every cell in every frame."""
        spine = build_cell_spine(self.spark, range(len(self.frames)), self.grid)
        return densify(
            spine,
            broadcast_if_small(self.active_levels(), self.n_rows),
            ["frame", *CELL],
        )

    def index(self) -> DataFrame:
        """Return one row per frame with its month, split, gap to the next frame and cell counts by level."""
        level = F.col("level")
        counts = self.cells.groupBy("month").agg(
            (self.grid.size - F.count_if(level > 0)).alias("cells_level0"),
            *(
                F.count_if(level == level_value).alias(f"cells_level{level_value}")
                for level_value in LEVELS[1:]
            ),
        )
        frames = self.frame_table()
        next_frames = frames.select(
            (F.col("frame") - 1).alias("frame"), F.col("month").alias("next_month")
        )
        return (
            counts.join(frames, "month")
            .join(next_frames, "frame", "left")
            .select(
                "frame",
                "month",
                month_label(F.col("month")).alias("month_label"),
                "split",
                (month_index(F.col("next_month")) - month_index(F.col("month"))).alias(
                    "months_to_next"
                ),
                *counts.drop("month").columns,
            )
        )

    def export(self, output_dir: str) -> DataFrame:
        """Write one level matrix per frame and a mask of the ever-active cells to ``<output_dir>/frames``."""
        file_name = build_series_file_name(FRAME_PREFIX, F.col("frame"))
        levels = self.numbered_cells().select(
            file_name, *CELL, F.col("level").cast("double").alias("value")
        )
        active_mask = summarize_cell_activity(self.cells, self.grid).select(
            F.lit(UNION_FILE).alias("file_name"), *CELL, F.col("active").alias("value")
        )
        serialized_df = serialize_matrices(levels, fill="0.0", grid=self.grid).union(
            serialize_matrices(active_mask, grid=self.grid)
        )
        return write_matrices(serialized_df, output_dir, "frames")


def summarize_cell_activity(cells: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Return each grid cell's active flag (level above 0), maximum level, and count and range of active months."""
    activity = (
        cells.filter(F.col("level") > 0)
        .groupBy(*CELL)
        .agg(
            F.lit(1).alias("active"),
            F.count("*").alias("active_months"),
            F.max("level").alias("max_level"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    return densify(
        grid.cells(cells.sparkSession), broadcast_if_small(activity, grid.size), CELL
    )


def find_episodes(cells: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Return one row per connected component of active cells, linked in space or across consecutive months."""
    labeled_cells = with_component(
        cells.filter(F.col("level") > 0), month_index(F.col("month")), grid
    )
    summary = labeled_cells.groupBy("component").agg(
        F.max("month").alias("last_month"),
        F.count("*").alias("n_members"),
        F.count_distinct(*CELL).alias("n_cells"),
        F.sum("deaths").alias("deaths"),
        F.max("level").alias("max_level"),
    )
    first_node_id = F.col("component")
    first_r, first_c = grid.unravel(first_node_id % grid.size)
    return summary.select(
        month_start(integer_divide(first_node_id, grid.size).cast("int")).alias(
            "first_month"
        ),
        first_r.alias("first_r"),
        first_c.alias("first_c"),
        *summary.drop("component").columns,
    )
