"""Analyse how severity correlates across space, over time and with covariates.

The statistics cover every cell of every frame, but only cells near an active cell are processed.
The count of the remaining all-zero observations is derived by subtraction.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import array_of, explode_range
from cellcast.functions.grid import CELL
from cellcast.functions.levels import LEVELS
from cellcast.operators.joins import broadcast_if_small, union_by_name
from cellcast.operators.kendall import kendall_tau
from cellcast.operators.splits import SPLITS, in_frames
from cellcast.operators.stencil import (
    CROSS,
    DIRECTIONS,
    NEXT_FRAME,
    Offset,
    block,
    gather_neighbours,
)
from cellcast.plans.heatmap.series import HeatmapSeries
from cellcast.plans.stencil.training import COVARIATES
from cellcast.sources.tables import create_small_df
from cellcast.workspace import repartition_by_keys


def _total(*partition_columns: str) -> Column:
    return F.sum("n").over(Window.partitionBy(*partition_columns))


def _level_contingency_table(
    observations: DataFrame, totals: Mapping[str, int]
) -> DataFrame:
    """Build a dense contingency table per group from (group, level, level) rows.

    The difference between a group's total and its observed row count is added to the (0, 0) entry.
    """
    group_col, x_col, y_col = observations.columns
    spine_rows = [
        (name, *levels, total)
        for name, total in totals.items()
        for levels in product(LEVELS, LEVELS)
    ]
    spine = create_small_df(
        observations.sparkSession,
        spine_rows,
        f"{group_col} string, {x_col} int, {y_col} int, _total long",
    )
    counts = observations.groupBy(group_col, x_col, y_col).agg(F.count("*").alias("n"))
    table = spine.join(
        broadcast_if_small(counts, len(spine_rows)), observations.columns, "left"
    ).fillna(0, subset=["n"])
    implicit_zero_count = F.when(
        F.col(x_col) + F.col(y_col) == 0, F.col("_total") - _total(group_col)
    ).otherwise(0)
    return table.withColumn("n", F.col("n") + implicit_zero_count).drop("_total")


def neighbour_contingency_tables(series: HeatmapSeries) -> DataFrame:
    """Cross-tabulate cell and neighbour levels per direction, with the ``expected`` count under independence."""
    neighbourhoods = gather_neighbours(
        series.active_levels(), "level", CROSS, series.grid
    ).withColumnRenamed("center", "center_level")
    pairs = neighbourhoods.unpivot(
        ["center_level"], list(DIRECTIONS), "direction", "neighbour_level"
    )
    totals = dict.fromkeys(DIRECTIONS, series.grid.size * len(series.frames))
    table = _level_contingency_table(
        pairs.select("direction", "center_level", "neighbour_level"), totals
    )
    marginal_product = _total("direction", "center_level").cast("double") * _total(
        "direction", "neighbour_level"
    )
    return table.withColumn(
        "expected", F.try_divide(marginal_product, _total("direction"))
    )


def count_level_transitions(series: HeatmapSeries) -> DataFrame:
    """Count level-to-level transitions between consecutive frames within each split."""
    frames_by_split = {split: series.frames.with_successor(split) for split in SPLITS}
    split = F.coalesce(
        *(F.when(in_frames(frames), name) for name, frames in frames_by_split.items())
    )
    transitions = gather_neighbours(
        series.active_levels(),
        "level",
        {"level": Offset(), "next_level": NEXT_FRAME},
        series.grid,
    )
    totals = {
        name: series.grid.size * len(frames) for name, frames in frames_by_split.items()
    }
    table = _level_contingency_table(
        transitions.select(split.alias("split"), "level", "next_level").dropna(), totals
    )
    return table.withColumn("share", F.try_divide("n", _total("split", "level")))


def wide_stencil(series: HeatmapSeries, radius: int = 2) -> DataFrame:
    """Encode the levels in each cell's square neighbourhood as a digit ``pattern`` and ring sums, with the next level."""
    offsets = block(radius)
    ring_by_name = {
        name: max(abs(offset.rows), abs(offset.cols))
        for name, offset in offsets.items()
    }
    rings = {
        ring: [name for name in offsets if ring_by_name[name] == ring]
        for ring in range(1, radius + 1)
    }
    # Repartition by frame so overlapping neighbourhoods are combined map-side before the shuffle.
    neighbourhoods = gather_neighbours(
        repartition_by_keys(series.active_levels(), "frame"),
        "level",
        {**offsets, "next_level": NEXT_FRAME},
        series.grid,
    )
    neighbour_levels = array_of(name for name in offsets if ring_by_name[name] > 0)
    return (
        neighbourhoods.filter(F.array_max(array_of(offsets)) > 0)
        .join(series.frame_table(), "frame")
        .select(
            "month",
            *CELL,
            F.array_join(array_of(offsets).cast("array<string>"), "").alias("pattern"),
            *(
                F.expr(" + ".join(names)).alias(f"ring{ring}_sum")
                for ring, names in rings.items()
            ),
            F.size(F.array_remove(neighbour_levels, 0)).alias("active_neighbours"),
            F.when(F.col("frame") < len(series.frames) - 1, F.col("next_level")).alias(
                "next_level"
            ),
        )
    )


def covariate_correlations(
    series: HeatmapSeries, covariate_cells: DataFrame
) -> DataFrame:
    """Compute monthly Kendall's tau between level and each covariate, over the ``n_cells`` where it is non-null."""
    covariate_values = covariate_cells.unpivot(
        list(CELL), COVARIATES, "covariate", "y"
    ).dropna()
    frames = explode_range(range(len(series.frames)))
    baseline_counts = (
        covariate_values.groupBy("covariate", "y")
        .agg(F.count("*").alias("n"))
        .select("*", frames.alias("frame"))
    )
    active = series.active_levels().join(
        broadcast_if_small(covariate_values, len(COVARIATES) * series.grid.size),
        list(CELL),
    )
    # The baseline counts every cell at level 0, so each active cell adds -1 there and +1 at its actual level.
    count_deltas = active.selectExpr(
        "frame", "covariate", "y", "stack(2, 0, -1, level, 1) as (x, n)"
    )
    grouped = union_by_name(
        [baseline_counts.withColumn("x", F.lit(0)), count_deltas]
    ).groupBy("frame", "covariate", "x", "y")
    correlations = kendall_tau(
        grouped.agg(F.sum("n").alias("n")).filter(F.col("n") > 0),
        ["frame", "covariate"],
    )

    spine_rows = [
        (frame, month, name)
        for frame, month in enumerate(series.frames.months)
        for name in COVARIATES
    ]
    spine = create_small_df(
        series.spark, spine_rows, "frame int, month date, covariate string"
    )
    n_cells = F.coalesce("n", F.lit(0)).alias("n_cells")
    return spine.join(correlations, ["frame", "covariate"], "left").select(
        "month", "covariate", n_cells, "tau"
    )
