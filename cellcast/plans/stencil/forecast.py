"""Predict each cell's next severity level from its neighbourhood and covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.grid import CELL
from cellcast.functions.levels import LEVELS, TOP_LEVEL, legend_columns
from cellcast.operators.classifier import PROBABILITY_COLUMNS, LevelClassifier
from cellcast.operators.splits import TEST
from cellcast.plans.stencil.training import (
    COVARIATES,
    NEIGHBOURHOOD,
    ROW_KEY,
    StencilSet,
    unscale_level,
)
from cellcast.sources.matrices import write_layers
from cellcast.workspace import checkpoint

# One bin per level. Covariates are concentrated near 0; their first bin is reserved for missing values.
_LEVEL_EDGES = [(level + 0.5) / TOP_LEVEL for level in LEVELS[:-1]]
_COVARIATE_EDGES = [-1, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5]


def fit(stencil: StencilSet, frames: range, seed: int = 42) -> LevelClassifier:
    """Fit a next-level classifier on all cells of the given frames."""
    bin_edges = dict.fromkeys(NEIGHBOURHOOD, _LEVEL_EDGES) | dict.fromkeys(
        COVARIATES, _COVARIATE_EDGES
    )
    return LevelClassifier.fit(
        stencil.patterns(frames), bin_edges, "next_level", weight="n", seed=seed
    )


def score_test_period(stencil: StencilSet, model: LevelClassifier) -> DataFrame:
    """Return the actual and predicted next level for every test row."""
    predictions = model.predict(
        stencil.rows(stencil.frames_of(TEST)), "predicted_level"
    )
    return predictions.select(
        *ROW_KEY,
        unscale_level("target").alias("actual_level"),
        "predicted_level",
        *PROBABILITY_COLUMNS,
    )


def forecast_next_month(stencil: StencilSet, output: str, seed: int = 42) -> DataFrame:
    """Train on all consecutive frame pairs, forecast the next month and write ``<output>/forecast``."""
    months = stencil.series.frames.months
    frames = range(len(months))
    predictions = fit(stencil, frames[:-1], seed).predict(
        stencil.rows(frames[-1:]), "level"
    )
    forecast_month = F.add_months(F.lit(max(months, default=None)).cast("date"), 1)
    forecast_df = checkpoint(
        predictions.withColumns(
            {
                "month": forecast_month,
                "last_level": unscale_level("center"),
                **legend_columns(F.col("level")),
            }
        ).select(
            "month",
            *CELL,
            "last_level",
            "level",
            "level_name",
            "colour",
            *PROBABILITY_COLUMNS,
        )
    )
    write_layers(
        forecast_df,
        {"forecast_grid.csv": "level"},
        output,
        "forecast",
        stencil.series.grid,
    )
    return forecast_df
