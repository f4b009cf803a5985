"""Compute a severity level per grid cell and month from the deaths attributed to it.

Heat maps use the raw reports: duplicates and negative corrections are included, and nothing is
capped. The output is sparse; a cell without a row has level 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import require_columns
from cellcast.functions.dates import month_start
from cellcast.functions.grid import CELL, WORLD, Grid
from cellcast.functions.levels import settled, severity_level
from cellcast.functions.numbers import is_finite
from cellcast.operators import cleaning
from cellcast.operators.spreading import AttributionRule, spread_over_months

REQUIRED = ("date_start", "date_end", "latitude", "longitude", "best")
MAP_KEY = ("month", *CELL)
RESOLUTIONS = (25, 100, 400, 1600)


def _geolocated_event_spans(raw_df: DataFrame) -> DataFrame:
    """Return the events with finite coordinates, with both dates parsed; an unparseable start date becomes null."""
    events = cleaning.normalize_column_names(raw_df)
    require_columns(events, REQUIRED)
    return (
        events.filter(is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
        .transform(cleaning.parse_dates, ["date_start", "date_end"])
        .transform(cleaning.fill_from_column, "date_end", "date_start")
    )


def monthly_shares(
    raw_df: DataFrame,
    grid: Grid = WORLD,
    rule: AttributionRule = AttributionRule.MONTH_STARTS,
) -> DataFrame:
    """Return one row per event and month, with the event's cell and that month's ``share`` of its deaths."""
    geolocated_df = _geolocated_event_spans(raw_df).select(
        "*", *grid.locate(F.col("latitude"), F.col("longitude"))
    )
    return spread_over_months(geolocated_df, "date_start", "date_end", "best", rule)


def severity_aggregates() -> list[Column]:
    """Return the aggregates that compute ``deaths`` and ``level`` from ``share``."""
    deaths = settled(F.coalesce(F.sum("share"), F.lit(0.0)))
    return [deaths.alias("deaths"), severity_level(deaths).alias("level")]


def heatmap(
    raw_df: DataFrame,
    grid: Grid = WORLD,
    rule: AttributionRule = AttributionRule.MONTH_STARTS,
) -> DataFrame:
    """Compute ``deaths`` and ``level`` per ``month`` (first day) and cell in one scan and one shuffle of partial sums."""
    return (
        monthly_shares(raw_df, grid, rule).groupBy(*MAP_KEY).agg(*severity_aggregates())
    )


def heatmap_pyramid(
    raw_df: DataFrame, resolutions: Sequence[int] = RESOLUTIONS
) -> DataFrame:
    """Build the heat map at several resolutions, each with ``grid_rows`` rows and twice as many columns.

    Events are pre-aggregated once by their cells at all resolutions, which for nested grids is the
    same as grouping by the finest cell. Only those partial sums are replicated per grid.
    """
    cells_by_resolution = {
        n_rows: Grid(n_rows, 2 * n_rows).locate(F.col("latitude"), F.col("longitude"))
        for n_rows in resolutions
    }
    keys = [
        index.alias(f"{name}_{n_rows}")
        for n_rows, cell in cells_by_resolution.items()
        for name, index in zip(CELL, cell)
    ]
    partial_sums = (
        monthly_shares(raw_df)
        .groupBy("month", *keys)
        .agg(F.sum("share").alias("share"))
    )
    stack_args = ", ".join(
        f"{n_rows}, grid_r_{n_rows}, grid_c_{n_rows}" for n_rows in cells_by_resolution
    )
    stacked_df = partial_sums.selectExpr(
        "month",
        "share",
        f"stack({len(cells_by_resolution)}, {stack_args}) as (grid_rows, grid_r, grid_c)",
    )
    return stacked_df.groupBy("grid_rows", *MAP_KEY).agg(*severity_aggregates())


def totals_by_attribution(raw_df: DataFrame) -> DataFrame:
    """Return monthly death totals with one ``by_<rule>`` column per attribution rule."""
    spans = (
        _geolocated_event_spans(raw_df)
        .groupBy("date_start", "date_end")
        .agg(F.sum("best").alias("best"))
    )
    months_by_rule = F.array(
        *(
            rule.months(F.col("date_start"), F.col("date_end"))
            for rule in AttributionRule
        )
    )
    shares = (
        spans.select("best", F.posexplode(months_by_rule).alias("rule", "months"))
        .select(
            "rule",
            (F.col("best") / F.size("months")).alias("share"),
            F.explode_outer("months").alias("index"),
        )
        .filter(F.col("index").isNotNull())
    )
    totals = [
        settled(
            F.coalesce(
                F.sum(F.when(F.col("rule") == rule_index, F.col("share"))), F.lit(0.0)
            )
        ).alias(f"by_{rule}")
        for rule_index, rule in enumerate(AttributionRule)
    ]
    return shares.groupBy(month_start(F.col("index")).alias("month")).agg(*totals)
