"""Per-cell monthly time series steps and sorting steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.joins import union_by_name
from cellcast.operators.ordering import first_rows, sort_rows
from cellcast.operators.series import (
    series_window,
    build_month_spine,
    fill_gaps,
    with_lags,
    with_rolling,
)
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.panel.features import FEATURES, PANEL_KEYS, MonthlyTotals, Panel
from cellcast.plans.racing.laps import CAR_KEYS, LAPS_TABLE, SESSION_KEYS
from cellcast.sources.tables import read_table

MONTHS_PER_YEAR = 12
NUM_FASTEST_LAPS = 10


def _build_active_series(totals: MonthlyTotals) -> DataFrame:
    return fill_gaps(
        totals.rows.select(*PANEL_KEYS, "deaths", "events"), ["cell_id"], totals.months
    )


def _add_inactive_cells(totals: MonthlyTotals, active: DataFrame) -> DataFrame:
    """Add zero-filled rows for cells with no events. Their derived values are all 0, so they skip the window functions."""
    return union_by_name(
        [active, build_month_spine(totals.idle_cells(), totals.months)]
    ).fillna(0)


def gap_free_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return death and event counts for every cell and month, filling gaps with 0."""
    totals = MonthlyTotals.build(read_raw_events(spark, data_dir))
    return _add_inactive_cells(totals, _build_active_series(totals))


def series_with_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1-month and 12-month lags of each cell's death and event counts."""
    totals = MonthlyTotals.build(read_raw_events(spark, data_dir))
    lagged = with_lags(
        _build_active_series(totals),
        series_window(["cell_id"], "month"),
        ["deaths", "events"],
        [1, MONTHS_PER_YEAR],
    )
    return _add_inactive_cells(totals, lagged)


def series_with_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each cell's rolling 12-month sum and maximum of deaths and mean event count."""
    totals = MonthlyTotals.build(read_raw_events(spark, data_dir))
    aggregations = {"deaths": ["sum", "max"], "events": ["mean"]}
    rolling = with_rolling(
        _build_active_series(totals),
        series_window(["cell_id"], "month"),
        aggregations,
        MONTHS_PER_YEAR,
    )
    return _add_inactive_cells(totals, rolling)


def series_with_next_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each cell's next-month deaths within the same split as a regression target."""
    forecast = Panel.build(read_raw_events(spark, data_dir)).forecast_set("deaths")
    return forecast.rows.select(*PANEL_KEYS, "split", "deaths", "events", "next_deaths")


def panel_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the month and the 15 feature columns from the full panel."""
    return Panel.build(read_raw_events(spark, data_dir)).rows.select("month", *FEATURES)


def laps_in_running_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all laps by session and start time, with null start times last."""
    sort_cols = [*SESSION_KEYS, "lap_start_us", "lap_id"]
    return sort_rows(
        read_table(spark, data_dir, LAPS_TABLE).select(sort_cols), sort_cols
    )


def shortest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest laps by recorded lap time."""
    laps = read_table(spark, data_dir, LAPS_TABLE).select(
        "lap_id", *CAR_KEYS, "lap_time_us"
    )
    return first_rows(laps, ["lap_time_us", "lap_id"], NUM_FASTEST_LAPS)
