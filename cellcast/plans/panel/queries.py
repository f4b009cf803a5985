"""Panel jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.numbers import squared_norm
from cellcast.operators.balancing import (
    SMOTE_NEIGHBOURS,
    class_distribution,
    undersample,
)
from cellcast.operators.classifier import PROBABILITY_COLUMNS
from cellcast.operators.splits import TEST, TRAIN, filter_split
from cellcast.plans.events.cleaning import EVENTS_TABLE, read_raw_events, read_events
from cellcast.plans.panel import analysis
from cellcast.plans.panel.features import (
    COLUMNS,
    FEATURES,
    PANEL_KEYS,
    MonthlyTotals,
    Panel,
)
from cellcast.sources.tables import table_path, write_parquet
from cellcast.workspace import scratch_path

SELECTED_FEATURES = 5


def _panel(spark: SparkSession, data_dir: str) -> Panel:
    return Panel.build(read_raw_events(spark, data_dir))


def month_cell_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned events by start month and grid cell."""
    return MonthlyTotals.build(read_raw_events(spark, data_dir)).rows


def dense_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the monthly totals to one row per month and cell."""
    return MonthlyTotals.build(read_raw_events(spark, data_dir)).dense()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity class distribution of the train and test splits."""
    totals = MonthlyTotals.build(read_raw_events(spark, data_dir))
    return class_distribution(
        totals.dense().withColumns(totals.settings.label_and_split()),
        "label",
        ["split"],
    )


def panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature panel and return the time series of cells with at least one event."""
    panel = _panel(spark, data_dir)
    write_parquet(panel.rows.select(COLUMNS), scratch_path(spark, "panel"), "panel")
    return panel.active.select(COLUMNS)


def undersample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample each class in the training set to the size of the minority class."""
    train_df = filter_split(_panel(spark, data_dir).rows, TRAIN).select(
        *PANEL_KEYS, "deaths", "label"
    )
    return undersample(train_df, PANEL_KEYS, "label").select(
        "label", "draw_no", "class_size", *PANEL_KEYS, "deaths"
    )


def panel_strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List features whose strong rank correlation indicates redundancy or target leakage."""
    return analysis.strong_correlations(_panel(spark, data_dir))


def panel_select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five features most predictive of next month's class."""
    return analysis.select_for_forecast(
        _panel(spark, data_dir), SELECTED_FEATURES, scratch_path(spark, "panel")
    )


def panel_next_month_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier for next month's class on the training period and score every test row."""
    forecast = _panel(spark, data_dir).forecast_set()
    predictions = analysis.fit_next_month_classifier(forecast).predict(
        filter_split(forecast.rows, TEST), "predicted_label"
    )
    return predictions.select(
        *PANEL_KEYS, "next_label", "predicted_label", *PROBABILITY_COLUMNS
    )
