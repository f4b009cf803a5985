"""Data profiling and distribution steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.distributions import NumericDistributions
from cellcast.operators.kendall import is_strong, kendall_matrix
from cellcast.operators.profiling import (
    ValueCounts,
    detect_sentinels,
    count_non_nulls,
    value_frequencies,
)
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.racing.laps import (
    LAPS_TABLE,
    TELEMETRY_TABLE,
    WEATHER_COLUMNS,
    WEATHER_TABLE,
)
from cellcast.sources.tables import read_table

LAP_DURATION_COLUMNS = ["lap_time_us", "sector1_us", "sector2_us", "sector3_us"]


def _weather(spark: SparkSession, data_dir: str) -> NumericDistributions:
    return NumericDistributions.of(
        (read_table(spark, data_dir, WEATHER_TABLE), WEATHER_COLUMNS)
    )


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the weather columns."""
    return _weather(spark, data_dir).describe()


def weather_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, skewness and kurtosis of the weather columns."""
    return _weather(spark, data_dir).moments()


def weather_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of the weather columns."""
    return _weather(spark, data_dir).histograms()


def weather_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves for the weather columns."""
    return _weather(spark, data_dir).density_curves()


def telemetry_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, position, data type and non-null count of each telemetry column."""
    return count_non_nulls(read_table(spark, data_dir, TELEMETRY_TABLE))


def lap_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column in the laps table."""
    return (
        ValueCounts.of(read_table(spark, data_dir, LAPS_TABLE))
        .profile()
        .select("column_name", "n_distinct")
    )


def event_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies for each low-cardinality event column."""
    return value_frequencies(read_raw_events(spark, data_dir))


def event_columns_with_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each event column contains a missing-value sentinel."""
    return detect_sentinels(read_raw_events(spark, data_dir))


def strongly_related_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of lap and sector time columns that are strongly correlated by exact Kendall's tau."""
    matrix = kendall_matrix(
        read_table(spark, data_dir, LAPS_TABLE), LAP_DURATION_COLUMNS
    )
    return matrix.filter(is_strong(F.col("tau")))
