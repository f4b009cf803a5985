"""Profiling jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.cleaning import replace_sentinels_with_null, nans_to_null
from cellcast.operators.distributions import NumericDistributions
from cellcast.operators.kendall import approximate_kendall
from cellcast.operators.profiling import (
    ValueCounts,
    approximate_cardinalities,
    value_frequencies,
)
from cellcast.plans.events.cleaning import REQUIRED_COLUMNS, clean, read_raw_events
from cellcast.plans.profiling.census import census_records, profile_report
from cellcast.plans.racing.laps import TELEMETRY_TABLE
from cellcast.sources.tables import read_table
from cellcast.workspace import materialize_as_parquet

EVENT_NUMERIC_COLUMNS = [
    "latitude",
    "longitude",
    "type_of_violence",
    "best",
    "deaths_civilians",
]
REPORTED_PERCENTS = (1, 25, 50, 75, 99)


def _main_measures(spark: SparkSession, data_dir: str) -> NumericDistributions:
    """Return the distributions of death estimates, census measures and car speed."""
    return NumericDistributions.of(
        (read_raw_events(spark, data_dir), ["best"]),
        (census_records(spark, data_dir), ["age", "capital_gain", "hours_per_week"]),
        (read_table(spark, data_dir, TELEMETRY_TABLE), ["speed"]),
    )


def census_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the census table: shape, types, cardinality and missing values."""
    return profile_report(census_records(spark, data_dir))


def census_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each low-cardinality census column by frequency."""
    return value_frequencies(census_records(spark, data_dir))


def census_sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values and NaNs in the census table with nulls."""
    return replace_sentinels_with_null(
        nans_to_null(census_records(spark, data_dir)), count_as="n_replaced"
    )


def event_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw event column: missing values, sentinel values, exact cardinality and skew."""
    profile = ValueCounts.of(read_raw_events(spark, data_dir)).profile()
    return profile.drop("data_type")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every event column, per reporting year and overall."""
    year = F.lpad(F.year("reported_at").cast("string"), 4, "0")
    return approximate_cardinalities(read_raw_events(spark, data_dir), year)


def event_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns of the raw events."""
    summary = NumericDistributions.of(
        (read_raw_events(spark, data_dir), EVENT_NUMERIC_COLUMNS)
    ).describe()
    return summary.withColumnRenamed("measure", "column_name")


def measure_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion, skewness and kurtosis of the main measures."""
    return _main_measures(spark, data_dir).moments()


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 15 equal-width bins for each main measure."""
    return _main_measures(spark, data_dir).histograms()


def measure_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smooth density curve for each main measure, scaled to overlay its histogram."""
    return _main_measures(spark, data_dir).density_curves()


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of the main measures in a single pass."""
    return _main_measures(spark, data_dir).approximate_quantiles(REPORTED_PERCENTS)


def approx_event_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kendall's tau, to within 0.01, between the date, coordinates and deaths of cleaned events."""
    events = clean(read_raw_events(spark, data_dir), REQUIRED_COLUMNS).withColumn(
        "date_start", F.unix_date("date_start")
    )
    return approximate_kendall(
        materialize_as_parquet(events, "clean-events"), REQUIRED_COLUMNS
    )
