"""Data cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators import cleaning
from cellcast.operators.quantiles import winsorize
from cellcast.plans.archive.frames import read_archived_files
from cellcast.plans.archive.layers import filter_layer_files
from cellcast.plans.events.cleaning import (
    CAP_QUANTILE,
    COUNT_COLUMNS,
    DATE_COLUMNS,
    NAME_COLUMNS,
    read_raw_events,
)
from cellcast.plans.events.files import EVENT_DELIVERY, FILES_TABLE
from cellcast.plans.racing.laps import CAR_KEYS, TELEMETRY_TABLE
from cellcast.sources.matrices import all_cells
from cellcast.sources.tables import read_table

# The type_of_violence code for one-sided violence.
ONE_SIDED = 3


def delivered_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, lowercase column names of every delivered file."""
    return EVENT_DELIVERY.column_names(read_table(spark, data_dir, FILES_TABLE))


def distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the telemetry."""
    return cleaning.drop_duplicate_rows(read_table(spark, data_dir, TELEMETRY_TABLE))


def events_on_globe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with valid coordinates."""
    return cleaning.keep_valid_coordinates(read_raw_events(spark, data_dir)).select(
        "event_id", "latitude", "longitude"
    )


def event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's start and end dates. Unparseable values become null."""
    return cleaning.parse_dates(read_raw_events(spark, data_dir), DATE_COLUMNS).select(
        "event_id", *DATE_COLUMNS
    )


def event_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's date range, filling a missing end date with the start date."""
    return cleaning.fill_from_column(
        event_days(spark, data_dir), "date_end", "date_start"
    )


def counts_without_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative death counts with null."""
    return cleaning.negatives_to_null(
        read_raw_events(spark, data_dir), COUNT_COLUMNS
    ).select("event_id", *COUNT_COLUMNS)


def counts_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing death counts with 0."""
    return cleaning.fill_constant(
        read_raw_events(spark, data_dir), COUNT_COLUMNS
    ).select("event_id", *COUNT_COLUMNS)


def trimmed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from place and actor names."""
    return cleaning.trim_text(read_raw_events(spark, data_dir), NAME_COLUMNS).select(
        "event_id", *NAME_COLUMNS
    )


def names_without_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in place and actor names with null."""
    return cleaning.replace_sentinels_with_null(
        read_raw_events(spark, data_dir).select("event_id", *NAME_COLUMNS)
    )


def events_with_time_and_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events missing a start date or either coordinate, without validating the values."""
    required_cols = ["date_start", "latitude", "longitude"]
    return cleaning.drop_incomplete(
        read_raw_events(spark, data_dir), required_cols
    ).select("event_id", *required_cols)


def events_not_one_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop one-sided violence events, keeping events of unknown type."""
    events = read_raw_events(spark, data_dir).select(
        "event_id", "type_of_violence", "best"
    )
    return cleaning.drop_where_equal(events, "type_of_violence", ONE_SIDED)


def samples_safe_for_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing or infinite speed and throttle values in the telemetry with 0."""
    return cleaning.non_finite_to_zero(
        read_table(spark, data_dir, TELEMETRY_TABLE), ["speed", "throttle"]
    )


def layer_cells_as_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every map layer cell as a number. Leftover codes and other non-numeric text become null."""
    return all_cells(filter_layer_files(read_archived_files(spark, data_dir)))


def capped_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's speed before and after winsorizing at the exact 99th percentile."""
    samples = cleaning.non_finite_to_null(
        read_table(spark, data_dir, TELEMETRY_TABLE).select(
            *CAR_KEYS, "time_us", "speed"
        )
    )
    return winsorize(samples, "speed", "speed_w", CAP_QUANTILE)
