"""Clean raw event reports and audit the rows that are dropped or modified.

Exact duplicates are identified before trimming, so reports that differ only in whitespace padding
are both kept. Jobs that need the outlier cap aggregate to event counts per group and death count;
the cap and the capped totals are both computed from those counts, so the events are read once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import named, existing_columns, require_columns
from cellcast.functions.dates import parse_day
from cellcast.functions.numbers import exceeds, nan_to_null
from cellcast.operators import cleaning
from cellcast.operators.quantiles import exact_quantile, validate_quantile, winsorize
from cellcast.sources.csv import read_table_or_csv
from cellcast.sources.schemas import EVENT_REPORT_SCHEMA
from cellcast.sources.tables import table_path
from cellcast.workspace import checkpoint, materialize_as_parquet

log = logging.getLogger(__name__)

EVENTS_TABLE = "conflict_events"
REQUIRED_COLUMNS = ("date_start", "latitude", "longitude", "best", "deaths_civilians")
DATE_COLUMNS = ("date_start", "date_end")
COUNT_COLUMNS = ("best", "deaths_civilians")
NAME_COLUMNS = ("country", "region", "adm_1", "side_a", "side_b")
CAP_QUANTILE = 0.99


def read_events(
    spark: SparkSession,
    path: str,
    infer_others: bool = False,
    one_line_records: bool = False,
) -> DataFrame:
    """Read raw events from Parquet or from CSV with a header. See ``read_csv_by_name`` for the CSV options."""
    return read_table_or_csv(
        spark, path, EVENT_REPORT_SCHEMA, infer_others, one_line_records
    )


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events table from a data directory."""
    return read_events(spark, table_path(data_dir, EVENTS_TABLE))


def normalize_and_validate_columns(raw_df: DataFrame) -> DataFrame:
    """Normalize the column names and fail fast if a required column is missing."""
    events = cleaning.normalize_column_names(raw_df)
    require_columns(events, REQUIRED_COLUMNS)
    return events


def _repair_events(events: DataFrame) -> DataFrame:
    return (
        events.transform(cleaning.parse_dates, DATE_COLUMNS)
        .transform(cleaning.drop_incomplete, ["date_start"])
        .transform(cleaning.fill_from_column, "date_end", "date_start")
        .transform(cleaning.negatives_to_null, COUNT_COLUMNS)
        .transform(cleaning.fill_constant, COUNT_COLUMNS)
        .transform(cleaning.trim_text, NAME_COLUMNS)
    )


def clean(
    raw_df: DataFrame, columns: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return deduplicated events with valid coordinates and start dates, non-negative counts and trimmed names.

    Pass ``columns`` to select the output columns and keep all others out of the shuffle.
    Streaming callers should always pass them, so that only fingerprints are kept in state.
    """
    geolocated_df = cleaning.keep_valid_coordinates(
        normalize_and_validate_columns(raw_df)
    )
    if columns is None:
        return _repair_events(cleaning.drop_duplicate_rows(geolocated_df))
    return cleaning.select_deduplicated(
        _repair_events(cleaning.with_row_fingerprint(geolocated_df)), *columns
    )


def clean_and_cap(raw_df: DataFrame, cap_quantile: float = CAP_QUANTILE) -> DataFrame:
    """Clean the events, keeping all columns, and add ``best_w``: the death estimate capped at a quantile."""
    validate_quantile(cap_quantile)
    events = materialize_as_parquet(clean(raw_df), "clean-events")
    log.info(
        "Cleaning dropped %d copies and unusable rows", raw_df.count() - events.count()
    )
    return winsorize(events, "best", "best_w", cap_quantile)


def build_event_counts(
    events: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Count the ``events`` per group and value of ``best``."""
    return events.groupBy(*keys, "best").agg(F.count("*").alias("events"), *aggregates)


def compute_death_cap(
    event_counts: DataFrame, quantile: float = CAP_QUANTILE
) -> float | None:
    """Compute the exact quantile of ``best``, weighted by event count."""
    return exact_quantile(event_counts, "best", quantile, weight="events")


def count_events_where(condition: Column) -> Column:
    """Return an aggregate that sums the event counts of the rows matching ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col("events"))), F.lit(0))


def total_deaths() -> Column:
    """Return an aggregate that sums ``best``, weighted by event count."""
    return F.sum(F.col("best") * F.col("events"))


def capped_deaths(cap: float | None) -> Column:
    """Return ``total_deaths`` with ``best`` capped. Only integers are summed, so the result is order-independent."""
    exceeds_cap = exceeds(F.col("best"), cap)
    return F.sum(
        F.when(exceeds_cap, 0).otherwise(F.col("best") * F.col("events"))
    ) + count_events_where(exceeds_cap) * float(cap or 0)


def _rejection_reason() -> Column:
    """Return the first validation failure of a raw row, or null if the row is valid."""
    latitude = nan_to_null(F.col("latitude"))
    longitude = nan_to_null(F.col("longitude"))
    return (
        F.when(latitude.isNull() | longitude.isNull(), "missing_coordinates")
        .when(~cleaning.has_valid_coordinates(), "coordinates_out_of_range")
        .when(F.col("date_start").isNull(), "missing_start")
        .when(parse_day(F.col("date_start")).isNull(), "unreadable_start")
    )


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, each with a ``reason``. Only candidate rows are compared in full."""
    events = normalize_and_validate_columns(raw_df)
    candidates = cleaning.flag_possible_duplicates(events, "_repeats").filter(
        F.col("_repeats") | _rejection_reason().isNotNull()
    )
    duplicate_counts = candidates.groupBy(*map(named, events.columns)).agg(
        (F.count("*") - 1).alias("_surplus")
    )
    reason_counts = F.array(
        F.struct(F.lit("duplicate").alias("reason"), F.col("_surplus").alias("_times")),
        F.struct(
            _rejection_reason().alias("reason"), F.lit(1).cast("long").alias("_times")
        ),
    )
    rejected_df = (
        duplicate_counts.select("*", F.inline(reason_counts))
        .filter(F.col("reason").isNotNull())
        .drop("_surplus")
    )
    return cleaning.repeat_rows(rejected_df, "_times")


def audit_cleaning(raw_df: DataFrame, cap_quantile: float = CAP_QUANTILE) -> DataFrame:
    """Return a single row counting the rows dropped at each stage, the values repaired and the rows capped."""
    validate_quantile(cap_quantile)
    events = normalize_and_validate_columns(raw_df)
    stage = (
        F.when(
            ~F.coalesce(cleaning.has_valid_coordinates(), F.lit(False)),
            "bad_coordinates",
        )
        .when(parse_day(F.col("date_start")).isNull(), "missing_start")
        .otherwise("rows_out")
        .alias("stage")
    )

    def is_missing_or_negative(column: str) -> Column:
        return ~F.coalesce(nan_to_null(F.col(column)) >= 0, F.lit(False))

    repair_conditions = {
        "end_filled": (
            parse_day(F.col("date_end")).isNull()
            if existing_columns(events, ["date_end"])
            else F.lit(False)
        ),
        "best_filled": is_missing_or_negative("best"),
        "civilians_filled": is_missing_or_negative("deaths_civilians"),
    }
    best = (
        F.when(repair_conditions["best_filled"], 0)
        .otherwise(F.col("best"))
        .alias("best")
    )
    flags = [flag.alias(name) for name, flag in repair_conditions.items()]
    deduplicated_df = cleaning.select_with_duplicate_counts(
        cleaning.with_row_fingerprint(events), stage, best, *flags
    )
    event_counts = checkpoint(
        build_event_counts(
            deduplicated_df,
            ["stage", *repair_conditions],
            F.sum("copies").alias("copies"),
        )
    )

    is_valid = F.col("stage") == "rows_out"
    cap = compute_death_cap(event_counts.filter(is_valid), cap_quantile)
    return event_counts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum(F.col("copies") - F.col("events")), F.lit(0)).alias(
            "duplicates"
        ),
        *(
            count_events_where(F.col("stage") == name).alias(name)
            for name in ("bad_coordinates", "missing_start")
        ),
        count_events_where(is_valid).alias("rows_out"),
        *(
            count_events_where(is_valid & F.col(name)).alias(name)
            for name in repair_conditions
        ),
        F.lit(cap).cast("double").alias("cap"),
        count_events_where(is_valid & exceeds(F.col("best"), cap)).alias("rows_capped"),
    )
