"""Reports on raw and cleaned events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.dates import calendar_parts, month_end, parse_day
from cellcast.functions.grid import WORLD, Grid
from cellcast.functions.hashing import fingerprint
from cellcast.functions.numbers import exceeds
from cellcast.operators.joins import null_safe_join
from cellcast.operators.quantiles import grouped_quantiles
from cellcast.operators.splits import TEST_START, TRAIN, filter_split, split_by_date
from cellcast.plans.events.cleaning import (
    CAP_QUANTILE,
    COUNT_COLUMNS,
    capped_deaths,
    normalize_and_validate_columns,
    clean,
    compute_death_cap,
    count_events_where,
    build_event_counts,
    total_deaths,
)
from cellcast.workspace import checkpoint


def with_month_and_cell(raw_df: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Add each raw event's calendar month and grid cell, in both row orientations. No rows are dropped."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return raw_df.withColumn(
        "month_end", month_end(parse_day(F.col("date_start")))
    ).withColumns(
        {
            **calendar_parts(F.col("month_end")),
            "row_south": grid.row_south(latitude),
            "row_north": grid.row_north(latitude),
            "grid_c": grid.column(longitude),
            "cell_id": grid.cell_id(latitude, longitude),
        }
    )


def find_duplicate_events(raw_df: DataFrame) -> DataFrame:
    """Return the events that still have multiple rows after cleaning, with their potential death overcount."""
    hash_high, hash_low = fingerprint(
        normalize_and_validate_columns(raw_df).drop("reported_at").columns
    )
    versions = build_event_counts(
        clean(
            raw_df,
            [
                "event_id",
                "best",
                "reported_at",
                hash_high.alias("version_high"),
                hash_low.alias("version_low"),
            ],
        ),
        ["event_id", "version_high", "version_low"],
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    )
    event_stats = versions.groupBy("event_id").agg(
        F.sum("events").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("best").alias("best_min"),
        F.max("best").alias("best_max"),
        (total_deaths() - F.max("best")).alias("surplus_deaths"),
        F.min("first_reported").alias("first_reported"),
        F.max("last_reported").alias("last_reported"),
    )
    return event_stats.filter(F.col("n_rows") > 1)


def _monthly_event_counts(raw_df: DataFrame, test_start: date) -> DataFrame:
    event_counts = build_event_counts(
        clean(raw_df, ["date_start", "best"]),
        [month_end(F.col("date_start")).alias("month")],
    )
    return checkpoint(
        event_counts.withColumn("split", split_by_date(F.col("month"), test_start))
    )


def fit_train_cap(
    raw_df: DataFrame, test_start: date = TEST_START, quantile: float = CAP_QUANTILE
) -> float | None:
    """Fit the outlier cap on the training period only."""
    return compute_death_cap(
        filter_split(_monthly_event_counts(raw_df, test_start), TRAIN), quantile
    )


def report_train_cap_impact(
    raw_df: DataFrame, test_start: date = TEST_START, quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Fit the outlier cap on the training period and report its monthly impact on both splits."""
    event_counts = _monthly_event_counts(raw_df, test_start)
    cap = compute_death_cap(filter_split(event_counts, TRAIN), quantile)
    return event_counts.groupBy("month", "split").agg(
        F.lit(cap).cast("double").alias("cap"),
        F.sum("events").alias("n_events"),
        count_events_where(exceeds(F.col("best"), cap)).alias("n_capped"),
        total_deaths().alias("deaths_raw"),
        capped_deaths(cap).alias("deaths_capped"),
    )


def deaths_by_group(raw_df: DataFrame, cap_quantile: float = CAP_QUANTILE) -> DataFrame:
    """Summarize events, deaths and countries by year, region and type of violence."""
    keys = ["year", "region", "type_of_violence"]
    events = clean(
        raw_df,
        [
            F.year("date_start").alias("year"),
            "region",
            "type_of_violence",
            "country",
            *COUNT_COLUMNS,
        ],
    )
    event_counts = checkpoint(
        build_event_counts(
            events,
            [*keys, "country"],
            F.sum("deaths_civilians").alias("deaths_civilians"),
        )
    )
    totals = event_counts.groupBy(*keys).agg(
        F.sum("events").alias("n_events"),
        total_deaths().alias("deaths"),
        capped_deaths(compute_death_cap(event_counts, cap_quantile)).alias(
            "deaths_capped"
        ),
        F.sum("deaths_civilians").alias("deaths_civilians"),
        F.max("best").alias("max_deaths"),
        F.count_distinct("country").alias("n_countries"),
    )
    death_histogram = event_counts.groupBy(*keys, "best").agg(
        F.sum("events").alias("events")
    )
    medians = grouped_quantiles(
        death_histogram, keys, "best", "events", {"median_deaths": 0.5}
    )
    return null_safe_join(totals, medians, keys).select(
        *keys,
        "n_events",
        "deaths",
        "deaths_capped",
        "deaths_civilians",
        "median_deaths",
        "max_deaths",
        "n_countries",
    )
