"""Tests for the cleaning operators and the event cleaning job."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cellcast.operators import cleaning
from cellcast.operators.quantiles import winsorize
from cellcast.operators.spreading import AttributionRule, spread_over_months
from cellcast.plans.events.cleaning import (
    REQUIRED_COLUMNS,
    audit_cleaning,
    clean,
    clean_and_cap,
    read_raw_events,
    rejected,
)
from cellcast.plans.heatmap import severity
from tests.support import rows, table


@pytest.fixture
def raw(spark, awkward_dir):
    return read_raw_events(spark, awkward_dir)


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.range(1).select("id", "id")
    assert cleaning.normalize_column_names(df.toDF(" Best\t", "A.B")).columns == [
        "best",
        "a.b",
    ]
    with pytest.raises(ValueError, match="collide.*best"):
        cleaning.normalize_column_names(df.toDF("best", " BEST"))


@pytest.mark.parametrize("column", REQUIRED_COLUMNS)
def test_clean_fails_fast_on_missing_required_column(raw, column):
    with pytest.raises(ValueError, match=column):
        clean(raw.drop(column))


@pytest.mark.parametrize("column", severity.REQUIRED)
def test_heatmap_fails_fast_on_missing_required_column(raw, column):
    with pytest.raises(ValueError, match=column):
        severity.heatmap(raw.drop(column))


def test_allows_missing_optional_columns_and_preserves_unknown_columns(spark):
    schema = "` Date_Start` string, LATITUDE double, longitude double, best long, deaths_civilians long, `a.b` string"
    events_df = table(spark, [("2021-01-02", 1.0, 2.0, -1, None, " x ")], schema)
    assert rows(clean_and_cap(events_df)) == [
        (date(2021, 1, 2), 1.0, 2.0, 0, 0, " x ", 0.0)
    ]
    assert audit_cleaning(events_df).first().rows_out == 1
    assert rejected(events_df).count() == 0


def test_fingerprint_deduplication_matches_full_row_deduplication(raw):
    columns = ["event_id", "date_start", "country", "best"]
    assert rows(clean(raw, columns)) == rows(clean(raw).select(columns))


def test_clean_and_rejected_counts_sum_to_input_count(raw):
    assert clean(raw).count() + rejected(raw).count() == raw.count()


def test_repeat_rows_distributes_hot_key_across_partitions(spark):
    repeated_df = cleaning.repeat_rows(
        table(
            spark, [("hot", 1_000_001), ("one", 1), ("none", 0)], "key string, n long"
        ),
        "n",
    )
    counts_df = (
        repeated_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count("*"), F.count_distinct("task") > 1)
    )
    assert rows(counts_df) == [("hot", 1_000_001, True), ("one", 1, False)]


def test_winsorize_interpolates_and_can_fit_on_separate_dataframe(spark):
    df = table(spark, [(0,), (1,), (2,), (3,), (100,), (None,)], "v long")
    assert [w for _, w in rows(winsorize(df, "v", "w", 0.99))] == pytest.approx(
        [0, 1, 2, 3, 96.12, None]
    )
    assert [
        w for _, w in rows(winsorize(df, "v", "w", 1, fit_on=df.filter("v < 3")))
    ] == [0, 1, 2, 2, 2, None]


@pytest.mark.parametrize(
    ("rule", "start", "end", "months"),
    [
        (AttributionRule.MONTH_STARTS, "2020-03-01", "2020-03-01", ["2020-03"]),
        (AttributionRule.MONTH_STARTS, "2020-03-15", "2020-03-15", ["2020-04"]),
        (
            AttributionRule.MONTH_STARTS,
            "2020-01-15",
            "2020-03-10",
            ["2020-02", "2020-03"],
        ),
        (
            AttributionRule.MONTH_STARTS,
            "2020-01-01",
            "2020-03-31",
            ["2020-01", "2020-02", "2020-03"],
        ),
        (AttributionRule.MONTH_STARTS, "2024-12-31", "2024-12-31", ["2025-01"]),
        (AttributionRule.MONTH_STARTS, "2020-03-15", "2020-01-01", ["2020-04"]),
        (
            AttributionRule.OVERLAP,
            "2020-01-31",
            "2020-03-01",
            ["2020-01", "2020-02", "2020-03"],
        ),
        (AttributionRule.OVERLAP, "2020-03-15", "2020-01-01", ["2020-03"]),
        (AttributionRule.START, "2020-01-31", "2020-03-01", ["2020-01"]),
    ],
)
def test_spread_over_months_allocates_equal_shares(spark, rule, start, end, months):
    event_df = table(
        spark,
        [(date.fromisoformat(start), date.fromisoformat(end), 6)],
        "a date, b date, best long",
    )
    shares_df = spread_over_months(event_df, "a", "b", "best", rule).select(
        "month", "share"
    )
    assert rows(shares_df) == [
        (date.fromisoformat(f"{month}-01"), 6 / len(months)) for month in months
    ]
