"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

from cellcast.functions import dates, levels, numbers, text
from cellcast.functions.columns import named, sql_number
from cellcast.functions.grid import WORLD, Grid
from cellcast.functions.hashing import fingerprint, uniform
from tests.support import table

NAN, INF = math.nan, math.inf


def evaluate(spark, column_fn, values, data_type):
    return [
        row[0]
        for row in table(spark, [(v,) for v in values], f"v {data_type}")
        .select(column_fn(F.col("v")))
        .collect()
    ]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parse_day_accepts_only_valid_dates_in_range(spark):
    valid_cases = {
        "2020-02-29": date(2020, 2, 29),
        "1678-01-01x": date(1678, 1, 1),
        "2261-12-31 23:59": date(2261, 12, 31),
    }
    invalid_inputs = [
        None,
        "",
        "2021-02-29",
        "2021-13-01",
        "2021-1-5",
        "2021",
        " 2021-01-05",
        "1677-12-31",
        "2262-01-01",
        "20210-01-05",
    ]
    assert_maps(spark, dates.parse_day, valid_cases | dict.fromkeys(invalid_inputs))


def test_incremented_month_index_maps_to_next_month_start(spark):
    cases = {date(2020, 12, 31): date(2021, 1, 1), date(2020, 1, 15): date(2020, 2, 1)}
    assert_maps(
        spark, lambda day: dates.month_start(dates.month_index(day) + 1), cases, "date"
    )


def test_converts_intervals_to_fractional_seconds(spark):
    cases = {
        timedelta(days=1, microseconds=1): 86400.000001,
        timedelta(seconds=-1.5): -1.5,
        None: None,
    }
    assert_maps(
        spark,
        lambda v: dates.to_seconds(v, DayTimeIntervalType()),
        cases,
        "interval day to second",
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid_inputs = [
        "",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        "\t1",
        "1\n",
        "-",
        ".",
    ]
    assert_maps(
        spark,
        numbers.parse_number,
        {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0}
        | dict.fromkeys(invalid_inputs),
    )


def test_parse_integer_preserves_precision(spark):
    valid_cases = {
        "3": 3,
        "3.0": 3,
        " -12 ": -12,
        "100e-2": 1,
        "0e999999999999": 0,
        "9223372036854775807.0": 2**63 - 1,
    }
    invalid_inputs = [
        "2.5",
        "0.96",
        "9223372036854775808",
        "1e-999999999",
        "1e999999999",
        "1e2147483647",
        "3." + "0" * 45 + "1",
        "many",
    ]
    assert_maps(
        spark, numbers.parse_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_maps(
        spark,
        lambda value: numbers.parse_integer(value, "int"),
        {"2147483647": 2**31 - 1, "2147483648": None},
    )


def test_clip_upper_preserves_nulls(spark):
    assert evaluate(
        spark, lambda v: numbers.clip_upper(v, 2.5), [None, 1, 9], "long"
    ) == [None, 1.0, 2.5]
    assert evaluate(
        spark, lambda v: numbers.clip_upper(v, None), [None, 9], "long"
    ) == [None, 9.0]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE} a \N{EM SPACE}b\r\n"
    assert_maps(spark, text.strip, {padded: "a \N{EM SPACE}b", "  ": "", None: None})


def test_maps_coordinates_to_cells_in_both_orientations(spark):
    points = [
        (0.0, 0.0),
        (90.0, 180.0),
        (-90.0, -180.0),
        (8.0, 37.0),
        (1e300, -1e300),
        (NAN, 0.0),
        (0.0, INF),
        (None, None),
    ]
    lat, lon = F.col("lat"), F.col("lon")
    cells_df = table(spark, points, "lat double, lon double").select(
        WORLD.cell_id(lat, lon), *WORLD.locate(lat, lon)
    )
    assert [tuple(row) for row in cells_df.collect()] == [
        (10100, 50, 100),
        (19999, 0, 199),
        (0, 99, 0),
        (10920, 45, 120),
        (19800, 0, 0),
        (None, None, 100),
        (None, 50, None),
        (None, None, None),
    ]


def test_cell_boundaries_match_double_precision_arithmetic(spark):
    edges = [round(-90 + 1.8 * step, 1) for step in range(100)]
    assert evaluate(spark, WORLD.row_south, edges, "double") == [
        math.floor((edge + 90) / 1.8) for edge in edges
    ]


def test_cell_centres_map_back_to_their_cells(spark):
    grid = Grid(7, 11)
    centres_df = grid.cells(spark).withColumns(grid.centre())
    assert (
        centres_df.select(grid.locate(F.col("latitude"), F.col("longitude"))).collect()
        == grid.cells(spark).collect()
    )


def test_bucket_upper_bounds_are_inclusive(spark):
    deaths = [-1, 0, 0.5, 5, 5.01, 20, 21, 100, 101, None, NAN]
    assert evaluate(spark, levels.severity_level, deaths, "double") == [
        0,
        0,
        1,
        1,
        2,
        2,
        2,
        2,
        3,
        0,
        0,
    ]
    labels = evaluate(
        spark, lambda v: levels.bucketize(v, levels.LABEL_EDGES), deaths, "double"
    )
    assert labels == [0, 0, 1, 1, 2, 2, 3, 3, 3, 0, 0]


def test_rejects_invalid_bucket_edges_and_grid_size(spark):
    with pytest.raises(ValueError, match="increase"):
        levels.bucketize(F.lit(1), [0, 0, 5])
    with pytest.raises(ValueError, match="cells"):
        Grid(0, 10)


def test_fingerprint_distinguishes_shifted_values_and_normalizes_nan_and_zero(spark):
    distinct_rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("ab", "", 1.0),
        ("a", "b", 1.0),
        ("", None, NAN),
        (None, None, 0.0),
    ]
    df = table(
        spark,
        [*distinct_rows, ("", None, -NAN), (None, None, -0.0)],
        "a string, b string, c double",
    )
    assert df.select(fingerprint(df.columns)).distinct().count() == len(distinct_rows)


def test_uniform_samples_are_evenly_distributed_and_uncorrelated(spark):
    samples = np.array(
        spark.range(20_000)
        .select(uniform(1, "a", "id"), uniform(1, "b", "id"), uniform(2, "a", "id"))
        .collect()
    )
    assert np.histogram(samples[:, 0], 10, (0, 1))[0] == pytest.approx(2000, rel=0.1)
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(3), abs=0.03)


def test_column_names_and_numeric_literals_round_trip_through_sql(spark):
    values = [0.1 + 0.2, -1e-310, INF, 7, None]
    row = (
        spark.range(1)
        .toDF("a.`b c")
        .select(named("a.`b c"), *(F.expr(sql_number(value)) for value in values))
        .first()
    )
    assert list(row) == [0, *values]
