"""Tests for rank correlation, feature scores, distributions and sketches."""

from __future__ import annotations

import math
from itertools import combinations, product
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellcast.operators.distributions import NumericDistributions
from cellcast.operators.kendall import approximate_kendall, kendall_matrix, kendall_tau
from cellcast.operators.profiling import (
    ValueCounts,
    approximate_cardinalities,
    count_non_nulls,
    value_frequencies,
)
from cellcast.operators.selection import (
    select_top_k_features,
    chi2_scores,
    mutual_information,
)
from cellcast.plans.profiling import queries
from cellcast.plans.steps.statistics import (
    LAP_DURATION_COLUMNS,
    strongly_related_sectors,
)
from tests import brute_force
from tests.support import get_physical_plan, rows, run_sql, run_named_statement, table


def test_contingency_table_tau_matches_pairwise_definition():
    x, y = np.random.default_rng(0).integers(0, 6, (2, 80))
    dx = np.sign(x[:, None] - x)
    dy = np.sign(y[:, None] - y)
    assert brute_force.kendall_tau(x, y) == pytest.approx(
        (dx * dy).sum() / np.sqrt(abs(dx).sum() * abs(dy).sum())
    )


def test_kendall_matrix_handles_ties_constants_and_nulls(spark):
    df = table(
        spark,
        [
            (1, 1, 5, None),
            (1, 2, 5, None),
            (2, 2, 5, None),
            (3, 3, 5, None),
            (9, None, 5, None),
        ],
        "x int, y int, same int, none int",
    )
    matrix = {(a, b): (n, tau) for a, b, n, tau in rows(kendall_matrix(df, df.columns))}
    assert len(matrix) == 16
    assert matrix["x", "y"] == matrix["y", "x"] == (4, pytest.approx(0.8))
    assert (matrix["x", "same"], matrix["same", "same"], matrix["none", "none"]) == (
        (5, None),
        (5, 1),
        (0, None),
    )


@pytest.mark.parametrize("task_cells", [10_000, 600])
def test_tau_is_independent_of_contingency_table_partitioning(
    spark, many_ranges, task_cells
):
    rng = np.random.default_rng(1)
    x = rng.normal(size=3000)
    samples = {
        "continuous": (x, x + rng.normal(size=3000)),
        "mostly zero": (np.where(x > 0.5, x, 0), rng.normal(size=3000).round(3) - x),
        "coarse": (x.round(), rng.integers(0, 4, 3000) * 1.0),
    }
    df = table(
        spark,
        [(key, a, b) for key, pair in samples.items() for a, b in zip(*pair)],
        "key string, x double, y double",
    )
    tau_df = kendall_tau(
        df.groupBy(df.columns).agg(F.count("*").alias("n")), ["key"], task_cells
    )
    assert rows(tau_df) == [
        (key, 3000, pytest.approx(brute_force.kendall_tau(*samples[key])))
        for key in sorted(samples)
    ]


def test_tau_avoids_long_overflow_in_pair_counts(spark):
    counts = [
        (0, 0.0, 0.0, 10**13),
        (0, 0.0, 1.0, 10**6),
        (0, 1.0, 0.0, 2 * 10**6),
        (0, 1.0, 1.0, 3 * 10**6),
    ]
    a, b, c, d = (n for *_, n in counts)
    tau = (
        kendall_tau(table(spark, counts, "k int, x double, y double, n long"), ["k"])
        .first()
        .tau
    )
    assert tau == pytest.approx(
        (a * d - b * c) / math.sqrt((a + b) * (c + d) * (a + c) * (b + d)), rel=1e-12
    )


@pytest.mark.parametrize("share_of_zeros", [0.5, 0.997])
def test_approximate_tau_is_within_tolerance(spark, share_of_zeros):
    rng = np.random.default_rng(2)
    x = rng.normal(size=3000)
    sparse_values = np.where(rng.random(3000) < share_of_zeros, 0, abs(x))
    columns = {
        "x": x,
        "near": x + rng.normal(size=3000) / 50,
        "rare": sparse_values,
        "same": np.ones(3000),
    }
    actual = {
        (a, b): (n, tau)
        for a, b, n, tau in rows(
            approximate_kendall(spark.createDataFrame(pa.table(columns)), list(columns))
        )
    }
    assert actual == {
        (a, b): (
            3000,
            pytest.approx(brute_force.kendall_tau(columns[a], columns[b]), abs=0.01),
        )
        for a, b in combinations(columns, 2)
    }


def test_feature_scores_match_hand_computed_values(spark):
    df = table(
        spark,
        [(0, 0, 0), (1, 0, 0), (2, 0, 1), (3, 0, 1)],
        "x int, zero int, label int",
    )
    assert rows(chi2_scores(df, ["x", "zero"], "label")) == [
        ("x", 1, 6.0, pytest.approx(8 / 3)),
        ("zero", 2, 0.0, None),
    ]
    mutual_info_df = mutual_information(
        df, {"copy": F.nullif("label", F.lit(0)), "zero": F.col("zero")}, "label"
    )
    assert rows(mutual_info_df) == [
        ("copy", 1, 2, pytest.approx(math.log(2))),
        ("zero", 2, 1, 0.0),
    ]


def test_chi_square_rejects_negative_features(spark):
    with pytest.raises(ValueError, match="unlike b"):
        chi2_scores(
            table(spark, [(1, -1, 0), (1, 5, 0)], "a int, b int, label int"),
            ["a", "b"],
            "label",
        )


def test_top_k_preserves_column_order_and_prefers_later_feature_on_ties(spark):
    scores = [("a", 1, 2.0 + 1e-12), ("b", 2, 2.0), ("c", 3, 9.0), ("d", 4, None)]
    df = table(spark, scores, "feature string, position int, score double")
    assert [select_top_k_features(df, "score", k) for k in (2, 3, 10)] == [
        ["b", "c"],
        ["a", "b", "c"],
        ["a", "b", "c", "d"],
    ]


def test_moments_match_pandas_with_large_offset(spark):
    values = pd.Series(np.random.default_rng(3).exponential(size=500))
    arrow_table = pa.table(
        {
            "far": values + 1e7,
            "flat": np.full(500, 0.1),
            "three": values.where(values.index < 3),
        }
    )
    shifted, constant, small_sample = rows(
        NumericDistributions.of(
            (spark.createDataFrame(arrow_table), arrow_table.column_names)
        ).moments()
    )
    assert shifted[3:] == pytest.approx(
        (values.var(), values.std(), values.skew(), values.kurt()), rel=1e-6
    )
    assert constant[3:] == (0, 0, 0, 0)
    assert small_sample[5:] == (pytest.approx(values[:3].skew()), None)


def test_histograms_match_numpy_at_bin_edges(spark):
    values = np.arange(0, 451) / 100
    actual = rows(
        NumericDistributions.of(
            (spark.createDataFrame(pa.table({"v": values})), ["v"])
        ).histograms()
    )
    assert [row[-1] for row in actual] == np.histogram(values, 15)[0].tolist()


def test_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(60_000, numPartitions=1)
    baseline = rows(approximate_cardinalities(df, F.lit(2020)).drop("non_null"))
    assert baseline == rows(
        approximate_cardinalities(df.union(df).repartition(3), F.lit(2020)).drop(
            "non_null"
        )
    )
    assert [row[-1] for row in baseline] == pytest.approx([60_000] * 2, rel=0.03)


def test_event_cardinality_estimates_are_within_tolerance(spark, folder):
    events = run_sql("SELECT * FROM conflict_events", folder).to_pandas()
    periods = {"all": events} | {
        str(year): group
        for year, group in events.groupby(events["reported_at"].dt.year)
    }
    assert rows(queries.approx_distinct_counts(spark, folder)) == [
        (
            name,
            period,
            periods[period][name].count(),
            pytest.approx(periods[period][name].nunique(), rel=0.05, abs=2),
        )
        for name in sorted(events)
        for period in sorted(periods)
    ]


def test_quantile_estimates_are_within_rank_error_bound(spark, folder):
    values = dict(
        list(
            run_named_statement("measure_values", folder)
            .to_pandas()
            .groupby("measure")["v"]
        )
    )
    estimates = rows(queries.approx_measure_quantiles(spark, folder))
    assert len(estimates) == 25
    for measure, percentile, n, estimate in estimates:
        assert n == len(values[measure]) and (values[measure] == estimate).any()
        assert (values[measure] < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values[measure] <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_event_correlation_estimates_are_within_tolerance(spark, folder):
    events = run_named_statement("clean_events", folder).to_pandas()
    pairs = combinations(
        ["date_start", "latitude", "longitude", "best", "deaths_civilians"], 2
    )
    assert rows(queries.approx_event_kendall(spark, folder)) == [
        (
            a,
            b,
            len(events),
            pytest.approx(brute_force.kendall_tau(events[a], events[b]), abs=0.01),
        )
        for a, b in sorted(pairs)
    ]


def test_strongly_related_sectors_match_brute_force(spark, data_dir):
    laps = run_sql("SELECT * FROM race_laps", data_dir).to_pandas()
    complete_cases = {
        (a, b): laps.dropna(subset=[a, b])
        for a, b in product(sorted(LAP_DURATION_COLUMNS), repeat=2)
    }
    taus = [
        (a, b, len(cases), brute_force.kendall_tau(cases[a], cases[b]))
        for (a, b), cases in complete_cases.items()
    ]
    expected = [(*pair, pytest.approx(tau)) for *pair, tau in taus if abs(tau) >= 0.65]
    assert rows(strongly_related_sectors(spark, data_dir)) == expected


def test_profiling_avoids_unnecessary_shuffles(spark):
    df = spark.range(500).selectExpr(
        "id % 19 as few", "id % 20 as twenty", "concat('note ', id) as note"
    )
    assert "hashpartitioning" not in get_physical_plan(count_non_nulls(df))
    with mock.patch.object(ValueCounts, "of", wraps=ValueCounts.of) as value_counts_spy:
        assert rows(value_frequencies(df).groupBy("column_name").count()) == [
            ("few", 19)
        ]
    assert "note" not in value_counts_spy.call_args.args[0].columns
    assert value_frequencies(df.select("note")).count() == 0
