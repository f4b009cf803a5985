"""Tests for row numbering, running totals and quantiles across range partition boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellcast.operators.ordering import (
    RANGE_ID_COLUMN,
    partition_by_range,
    number_rows,
    with_running_total,
    with_value_bins,
)
from cellcast.operators.quantiles import exact_quantile, grouped_quantiles
from tests.support import rows, table


def test_rows_are_numbered_in_order_with_nulls_last(spark, many_ranges):
    values = [None, *np.random.default_rng(0).integers(0, 50, 500).tolist(), None]
    numbered_df = number_rows(
        table(spark, [(v,) for v in values], "v long"), ["v"], "position", start=1
    )
    assert [tuple(row) for row in numbered_df.collect()] == list(
        zip([*sorted(values[1:-1]), None, None], range(1, 503))
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, many_ranges):
    hashed_df = (
        spark.range(20_000, numPartitions=5)
        .select(F.xxhash64("id").alias("v"))
        .distinct()
    )
    numbered_df = number_rows(hashed_df, ["v"], "position")
    expected = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.collect() == expected


def test_partition_by_range_splits_identical_keys_across_ranges(spark, many_ranges):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        (F.col("id") * 0).alias("v")
    )
    assert (
        max(
            count
            for _, count in rows(
                partition_by_range(duplicates_df, ["v"])
                .groupBy(RANGE_ID_COLUMN)
                .count()
            )
        )
        <= 2000
    )


def test_running_totals_restart_in_each_group(spark, many_ranges):
    records = [
        (key, order, order + 1)
        for key, size in [("hot", 200), ("cold", 2), (None, 30)]
        for order in range(size)
    ]
    result_df = with_running_total(
        table(spark, records, "key string, o long, w long"), ["key"], "o", "w"
    )
    totals = {"hot": 20100, "cold": 3, None: 465}
    assert set(rows(result_df.select("key", "o", "before", "total"))) == {
        (k, o, o * (o + 1) // 2, totals[k]) for k, o, _ in records
    }


def test_bins_preserve_order_and_isolate_heavy_hitters(spark, many_ranges):
    counts_df = table(
        spark,
        [(0, value, 500 if value % 17 == 0 else 1 + value % 5) for value in range(100)],
        "k int, v int, n long",
    )
    bins = with_value_bins(counts_df, ["k"], "v", "n", 20).toPandas().sort_values("v")
    assert bins["bin"].is_monotonic_increasing
    assert all(
        len(bin_rows) == 1 or bin_rows["n"].sum() <= 20
        for _, bin_rows in bins.groupby("bin")
    )
    assert all(
        len(bin_rows) == 1
        for _, bin_rows in bins.groupby("bin")
        if bin_rows["alone"].any()
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-3, 3).map(float), min_size=1, max_size=60
    ),
    st.floats(0, 1),
)
def test_exact_quantile_matches_numpy(spark, values, quantile):
    actual = exact_quantile(
        table(spark, [(v,) for v in [*values, None]], "v double"), "v", quantile
    )
    assert actual == pytest.approx(
        np.quantile(values, quantile), abs=1e-12 * max(map(abs, values))
    )


def test_exact_quantile_handles_tightly_clustered_values(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [1e9 + rng.random(3000) * 1e-3, 1e9 + rng.random(100) * 1e5]
    )
    weights = rng.integers(1, 5, len(values))
    df = spark.createDataFrame(pa.table({"v": values, "n": weights}))
    assert exact_quantile(df, "v", 0.37, weight="n") == pytest.approx(
        np.quantile(np.repeat(values, weights), 0.37), rel=1e-15
    )
    assert exact_quantile(df.limit(0), "v", 0.5) is None


def test_grouped_quantiles_match_numpy(spark, many_ranges):
    rng = np.random.default_rng(2)
    groups = {
        "hot": rng.integers(0, 300, 2000),
        "pair": np.array([1, 4]),
        "single": np.array([7]),
    }
    df = table(
        spark,
        [(key, int(v)) for key, values in groups.items() for v in values],
        "key string, v long",
    )
    quantiles = {"least": 0.0, "q37": 0.37, "most": 1.0}
    for key, *actual in rows(
        grouped_quantiles(
            df.groupBy("key", "v").count(), ["key"], "v", "count", quantiles
        )
    ):
        assert actual == pytest.approx(
            np.quantile(groups[key], list(quantiles.values()))
        )
