"""Row numbers and running totals that avoid moving a whole table or group into a single partition.

Rows are range-partitioned into sorted partitions of similar size. Each task processes its own range,
and a small table with one row per range supplies the offsets across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import named
from cellcast.operators.joins import broadcast_if_small
from cellcast.sources.tables import create_small_df
from cellcast.workspace import checkpoint

RANGE_ID_COLUMN = "_range"
_POSITION_COLUMN = "_place"


def _nulls_last(columns: Sequence[str]) -> list[Column]:
    return [named(name).asc_nulls_last() for name in columns]


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. Tied rows from different input partitions may go to different tasks."""
    sort_keys = _nulls_last([*order_by, "_split"])
    partitioned = df.withColumn("_split", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("_split")


def first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return a preview of the first ``limit`` rows in ascending order with nulls last."""
    return df.orderBy(*_nulls_last(order_by)).limit(limit)


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition ID as ``RANGE_ID_COLUMN``.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent for all consumers.
    """
    return checkpoint(
        sort_rows(df, order_by).withColumn(RANGE_ID_COLUMN, F.spark_partition_id())
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort the rows and add consecutive row numbers as ``output_col``."""
    id_columns = {
        RANGE_ID_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(sort_rows(df, order_by).withColumns(id_columns))
    range_stats = sorted(
        partitioned.groupBy(RANGE_ID_COLUMN)
        .agg(F.count("*"), F.min(_POSITION_COLUMN))
        .collect()
    )
    range_starts = accumulate((size for _, size, _ in range_stats), initial=start)
    offsets = [
        (range_id, range_start - min_id)
        for (range_id, _, min_id), range_start in zip(range_stats, range_starts)
    ]
    offsets_df = broadcast_if_small(
        create_small_df(
            df.sparkSession, offsets, f"{RANGE_ID_COLUMN} int, _shift long"
        ),
        len(offsets),
    )
    return partitioned.join(offsets_df, RANGE_ID_COLUMN).select(
        *map(named, df.columns),
        (F.col(_POSITION_COLUMN) + F.col("_shift")).alias(output_col),
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: str
) -> DataFrame:
    """Add the exclusive running total of ``weight`` per group (``before``) and the group's ``total``.

    ``order_by`` must be unique within a group. Null keys form their own groups.
    """
    partitioned = partition_by_range(df, [*keys, order_by]).withColumn(
        "_keys", F.struct(*keys)
    )
    group_window = Window.partitionBy("_keys")
    range_offsets = (
        partitioned.groupBy("_keys", RANGE_ID_COLUMN)
        .agg(F.sum(weight).alias("_sum"))
        .select(
            "_keys",
            RANGE_ID_COLUMN,
            (
                F.sum("_sum").over(group_window.orderBy(RANGE_ID_COLUMN))
                - F.col("_sum")
            ).alias("before"),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_keys", RANGE_ID_COLUMN)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(range_offsets, ["_keys", RANGE_ID_COLUMN])
        .withColumn(
            "before",
            F.col("before") + F.sum(weight).over(running_window) - F.col(weight),
        )
        .drop("_keys", RANGE_ID_COLUMN)
    )


def value_bin(preceding_weight: Column, weight: Column, bin_size: int) -> Column:
    """Return a value's bin ID from its own and preceding weight. A value spanning a boundary gets its own odd ID."""
    start_bin = F.floor(preceding_weight / bin_size)
    return 2 * start_bin + (
        F.floor((preceding_weight + weight - 1) / bin_size) > start_bin
    ).cast("long")


def with_value_bins(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight: str, bin_size: int
) -> DataFrame:
    """Add an order-preserving ``bin`` to a DataFrame of distinct values and their weights.

    A shared bin holds at most ``bin_size`` weight. A value that would span a bin boundary, including any
    whose weight exceeds ``bin_size``, gets its own bin and is flagged ``alone``.
    """
    cumulative_counts = with_running_total(counts, keys, value_col, weight)
    binned = cumulative_counts.withColumn(
        "bin", value_bin(F.col("before"), F.col(weight), bin_size)
    )
    return binned.withColumn("alone", F.col("bin") % 2 == 1).drop("before", "total")
