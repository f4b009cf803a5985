"""As-of join that matches each left row to the right row nearest in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellcast.functions.columns import named
from cellcast.operators.joins import latest_per_key, union_by_name
from cellcast.operators.ordering import RANGE_ID_COLUMN, partition_by_range


def _lag_non_null(column: str, window: WindowSpec) -> Column:
    return F.expr(f"lag({column}) ignore nulls").over(window)


def _lead_non_null(column: str, window: WindowSpec) -> Column:
    return F.expr(f"lead({column}) ignore nulls").over(window)


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    prefer_highest: str,
    suffix: str = "_right",
) -> DataFrame:
    """Left-join each row to the right row with the same join keys and the nearest time.

    Ties are broken by the earlier time, then by the highest ``prefer_highest`` value. Left rows
    with a null time or no match get nulls in the right columns. ``suffix`` is appended to right
    column names that collide with left ones.

    Both sides are unioned and range-partitioned, so a skewed key is spread across many tasks.
    The first and last right rows of each range are propagated to match across range boundaries.
    """
    right_columns = [name for name in right.columns if name not in keys]
    join_key = F.struct(*keys).alias("_group")
    candidates = latest_per_key(
        right.dropna(subset=[*keys, right_time]), [*keys, right_time], [prefer_highest]
    )
    timeline = union_by_name(
        [
            candidates.select(
                join_key,
                named(right_time).alias("_time"),
                F.struct(*map(named, right_columns)).alias("_match"),
            ),
            left.select(
                join_key, named(left_time).alias("_time"), F.struct("*").alias("_left")
            ),
        ]
    )
    partitioned = partition_by_range(timeline, ["_group", "_time"])

    range_window = Window.partitionBy("_group").orderBy(RANGE_ID_COLUMN)
    match_time = F.col("_match")[right_time]
    boundary_matches = (
        partitioned.groupBy("_group", RANGE_ID_COLUMN)
        .agg(
            F.min_by("_match", match_time).alias("_first"),
            F.max_by("_match", match_time).alias("_last"),
        )
        .select(
            "_group",
            RANGE_ID_COLUMN,
            _lag_non_null("_last", range_window).alias("_before"),
            _lead_non_null("_first", range_window).alias("_after"),
        )
    )
    row_window = Window.partitionBy("_group", RANGE_ID_COLUMN).orderBy("_time")
    with_candidates = partitioned.join(
        boundary_matches, ["_group", RANGE_ID_COLUMN]
    ).withColumns(
        {
            "_before": F.coalesce(_lag_non_null("_match", row_window), "_before"),
            "_after": F.coalesce(_lead_non_null("_match", row_window), "_after"),
        }
    )

    time = F.col("_time")
    prev_match = F.col("_before")
    next_match = F.col("_after")
    prev_gap = F.try_subtract(time, prev_match[right_time])
    next_gap = F.try_subtract(next_match[right_time], time)
    nearest = F.when(
        prev_match.isNotNull() & (next_gap.isNull() | (prev_gap <= next_gap)),
        prev_match,
    ).otherwise(next_match)
    matched = with_candidates.filter(F.col("_left").isNotNull()).withColumn(
        "_match", F.when(time.isNotNull(), nearest)
    )
    return matched.select(
        "_left.*",
        *(
            F.col("_match")[name].alias(name + suffix if name in left.columns else name)
            for name in right_columns
        ),
    )
