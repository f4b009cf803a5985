"""Equi-join and union helpers, and the central size check for broadcast joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import named

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def fits_broadcast(total_bytes: int) -> bool:
    """Return whether a table of this measured size is within the broadcast limit."""
    return total_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(
    df: DataFrame, rows: int, bytes_per_row: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a DataFrame of at most ``rows`` rows if it fits the limit.

    Larger DataFrames use a sort-merge join, where adaptive query execution handles skewed keys. Pass
    ``bytes_per_row`` for DataFrames with arrays or free text.
    """
    row_bytes = bytes_per_row or 32 + 8 * len(df.columns)
    return F.broadcast(df) if fits_broadcast(rows * row_bytes) else df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal."""
    join_key = F.struct(*map(named, keys))
    return (
        left.withColumn("_key", join_key)
        .join(right.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Partial aggregation reduces hot keys before the shuffle."""
    values = F.struct(*(named(name) for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*map(named, df.columns))


def join_one_to_one(
    features: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join separately stored features and targets one-to-one on ``keys``.

    Evaluating the result fails unless every key occurs exactly once in both DataFrames.
    """
    combined = union_by_name(
        [
            features.withColumn("_feature", F.lit(1)),
            targets.withColumn("_target", F.lit(1)),
        ]
    )
    values = [
        F.max(named(name)).alias(name)
        for name in combined.drop(*keys, "_feature", "_target").columns
    ]
    is_one_to_one = ((F.count("_feature") == 1) & (F.count("_target") == 1)).alias(
        "_paired"
    )
    error_message = F.concat(
        F.lit("Features and targets don't pair up at "), F.to_json(F.struct(*keys))
    )
    joined = combined.groupBy(*keys).agg(is_one_to_one, *values)
    return joined.filter(F.assert_true("_paired", error_message).isNull()).drop(
        "_paired"
    )
