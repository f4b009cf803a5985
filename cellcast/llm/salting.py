"""Salted joins and aggregations for skewed keys.

Each row is assigned one of 64 salts. A key's value is replicated only for the salts its rows actually use, so rare
keys add no overhead while a hot key is joined across 64 tasks, which adaptive query execution can split further.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _join_salted(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    used_salts = F.expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    replicated_df = lookup_df.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without shuffling a group to one partition.

    ``salt_by`` names a column that varies within a group. Rows with a null key are dropped, as are groups that
    fail ``having``, a condition on aggregates. ``df`` is read twice, so it should be materialized or cheap to compute.
    """
    salted_df = _add_salt(df, salt_by)
    group_filter = (F.lit(True) if having is None else having).alias("_wanted")
    aggregated_df = salted_df.groupBy(*keys).agg(
        _salt_bitmask(),
        group_filter,
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return _join_salted(
        salted_df, aggregated_df.filter("_wanted").drop("_wanted"), keys
    )


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join on ``keys``, salting to handle hot keys in ``skewed_df``, which is read twice."""
    salted_df = _add_salt(skewed_df, salt_by)
    return _join_salted(
        salted_df,
        salted_df.groupBy(*keys).agg(_salt_bitmask()).join(lookup_df, list(keys)),
        keys,
    )
