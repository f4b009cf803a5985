"""Exact, linearly interpolated quantiles.

Spark's ``percentile`` collects every distinct value of a group in a single task. These functions
return the same results without that bottleneck. Values must be finite or null; nulls are ignored.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import named, row_weight
from cellcast.functions.numbers import clip_upper, is_finite
from cellcast.operators.ordering import with_running_total

_BINS_PER_LOG_UNIT = 256
_BINS_PER_REFINEMENT = 8192


def validate_quantile(quantile: float) -> None:
    """Raise ``ValueError`` if the quantile is outside [0, 1]. Jobs call this up front to fail fast."""
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {quantile}")


def exact_quantile(
    df: DataFrame, column: str, quantile: float, weight: str | None = None
) -> float | None:
    """Return an exact quantile of a column, or None if it has no values.

    Each pass builds a histogram with a bounded number of bins and narrows the search to the bin containing
    the target rank, so input rows are never shuffled. Small integers get their own bins and need only one pass.
    """
    validate_quantile(quantile)
    value = F.col("value")
    values_df = df.select(
        named(column).cast("double").alias("value"), row_weight(weight).alias("n")
    )
    in_range = is_finite(value)
    bin_id = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    target_rank = None
    while True:
        histogram = (
            values_df.filter(in_range)
            .groupBy(bin_id.alias("bin"))
            .agg(F.min(value), F.max(value), F.sum("n"))
        )
        bins = sorted(histogram.drop("bin").collect())
        if not bins:
            return None
        bin_mins, bin_maxes, counts = zip(*bins)
        start_ranks = list(accumulate(counts, initial=0))
        if target_rank is None:
            target_rank = quantile * (start_ranks[-1] - 1)
        lower_bin = bisect_right(start_ranks, math.floor(target_rank)) - 1
        upper_bin = bisect_right(start_ranks, math.ceil(target_rank)) - 1
        if lower_bin != upper_bin or bin_mins[lower_bin] == bin_maxes[lower_bin]:
            return bin_maxes[lower_bin] + (
                bin_mins[upper_bin] - bin_maxes[lower_bin]
            ) * (target_rank % 1)
        target_rank -= start_ranks[lower_bin]
        in_range = value.between(bin_mins[lower_bin], bin_maxes[lower_bin])
        bin_id = F.floor(
            (value - bin_mins[lower_bin])
            / (bin_maxes[lower_bin] - bin_mins[lower_bin])
            * _BINS_PER_REFINEMENT
        )


def winsorize(
    df: DataFrame,
    column: str,
    output_col: str,
    quantile: float,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with ``column`` capped at a quantile computed on ``fit_on`` (default: ``df``)."""
    cap = exact_quantile(df if fit_on is None else fit_on, column, quantile)
    return df.withColumn(output_col, clip_upper(named(column), cap))


def grouped_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute named quantiles for any number of groups from each group's distinct values and their counts."""
    ranked = with_running_total(
        counts_df.filter(F.col(value_col).isNotNull()), keys, value_col, weight
    )

    def interpolate(quantile: float) -> Column:
        target_rank = quantile * (F.col("total") - 1)
        lower_value = F.max(
            F.when(F.col("before") <= F.floor(target_rank), F.col(value_col))
        ).cast("double")
        upper_value = F.max(
            F.when(F.col("before") <= F.ceil(target_rank), F.col(value_col))
        ).cast("double")
        return lower_value + (upper_value - lower_value) * F.max(target_rank % 1)

    return ranked.groupBy(*keys).agg(
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
    )
