"""Standard, min-max and logarithmic scaling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import array_of, named, quoted, sql_number
from cellcast.functions.numbers import unit_interval
from cellcast.sources.files import read_json, write_json

_DOUBLE_BITS = 53
_SUM_BITS = 60


class _Extent(NamedTuple):
    low: float | None
    high: float | None
    n_values: int
    n_rows: int


def _compute_extents(df: DataFrame, columns: Sequence[str]) -> dict[str, _Extent]:
    stats_template = "struct(double(min({0})), double(max({0})), count({0}), count(*))"
    column_stats = df.agg(
        array_of(stats_template.format(quoted(name)) for name in columns)
    ).first()[0]
    return {name: _Extent(*extent) for name, extent in zip(columns, column_stats)}


def _rescale_sql(column: str, offset: float | None, scale: float | None) -> str:
    return f"(({quoted(column)} - {sql_number(offset)}) / {sql_number(scale)})"


def _deterministic_means(
    df: DataFrame, exprs: Sequence[str], n_rows: int
) -> list[Fraction]:
    """Compute the means of SQL expressions with values in [0, 1], independently of summation order.

    Each value is split into fixed-point integer digits small enough to sum as doubles without rounding error.
    """
    bits = _DOUBLE_BITS - n_rows.bit_length()
    scales = [
        2 ** (bits * place) for place in range(1, math.ceil(_SUM_BITS / bits) + 1)
    ]
    digits = [f"rint({{0}} * {scales[0]}D)"]
    digits += [
        f"rint({{0}} * {fine}D) - rint({{0}} * {coarse}D) * {2**bits}D"
        for coarse, fine in pairwise(scales)
    ]
    values_df = df.selectExpr(*(f"{expr} as v{i}" for i, expr in enumerate(exprs)))
    digit_sums = [
        array_of(f"sum({digit.format(name)})" for name in values_df.columns)
        for digit in digits
    ]
    totals = values_df.agg(*digit_sums).first()
    return [
        sum(Fraction(total) / scale for total, scale in zip(parts, scales)) / n_rows
        for parts in zip(*totals)
    ]


@dataclass(frozen=True)
class StandardScaling:
    """Z-score scaling using the population standard deviation. Constant columns use a scale of 1.

    Fitted parameters are bit-for-bit identical regardless of partitioning, so downstream steps
    that compare distances between scaled rows break ties deterministically.
    """

    n_rows: int
    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> StandardScaling:
        """Fit on columns without missing values. Means and scales are None if the input is empty."""
        extents = _compute_extents(df, columns)
        n_rows = extents[columns[0]].n_rows
        if not n_rows:
            return cls(0, dict.fromkeys(columns), dict.fromkeys(columns))
        for name, extent in extents.items():
            if extent.n_values < n_rows or not math.isfinite(extent.high - extent.low):
                raise ValueError(
                    f"Standard scaling needs columns without null, NaN or infinite values, unlike {name}"
                )
        ranges = {name: (extent.low, extent.high) for name, extent in extents.items()}
        scaled_exprs = [
            _rescale_sql(name, low, (high - low) or 1.0)
            for name, (low, high) in ranges.items()
        ]
        moments = _deterministic_means(
            df, [*scaled_exprs, *(f"{expr} * {expr}" for expr in scaled_exprs)], n_rows
        )

        means, scales = {}, {}
        for (name, (low, high)), mean, mean_square in zip(
            ranges.items(), moments, moments[len(scaled_exprs) :]
        ):
            means[name] = low + (high - low) * float(mean)
            scales[name] = (high - low) * math.sqrt(
                max(mean_square - mean**2, 0)
            ) or 1.0
        return cls(n_rows, means, scales)

    def scaled(self, prefix: str = "z_") -> list[Column]:
        """Return one z-score column per fitted column."""
        return [
            F.expr(
                f"{_rescale_sql(name, mean, self.scales[name])} as {quoted(prefix + name)}"
            )
            for name, mean in self.means.items()
        ]

    def save(
        self, spark: SparkSession, folder: str, file_name: str = "scaling.json"
    ) -> None:
        """Save the fitted parameters as JSON for reuse in later runs."""
        write_json(spark, folder, file_name, asdict(self))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, file_name: str = "scaling.json"
    ) -> StandardScaling:
        """Load fitted parameters from JSON."""
        return cls(**read_json(spark, folder, file_name))


def min_max_scale(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Scale columns to [0, 1] by their global min and max. ``output_cols`` maps input names to output names."""
    extents = _compute_extents(df, list(output_cols))

    def scale_column(name: str) -> Column:
        low, high = (
            F.lit(bound).cast("double")
            for bound in (extents[name].low, extents[name].high)
        )
        return unit_interval(named(name), low, high)

    return df.withColumns(
        {output_col: scale_column(name) for name, output_col in output_cols.items()}
    )


def log_scale(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Log-transform columns, then apply ``min_max_scale``. Non-positive values become null."""
    log_cols = {
        output_col: F.when(named(name) > 0, F.log(named(name)))
        for name, output_col in output_cols.items()
    }
    return min_max_scale(
        df.withColumns(log_cols), {output_col: output_col for output_col in log_cols}
    )
