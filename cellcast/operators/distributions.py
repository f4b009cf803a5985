"""Distribution statistics for numeric columns: summaries, moments, histograms, density curves and quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import explode_range, named
from cellcast.functions.numbers import is_finite
from cellcast.operators.joins import broadcast_if_small, union_by_name
from cellcast.operators.quantiles import grouped_quantiles
from cellcast.sources.tables import create_small_df
from cellcast.workspace import checkpoint, repartition_by_keys

HISTOGRAM_BINS = 15
DENSITY_POINTS = 200
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_SMALLEST_DENSITY = 1e-12
# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
_KERNEL_REACH = 39


@dataclass(frozen=True)
class NumericDistributions:
    """Finite values of numeric columns from one or more DataFrames, unpivoted to long format.

    Every result has a ``measure`` column with the name of the source column that each row describes.
    Variances are computed in double precision, so the squared values must fit in a double.
    """

    names: Sequence[str]
    values: DataFrame

    @classmethod
    def of(cls, *sources: tuple[DataFrame, Sequence[str]]) -> NumericDistributions:
        """Unpivot and union the given columns of each DataFrame, dropping null, NaN and infinite values."""
        names, unpivoted_dfs = [], []
        for df, columns in sources:
            row_values = F.array(
                *(named(name).cast("double") + 0.0 for name in columns)
            )
            unpivoted = df.select(F.posexplode(row_values).alias("_at", "value"))
            unpivoted_dfs.append(unpivoted.withColumn("_at", F.col("_at") + len(names)))
            names += columns
        return cls(
            names, union_by_name(unpivoted_dfs).filter(is_finite(F.col("value")))
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(list(self.names))[F.col("_at")].alias("measure"), "*"
        ).drop("_at")

    def _for_every_measure(self, df: DataFrame) -> DataFrame:
        spine = create_small_df(
            df.sparkSession, [(i,) for i in range(len(self.names))], "_at int"
        )
        return self._named(spine.join(df, "_at", "left").fillna(0, subset=["n"]))

    def _summary(self, **aggregates: Column) -> DataFrame:
        """Compute ``n``, ``low``, ``high`` and any additional aggregates per measure."""
        aggregates = {
            "n": F.count("*"),
            "low": F.min("value"),
            "high": F.max("value"),
            **aggregates,
        }
        return self.values.groupBy("_at").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    def _counts(self) -> DataFrame:
        return self.values.groupBy("_at", "value").agg(F.count("*").alias("count"))

    def describe(self) -> DataFrame:
        """Return ``n``, ``mean``, sample ``std``, ``min_value``, exact quartiles and ``max_value`` per measure."""
        summary = self._summary(mean=F.avg("value"), std=F.stddev_samp("value"))
        quartiles = grouped_quantiles(
            self._counts(), ["_at"], "value", "count", QUARTILES
        )
        stats = summary.join(quartiles, "_at").withColumnsRenamed(
            {"low": "min_value", "high": "max_value"}
        )
        columns = ["_at", "n", "mean", "std", "min_value", *QUARTILES, "max_value"]
        return self._for_every_measure(stats.select(columns))

    def moments(self) -> DataFrame:
        """Return ``n``, ``mean``, sample ``variance`` and ``std``, and bias-corrected ``skewness`` and excess ``kurtosis``."""
        summary = self._summary(
            mean=F.avg("value"),
            variance=F.var_samp("value"),
            skew=F.skewness("value"),
            excess=F.kurtosis("value"),
        )
        n = F.col("n").cast("double")
        has_variance = F.col("high") > F.col("low")
        skewness = F.col("skew") * F.sqrt(n * (n - 1)) / (n - 2)
        kurtosis = ((n + 1) * F.col("excess") + 6) * (n - 1) / ((n - 2) * (n - 3))
        stats = summary.select(
            "_at",
            "n",
            "mean",
            "variance",
            F.sqrt("variance").alias("std"),
            F.when(n >= 3, F.when(has_variance, skewness).otherwise(0.0)).alias(
                "skewness"
            ),
            F.when(n >= 4, F.when(has_variance, kurtosis).otherwise(0.0)).alias(
                "kurtosis"
            ),
        )
        return self._for_every_measure(stats)

    def histograms(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Return the count ``n`` per equal-width ``bin`` from min to max. The last bin includes its upper edge."""
        pad = F.when(F.col("low") == F.col("high"), 0.5).otherwise(0.0)
        padded = self._summary().select(
            "_at",
            (F.col("low") - pad).alias("low"),
            (F.col("high") + pad).alias("high"),
        )
        bounds = checkpoint(
            padded.withColumn("width", (F.col("high") - F.col("low")) / bins)
        )

        def bin_edge(index: Column | int) -> Column:
            return F.col("low") + index * F.col("width")

        # Compare against the edges instead of dividing by the width, so values on an edge get the correct bin.
        assigned_bin = sum(
            ((F.col("value") >= bin_edge(i)).cast("int") for i in range(1, bins)),
            F.lit(0),
        )
        with_bounds = self.values.join(
            broadcast_if_small(bounds, len(self.names)), "_at"
        )
        counts = with_bounds.groupBy("_at", assigned_bin.alias("bin")).agg(
            F.count("*").alias("n")
        )
        bin_index = F.col("bin")
        spine = bounds.withColumn("bin", explode_range(range(bins))).select(
            "_at",
            "bin",
            bin_edge(bin_index).alias("lower_edge"),
            F.when(bin_index < bins - 1, bin_edge(bin_index + 1))
            .otherwise(F.col("high"))
            .alias("upper_edge"),
        )
        return self._named(
            spine.join(counts, ["_at", "bin"], "left").fillna(0, subset=["n"])
        )

    def density_curves(
        self, n_points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
    ) -> DataFrame:
        """Estimate the Gaussian kernel ``density`` with Scott's bandwidth, and scale it to a histogram (``scaled_count``).

        Each distinct value contributes only to points within the kernel cutoff. Constant measures have no curve.
        """
        summary = self._summary(h=F.stddev_samp("value") * F.pow(F.count("*"), -0.2))
        kde_params = checkpoint(summary.filter(F.col("high") > F.col("low")))
        low = F.col("low")
        span = F.col("high") - F.col("low")
        bandwidth = F.col("h")
        n = F.col("n")
        x = low + F.col("point") * span / (n_points - 1)

        def grid_position(n_bandwidths: int) -> Column:
            return (
                (F.col("value") + n_bandwidths * bandwidth - low)
                / span
                * (n_points - 1)
            )

        first_point = F.greatest(F.lit(0), F.floor(grid_position(-_KERNEL_REACH))).cast(
            "int"
        )
        last_point = F.least(
            F.lit(n_points - 1), F.ceil(grid_position(_KERNEL_REACH))
        ).cast("int")
        distance = (x - F.col("value")) / bandwidth
        kernel_sums = (
            repartition_by_keys(self._counts(), "value")
            .join(broadcast_if_small(kde_params, len(self.names)), "_at")
            .withColumn("point", F.explode(F.sequence(first_point, last_point)))
            .groupBy("_at", "point")
            .agg(F.sum(F.col("count") * F.exp(-distance * distance / 2)).alias("mass"))
        )
        density = F.col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
        curves = (
            kde_params.withColumn("point", explode_range(range(n_points)))
            .join(kernel_sums, ["_at", "point"], "left")
            .withColumn(
                "density", F.when(density >= _SMALLEST_DENSITY, density).otherwise(0.0)
            )
        )
        scaled = F.col("density") * n * span / bins
        return self._named(
            curves.select(
                "_at", "point", x.alias("x"), "density", scaled.alias("scaled_count")
            )
        )

    def approximate_quantiles(
        self, percents: Sequence[int], rank_error: float = 0.001
    ) -> DataFrame:
        """Return ``n`` and a quantile ``estimate`` per ``percent``, with a rank error below ``rank_error``."""
        # Merging per-task sketches loses some accuracy, so use a higher accuracy than requested.
        sketch = F.percentile_approx(
            "value", [percent / 100 for percent in percents], math.ceil(5 / rank_error)
        )
        estimates = self._for_every_measure(self._summary(estimates=sketch))
        exploded = estimates.select(
            "*", F.posexplode(F.lit(list(percents))).alias("_at", "percent")
        )
        return exploded.select(
            "measure",
            "percent",
            "n",
            F.col("estimates")[F.col("_at")].alias("estimate"),
        )


def describe_small_groups(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``NumericDistributions.describe`` statistics in one aggregation, for small groups such as parts of a grid."""
    quartiles = F.percentile(value_col, list(QUARTILES.values()))
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("n"),
        F.avg(value_col).alias("mean"),
        F.when((F.count(value_col) > 1) & (F.min(value_col) == F.max(value_col)), 0.0)
        .otherwise(F.stddev_samp(value_col))
        .alias("std"),
        F.min(value_col).alias("min_value"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max(value_col).alias("max_value"),
    )
