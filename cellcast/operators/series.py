"""Gap filling and window features for monthly time series.

A series has one row per month, so a window partition holds at most ``MAX_MONTHS`` rows regardless
of event volume. Windows are row-based, so densify the series first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cellcast.functions.columns import explode_range
from cellcast.functions.dates import month_end, month_index, month_start
from cellcast.functions.grid import Grid
from cellcast.functions.numbers import integer_divide

_STATISTICS = {"mean": F.avg, "sum": F.sum, "min": F.min, "max": F.max}


def build_month_spine(keys_df: DataFrame, months: range) -> DataFrame:
    """Repeat each row for every ``month`` (as a month-end date) in a range of month indexes."""
    return keys_df.withColumn("month", explode_range(months)).withColumn(
        "month", month_end(month_start(F.col("month")))
    )


def build_cell_spine(spark: SparkSession, frames: range, grid: Grid) -> DataFrame:
    """Generate one row per ``frame`` and grid cell, in parallel."""
    flat_index = F.col("id")
    cells = spark.range(len(frames) * grid.size)
    frame = (integer_divide(flat_index, grid.size) + frames.start).cast("int")
    return cells.select(frame.alias("frame"), *grid.unravel(flat_index % grid.size))


def densify(
    spine: DataFrame, sparse_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join the measures in ``sparse_df`` onto the spine, filling missing values with 0."""
    measures = [name for name in sparse_df.columns if name not in join_keys]
    return spine.join(sparse_df, list(join_keys), "left").fillna(0, subset=measures)


def fill_gaps(
    sparse_df: DataFrame, series_keys: Sequence[str], months: range
) -> DataFrame:
    """Extend each existing series to every ``month`` in a range, filling the added months with zeros.

    Each row generates the missing months up to the next row, which avoids a join and preserves
    the partitioning for downstream window functions.
    """
    window = series_window(series_keys, "month")
    index = month_index(F.col("month"))
    first_index = F.when(F.lag("month").over(window).isNull(), months.start).otherwise(
        index
    )
    last_index = (
        F.coalesce(month_index(F.lead("month").over(window)), F.lit(months.stop)) - 1
    )
    ranges_df = sparse_df.withColumns(
        {"_own": index, "_months": F.sequence(first_index, last_index)}
    )
    measures = [
        name for name in sparse_df.columns if name not in (*series_keys, "month")
    ]
    values = {
        name: F.when(F.col("_index") == F.col("_own"), F.col(name)).otherwise(0)
        for name in measures
    }
    exploded_df = ranges_df.withColumn("_index", F.explode_outer("_months"))
    return exploded_df.withColumns(
        {"month": month_end(month_start(F.col("_index"))), **values}
    ).select(sparse_df.columns)


def series_window(series_keys: Sequence[str], time_col: str) -> WindowSpec:
    """Return the window shared by all series features, so they need only one shuffle and one sort."""
    return Window.partitionBy(*series_keys).orderBy(time_col)


def with_lags(
    df: DataFrame, window: WindowSpec, columns: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add ``<column>_lag<k>``: the value k periods earlier, or 0 before the series begins."""
    return df.withColumns(
        {
            f"{name}_lag{lag}": F.lag(name, lag, 0).over(window)
            for lag in lags
            for name in columns
        }
    )


def with_rolling(
    df: DataFrame,
    window: WindowSpec,
    statistics: Mapping[str, Sequence[str]],
    periods: int,
) -> DataFrame:
    """Add ``<column>_roll<periods>_<statistic>`` over a window ending at the current row, allowing partial windows."""
    rolling_window = window.rowsBetween(1 - periods, 0)
    return df.withColumns(
        {
            f"{name}_roll{periods}_{statistic}": _STATISTICS[statistic](name).over(
                rolling_window
            )
            for name, column_stats in statistics.items()
            for statistic in column_stats
        }
    )


def with_next_period(
    df: DataFrame, window: WindowSpec, column: str, target_col: str
) -> DataFrame:
    """Add the next period's value as ``target_col`` and drop each series' last period, which has no target."""
    lead_cols = {
        target_col: F.lead(column).over(window),
        "_has_next": F.lead(F.lit(True), 1, False).over(window),
    }
    return df.withColumns(lead_cols).filter("_has_next").drop("_has_next")
