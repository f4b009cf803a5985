"""Allocate an amount measured over a date range to calendar months."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.dates import month_index, month_start


class AttributionRule(StrEnum):
    """Rule for attributing a date range to months."""

    START = "start"
    """The month containing the start date."""

    MONTH_STARTS = "month_starts"
    """Every month whose first day is in the range, or the next month if there is none: 15 March maps to April."""

    OVERLAP = "overlap"
    """Every month that overlaps the range."""

    def months(self, start: Column, end: Column) -> Column:
        """Return the month indexes for a date range. There is always at least one, even if the range is reversed."""
        if self is AttributionRule.START:
            return F.array(month_index(start))
        first = (
            month_index(F.date_sub(start, 1)) + 1
            if self is AttributionRule.MONTH_STARTS
            else month_index(start)
        )
        return F.sequence(first, F.greatest(first, month_index(end)))


def spread_over_months(
    df: DataFrame,
    start_col: str,
    end_col: str,
    amount_col: str,
    rule: AttributionRule = AttributionRule.MONTH_STARTS,
) -> DataFrame:
    """Explode each row by ``month`` (as a month-start date), adding ``n_months`` and an equal ``share`` of the amount.

    Rows with a null start date are dropped.
    """
    # Filter after the explode so Spark doesn't duplicate the date expressions in a pushed-down filter at the scan.
    return (
        df.withColumn("_months", rule.months(F.col(start_col), F.col(end_col)))
        .withColumn("n_months", F.size("_months"))
        .withColumn("_index", F.explode_outer("_months"))
        .filter(F.col("_index").isNotNull())
        .withColumns(
            {
                "month": month_start(F.col("_index")),
                "share": F.col(amount_col) / F.col("n_months"),
            }
        )
        .drop("_months", "_index")
    )
