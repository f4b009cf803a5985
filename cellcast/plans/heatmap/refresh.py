"""A heat map partitioned by month and refreshed incrementally when events are revised."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.grid import WORLD, Grid
from cellcast.plans.events.store import merge_latest_revisions, get_latest_revisions
from cellcast.plans.heatmap.severity import MAP_KEY, heatmap, monthly_shares
from cellcast.sources.snapshots import SnapshotTable
from cellcast.workspace import repartition_by_keys

_LONGEST_MONTH = timedelta(days=31)


def may_overlap_months(months: Iterable[date]) -> Column:
    """Build a predicate matching every raw event attributed to any of ``months``, with few false positives.

    It only compares the unparsed dates, which allows predicate pushdown and file skipping.
    """
    month_ranges: list[list[date]] = []
    for month in sorted(months):
        if month_ranges and month - month_ranges[-1][1] <= _LONGEST_MONTH:
            month_ranges[-1][1] = month
        else:
            month_ranges.append([month, month])
    predicates = (
        f"date_start < '{last + timedelta(days=1)}' "
        f"and (date_start >= '{first - _LONGEST_MONTH}' or date_end >= '{first}')"
        for first, last in month_ranges
    )
    return F.expr(" or ".join(predicates) or "false")


class StoredHeatmap:
    """A heat map with one partition per month."""

    def __init__(self, spark: SparkSession, path: str, grid: Grid = WORLD):
        self.table = SnapshotTable(spark, path, F.col("month"))
        self.grid = grid

    def rebuild(self, events: DataFrame) -> None:
        """Compute the full heat map from ``events`` and overwrite the table."""
        self.table.replace(
            repartition_by_keys(heatmap(events, self.grid), "month"),
            emptied=self.table.folders(),
        )

    def _affected_months(
        self, events: DataFrame, latest_revisions: DataFrame
    ) -> list[date]:
        """Return the months in which revisions change the death shares; edits to names or notes have no effect."""

        def get_signed_shares(versions: DataFrame, sign: int) -> DataFrame:
            return monthly_shares(versions, self.grid).select(
                *MAP_KEY, "share", F.lit(sign).alias("sign")
            )

        old_df = events.join(latest_revisions, "event_id", "left_semi")
        new_df = latest_revisions.filter("not withdrawn")
        changes = get_signed_shares(old_df, -1).union(get_signed_shares(new_df, 1))
        net_changes = changes.groupBy(*MAP_KEY, "share").agg(F.sum("sign").alias("net"))
        return (
            net_changes.filter(F.col("net") != 0).agg(F.collect_set("month")).first()[0]
        )

    def refresh(self, events: DataFrame, revisions: DataFrame) -> DataFrame:
        """Apply ``revisions`` to the stored heat map of ``events`` and return the changed cells.

        Affected months are recomputed from the overlapping events rather than patched with deltas, so a
        repeated or resumed refresh can't double-count.
        """
        latest_revisions = get_latest_revisions(revisions, events.columns)
        months = self._affected_months(events, latest_revisions)
        partitions = {month.isoformat() for month in months}
        old_df = self.table.read(partitions)
        overlapping_events = merge_latest_revisions(events, latest_revisions).filter(
            may_overlap_months(months)
        )
        recomputed_df = heatmap(overlapping_events, self.grid).filter(
            F.col("month").isin(months)
        )
        self.table.replace(
            repartition_by_keys(recomputed_df, "month"), emptied=partitions
        )
        return diff_heatmaps(old_df, self.table.read(partitions))


def diff_heatmaps(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the cells whose deaths differ between two heat maps, with the old and new deaths and levels."""

    def prefix_metrics(cells: DataFrame, prefix: str) -> DataFrame:
        return cells.withColumnsRenamed(
            {"deaths": f"{prefix}_deaths", "level": f"{prefix}_level"}
        )

    joined_df = (
        prefix_metrics(old_df, "old")
        .join(prefix_metrics(new_df, "new"), list(MAP_KEY), "full")
        .fillna(0)
    )
    changed_df = joined_df.filter(F.col("old_deaths") != F.col("new_deaths"))
    return changed_df.select(
        *MAP_KEY, "old_deaths", "new_deaths", "old_level", "new_level"
    )
