"""Build the labelled feature panel: one row per month and grid cell, with lags and rolling statistics.

Only the first step scans the events. Later steps scale with the number of cells and months.
Most cells have no events; their zero-filled rows are generated on demand and bypass all
shuffles and window functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.dates import month_end, month_index
from cellcast.functions.grid import WORLD, Grid
from cellcast.functions.levels import (
    LABEL_EDGES,
    bucketize,
    validate_bin_edges,
    settled,
)
from cellcast.operators.joins import broadcast_if_small
from cellcast.operators.quantiles import validate_quantile
from cellcast.operators.series import (
    series_window,
    densify,
    build_month_spine,
    fill_gaps,
    with_lags,
    with_next_period,
    with_rolling,
)
from cellcast.operators.splits import TEST_START, TRAIN, split_by_date
from cellcast.plans.events.cleaning import (
    CAP_QUANTILE,
    REQUIRED_COLUMNS,
    capped_deaths,
    clean,
    compute_death_cap,
    build_event_counts,
)
from cellcast.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    repartition_by_keys,
)

PANEL_KEYS = ["month", "cell_id"]
LAGS = (1, 3, 6)
ROLLING_MONTHS = 3
ROLLING_STATISTICS = {"deaths": ("mean", "sum"), "events": ("mean",)}

TOTAL_COLUMNS = ["deaths", "events", "deaths_civilians"]
POSITION_COLUMNS = ["lat_mean", "lon_mean"]
HISTORY_COLUMNS = [
    *(f"{name}_lag{lag}" for lag in LAGS for name in ROLLING_STATISTICS),
    *(
        f"{name}_roll{ROLLING_MONTHS}_{statistic}"
        for name, statistics in ROLLING_STATISTICS.items()
        for statistic in statistics
    ),
]
CALENDAR_COLUMNS = ["month_num", "year"]

COLUMNS = [
    *PANEL_KEYS,
    *TOTAL_COLUMNS,
    *POSITION_COLUMNS,
    "label",
    *HISTORY_COLUMNS,
    *CALENDAR_COLUMNS,
]
FEATURES = ["cell_id", *TOTAL_COLUMNS, *HISTORY_COLUMNS, *CALENDAR_COLUMNS]


@dataclass(frozen=True)
class PanelSettings:
    """Panel configuration. The outlier cap uses all events unless ``cap_from_train`` excludes the test period."""

    grid: Grid = WORLD
    cap_quantile: float = CAP_QUANTILE
    label_edges: tuple[float, ...] = LABEL_EDGES
    test_start: date = TEST_START
    cap_from_train: bool = False

    def __post_init__(self) -> None:
        validate_quantile(self.cap_quantile)
        validate_bin_edges(self.label_edges)

    def label_and_split(self) -> dict[str, Column]:
        """Return ``withColumns`` expressions for ``label`` (from same-month deaths) and ``split`` (from the month)."""
        return {
            "label": bucketize(settled(F.col("deaths")), self.label_edges),
            "split": split_by_date(F.col("month"), self.test_start),
        }


@dataclass(frozen=True)
class MonthlyTotals:
    """Cleaned events aggregated by ``month`` (the month end of their start date) and ``cell_id``.

    ``max_rows`` is an upper bound on the size of ``rows``; ``months`` spans the first to the last month index.
    """

    rows: DataFrame
    max_rows: int
    n_events: int
    months: range
    settings: PanelSettings

    @classmethod
    def build(
        cls, raw_events: DataFrame, settings: PanelSettings = PanelSettings()
    ) -> MonthlyTotals:
        """Clean, cap and aggregate raw events in a single scan."""
        cell_id = settings.grid.cell_id(F.col("latitude"), F.col("longitude")).alias(
            "cell_id"
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("deaths_civilians", "latitude", "longitude")
        ]
        month_idx = month_index(F.col("month"))
        event_counts, metrics = checkpoint_with_metrics(
            build_event_counts(
                clean(raw_events, REQUIRED_COLUMNS),
                [month_end(F.col("date_start")).alias("month"), cell_id],
                *sum_exprs,
            ),
            rows=F.count("*"),
            events=F.sum("events"),
            first=F.min(month_idx),
            last=F.max(month_idx),
        )
        is_train = split_by_date(F.col("month"), settings.test_start) == TRAIN
        cap = compute_death_cap(
            event_counts.filter(is_train) if settings.cap_from_train else event_counts,
            settings.cap_quantile,
        )
        totals_df = (
            repartition_by_keys(event_counts, "cell_id")
            .groupBy(PANEL_KEYS)
            .agg(
                capped_deaths(cap).alias("deaths"),
                F.sum("events").alias("events"),
                F.sum("deaths_civilians").alias("deaths_civilians"),
                (F.sum("latitude") / F.sum("events")).alias("lat_mean"),
                (F.sum("longitude") / F.sum("events")).alias("lon_mean"),
            )
        )
        months = (
            range(metrics["first"], metrics["last"] + 1)
            if metrics["rows"]
            else range(0)
        )
        return cls(
            totals_df,
            min(metrics["rows"], len(months) * settings.grid.size),
            metrics["events"] or 0,
            months,
            settings,
        )

    def all_cells(self) -> DataFrame:
        """Return every ``cell_id`` in the grid."""
        return self.rows.sparkSession.range(self.settings.grid.size).select(
            F.col("id").cast("int").alias("cell_id")
        )

    def idle_cells(self) -> DataFrame:
        """Return the ``cell_id`` of every cell with no events in any month."""
        active_cells = broadcast_if_small(
            self.rows.select("cell_id").distinct(),
            min(self.max_rows, self.settings.grid.size),
        )
        return self.all_cells().join(active_cells, "cell_id", "left_anti")

    def dense(self) -> DataFrame:
        """Return one row per cell and month over the full month range, zero-filled where there are no events."""
        spine = build_month_spine(self.all_cells(), self.months)
        return densify(spine, broadcast_if_small(self.rows, self.max_rows), PANEL_KEYS)


@dataclass(frozen=True)
class Panel:
    """Panel rows (``COLUMNS`` and ``split``) for cells with any events (``active``) and cells with none (``idle``).

    The label is derived from same-month deaths, which are also a feature. Use ``forecast_set``
    for predictive models to avoid target leakage.
    """

    active: DataFrame
    idle: DataFrame
    totals: MonthlyTotals

    @classmethod
    def build(
        cls, raw_events: DataFrame, settings: PanelSettings = PanelSettings()
    ) -> Panel:
        """Build the panel from raw events."""
        totals = MonthlyTotals.build(raw_events, settings)

        def finalize_columns(df: DataFrame) -> DataFrame:
            calendar_columns = {"month_num": F.month("month"), "year": F.year("month")}
            return df.withColumns(calendar_columns | settings.label_and_split()).select(
                *COLUMNS, "split"
            )

        window = series_window(["cell_id"], "month")
        active = finalize_columns(
            fill_gaps(totals.rows, ["cell_id"], totals.months)
            .transform(with_lags, window, list(ROLLING_STATISTICS), LAGS)
            .transform(with_rolling, window, ROLLING_STATISTICS, ROLLING_MONTHS)
        )
        checkpoint_jobs = (
            partial(checkpoint, df) for df in (active, totals.idle_cells())
        )
        active, idle_cells = run_concurrently(raw_events.sparkSession, *checkpoint_jobs)
        idle_spine = build_month_spine(idle_cells, totals.months)
        zero_columns = {
            name: F.lit(0).cast(active.schema[name].dataType)
            for name in [*TOTAL_COLUMNS, *POSITION_COLUMNS, *HISTORY_COLUMNS]
        }
        return cls(
            active, finalize_columns(idle_spine.withColumns(zero_columns)), totals
        )

    @property
    def spark(self) -> SparkSession:
        return self.active.sparkSession

    @property
    def rows(self) -> DataFrame:
        """The union of the active and idle rows."""
        return self.active.unionByName(self.idle)

    def forecast_set(self, measure: str = "label") -> Panel:
        """Add ``next_<measure>`` and drop each split's last month so test data cannot leak into training rows."""
        test_start = self.totals.settings.test_start
        month_idx = month_index(F.col("month"))
        has_next_month = (month_idx + 1 != month_index(F.lit(test_start))) & (
            month_idx + 1 != self.totals.months.stop
        )
        return Panel(
            with_next_period(
                self.active,
                series_window(["cell_id", "split"], "month"),
                measure,
                f"next_{measure}",
            ),
            self.idle.filter(has_next_month).withColumn(
                f"next_{measure}", F.col(measure)
            ),
            self.totals,
        )

    def labelled_by_next_month(self) -> Panel:
        """Return the forecast set with next month's class as its ``label``."""
        forecast = self.forecast_set()
        subsets = (forecast.active, forecast.idle)
        return Panel(
            *(
                df.withColumn("label", F.col("next_label")).drop("next_label")
                for df in subsets
            ),
            self.totals,
        )
