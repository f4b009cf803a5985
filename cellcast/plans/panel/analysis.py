"""Feature selection, correlation analysis and next-month classification for the panel."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import float_columns
from cellcast.functions.levels import settled
from cellcast.operators.classifier import LevelClassifier
from cellcast.operators.joins import union_by_name
from cellcast.operators.kendall import (
    PAIR_KEYS,
    STRONG_TAU_THRESHOLD,
    is_strong,
    kendall_tau,
    pair_counts,
)
from cellcast.operators.selection import select_top_k_features, chi2_scores, with_rank
from cellcast.operators.splits import TEST, TRAIN, filter_split
from cellcast.plans.panel.features import (
    CALENDAR_COLUMNS,
    FEATURES,
    HISTORY_COLUMNS,
    PANEL_KEYS,
    TOTAL_COLUMNS,
    Panel,
)
from cellcast.plans.panel.scaled import ScaledPanel
from cellcast.sources.split_sets import write_splits
from cellcast.sources.tables import create_small_df
from cellcast.workspace import repartition_by_keys

# Counts are heavy-tailed, so the classifier's bins double in width.
_COUNT_EDGES = (0, 1, 2, 4, 8, 16, 32, 64, 128, 256, 512)
_LATITUDE_BANDS = 12


def scaling_report(scaled_panel: ScaledPanel) -> DataFrame:
    """Report each feature's fitted ``mean`` and ``scale`` alongside its ``test_mean`` to detect drift."""
    scaling = scaled_panel.scaling
    rows = [
        (name, i + 1, scaling.n_rows, scaling.means[name], scaling.scales[name])
        for i, name in enumerate(FEATURES)
    ]
    schema = "feature string, position int, n_train long, mean double, scale double"
    train_stats = create_small_df(scaled_panel.panel.spark, rows, schema)
    test_means = filter_split(scaled_panel.panel.rows, TEST).agg(
        *(F.avg(name).alias(name) for name in FEATURES)
    )
    return train_stats.join(
        test_means.unpivot([], FEATURES, "feature", "test_mean"), "feature"
    )


def strong_correlations(
    panel: Panel, threshold: float = STRONG_TAU_THRESHOLD
) -> DataFrame:
    """Return the pairs among the features and label with a strong exact Kendall tau on the training split.

    The cell and calendar columns make every panel row unique, so each group of pairs is first
    aggregated by only the columns it needs. This collapses most of the empty rows.
    """
    train_df = filter_split(panel.rows, TRAIN)
    measures = [*TOTAL_COLUMNS, *HISTORY_COLUMNS, "label"]
    column_order = [*FEATURES, "label"]
    pair_groups = [
        combinations(measures, 2),
        product(["cell_id"], measures),
        product(["cell_id"], CALENDAR_COLUMNS[:1]),
        product(["cell_id"], CALENDAR_COLUMNS[1:]),
        [*product(measures, CALENDAR_COLUMNS), CALENDAR_COLUMNS],
    ]
    contingency_tables = []
    for pair_group in pair_groups:
        pairs = [tuple(sorted(pair, key=column_order.index)) for pair in pair_group]
        value_counts = train_df.groupBy(
            *dict.fromkeys(name for pair in pairs for name in pair)
        ).count()
        value_counts = value_counts.withColumns(
            {name: settled(F.col(name)) for name in float_columns(value_counts)}
        )
        contingency_tables.append(
            pair_counts(
                repartition_by_keys(value_counts, *value_counts.columns),
                pairs,
                weight="count",
            )
        )
    return (
        kendall_tau(union_by_name(contingency_tables), PAIR_KEYS)
        .filter(is_strong(F.col("tau"), threshold))
        .drop("n")
    )


def select_for_forecast(panel: Panel, k: int, output_dir: str) -> DataFrame:
    """Score features against next month's label on the training split, and write both splits with the top k."""
    forecast_df = panel.forecast_set().rows
    scores = chi2_scores(filter_split(forecast_df, TRAIN), FEATURES, "next_label")
    ranked_df = with_rank(scores.drop("total"), "chi2")
    selected_features = select_top_k_features(ranked_df, "chi2", k)
    write_splits(
        forecast_df.select(
            *dict.fromkeys([*PANEL_KEYS, *selected_features, "next_label", "split"])
        ),
        output_dir,
        "selected",
    )
    output_position = F.nullif(
        F.array_position(F.lit(selected_features), F.col("feature")), F.lit(0)
    ).cast("int")
    return ranked_df.withColumns(
        {"selected": output_position.isNotNull(), "output_position": output_position}
    )


def fit_next_month_classifier(forecast: Panel, seed: int = 42) -> LevelClassifier:
    """Fit a classifier for ``next_label`` on the training split of a forecast set."""
    n_cells = forecast.totals.settings.grid.size
    first_test_year = forecast.totals.settings.test_start.year
    bin_edges = dict.fromkeys(FEATURES, _COUNT_EDGES) | {
        "cell_id": [
            n_cells * band / _LATITUDE_BANDS for band in range(1, _LATITUDE_BANDS)
        ],
        "month_num": (3, 6, 9),
        "year": (first_test_year - 3, first_test_year - 2),
    }
    return LevelClassifier.fit(
        filter_split(forecast.rows, TRAIN), bin_edges, "next_label", seed=seed
    )
