"""Stencil jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.selection import with_rank
from cellcast.operators.splits import TRAIN
from cellcast.plans.covariates.grids import load_covariate_cells, normalized
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.heatmap.series import HeatmapSeries
from cellcast.plans.stencil import forecast, patterns, ranking
from cellcast.plans.stencil.training import FOCUS_CELL, StencilSet
from cellcast.workspace import run_concurrently, scratch_path


def _series(spark: SparkSession, data_dir: str) -> HeatmapSeries:
    return HeatmapSeries.build(read_raw_events(spark, data_dir))


def _train_patterns(stencil: StencilSet) -> DataFrame:
    return stencil.patterns(stencil.frames_of(TRAIN))


def stencil_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test sets for all cells and return the rows with at least one non-zero level."""
    stencil = StencilSet.from_folder(spark, data_dir)
    stencil.export(scratch_path(spark, "stencil"))
    return stencil.busy_rows()


def focus_cell_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training series for a single-cell model of ``FOCUS_CELL``."""
    return StencilSet.from_folder(spark, data_dir).export_cell(
        *FOCUS_CELL, scratch_path(spark, "stencil")
    )


def stencil_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of the exported datasets by rank correlation, chi-square and mutual information."""
    export_dir = scratch_path(spark, "stencil")
    StencilSet.from_folder(spark, data_dir).export(export_dir)
    return ranking.rank_exported(spark, export_dir, export_dir).scores


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations of the stencil features and target, and flag strongly correlated pairs."""
    return ranking.compute_feature_correlations(
        _train_patterns(StencilSet.from_folder(spark, data_dir))
    )


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the five neighbourhood features by chi-square against the next level."""
    scores = ranking.chi2(_train_patterns(StencilSet.build(_series(spark, data_dir))))
    return with_rank(scores, "chi2").drop("position")


def mutual_info_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all seven features by mutual information with the next level."""
    scores = ranking.mutual_info(
        _train_patterns(StencilSet.from_folder(spark, data_dir))
    )
    return with_rank(scores, "mutual_info").drop("position")


def stencil_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the seven features, write the projected datasets and return the loadings."""
    return ranking.reduce_features(
        StencilSet.from_folder(spark, data_dir), scratch_path(spark, "stencil")
    ).table(spark)


def wide_stencil_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the 5 x 5 neighbourhood around each cell."""
    return patterns.wide_stencil(_series(spark, data_dir))


def neighbour_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each cell's level against those of its four neighbours."""
    return patterns.neighbour_contingency_tables(_series(spark, data_dir))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count level transitions between consecutive frames as a baseline for evaluating forecasts."""
    return patterns.count_level_transitions(_series(spark, data_dir))


def covariate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rank correlations of severity with GDP and population density."""
    series, covariate_cells = run_concurrently(
        spark,
        lambda: _series(spark, data_dir),
        lambda: normalized(load_covariate_cells(spark, data_dir)),
    )
    return patterns.covariate_correlations(series, covariate_cells)


def next_period_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier for each cell's next level, then score the test period."""
    stencil = StencilSet.from_folder(spark, data_dir)
    model = forecast.fit(stencil, stencil.frames_of(TRAIN))
    model.save(spark, scratch_path(spark, "model"))
    return forecast.score_test_period(stencil, model)


def forecast_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the heatmap for the month after the data ends."""
    return forecast.forecast_next_month(
        StencilSet.from_folder(spark, data_dir), scratch_path(spark, "forecast")
    )
