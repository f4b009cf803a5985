"""Rank the stencil features on the training split and apply the selection to both splits."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.kendall import is_strong, kendall_matrix
from cellcast.operators.pca import Components
from cellcast.operators.selection import (
    select_top_k_features,
    chi2_scores,
    mutual_information,
)
from cellcast.operators.splits import SPLITS, TEST, TRAIN, union_splits
from cellcast.plans.stencil.training import (
    COVARIATES,
    FEATURES,
    NEIGHBOURHOOD,
    ROW_KEY,
    StencilSet,
    unscale_level,
    read_exported,
)
from cellcast.reporting import log_table
from cellcast.sources.split_sets import write_splits
from cellcast.workspace import checkpoint, run_concurrently, materialize_as_parquet

log = logging.getLogger(__name__)

CHI2_TOP_K = 5
MUTUAL_INFO_TOP_K = 10
COVARIATE_BINS = 15


def compute_feature_correlations(patterns: DataFrame) -> DataFrame:
    """Compute pairwise Kendall's tau for all features and the target, flagging ``strong`` pairs."""
    return kendall_matrix(patterns, [*FEATURES, "target"], weight="n").withColumn(
        "strong", is_strong(F.col("tau"))
    )


def chi2(patterns: DataFrame) -> DataFrame:
    """Compute chi-square scores for the five neighbourhood features."""
    return chi2_scores(patterns, NEIGHBOURHOOD, "next_level", weight="n")


def mutual_info(patterns: DataFrame) -> DataFrame:
    """Compute each feature's mutual information with the target, using equal-width bins for the covariates."""
    levels = {name: unscale_level(name) for name in NEIGHBOURHOOD}
    bins = {
        name: F.when(
            F.col(name).isNotNull(),
            F.least(F.floor(F.col(name) * COVARIATE_BINS), F.lit(COVARIATE_BINS - 1)),
        )
        for name in COVARIATES
    }
    return mutual_information(patterns, levels | bins, "next_level", weight="n")


@dataclass(frozen=True)
class FeatureRanking:
    """Per-feature ``scores``, plus both splits restricted to the features selected by each method."""

    scores: DataFrame
    by_chi2: DataFrame
    by_mutual_info: DataFrame


def rank_exported(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    chi2_keep: int = CHI2_TOP_K,
    mutual_info_keep: int = MUTUAL_INFO_TOP_K,
) -> FeatureRanking:
    """Rank the features exported to ``input_dir`` and write ``<output_dir>/by_chi2`` and ``by_mutual_info``."""

    def load_split(split: str) -> DataFrame:
        return materialize_as_parquet(read_exported(spark, input_dir, split), split)

    train, test = run_concurrently(
        spark, lambda: load_split(TRAIN), lambda: load_split(TEST)
    )
    pattern_counts = train.groupBy(*FEATURES, "target").agg(F.count("*").alias("n"))
    patterns = checkpoint(
        pattern_counts.withColumn("next_level", unscale_level("target"))
    )

    def compute_target_correlations() -> DataFrame:
        matrix = checkpoint(compute_feature_correlations(patterns))
        log_table(
            log,
            "Strongly correlated pairs",
            matrix.filter("strong and column_a < column_b"),
        )
        target_pairs = matrix.filter(F.col("column_b") == "target")
        return target_pairs.select(
            F.col("column_a").alias("feature"),
            F.col("tau").alias("tau_target"),
            "strong",
        )

    def select_and_write(
        scores: DataFrame, score_col: str, k: int, flag_col: str
    ) -> tuple[DataFrame, DataFrame]:
        scores = checkpoint(scores)
        selected = select_top_k_features(scores, score_col, k)
        df = write_splits(
            union_splits(train, test).select(*ROW_KEY, *selected, "target", "split"),
            output_dir,
            f"by_{score_col}",
        )
        return (
            scores.select(
                "feature",
                "position",
                score_col,
                F.col("feature").isin(selected).alias(flag_col),
            ),
            df,
        )

    correlations, (chi2_df, by_chi2), (mutual_info_df, by_mutual_info) = (
        run_concurrently(
            spark,
            compute_target_correlations,
            lambda: select_and_write(
                chi2(patterns), "chi2", chi2_keep, "chi2_selected"
            ),
            lambda: select_and_write(
                mutual_info(patterns), "mutual_info", mutual_info_keep, "mi_selected"
            ),
        )
    )
    scores = (
        mutual_info_df.join(correlations, "feature")
        .join(chi2_df.drop("position"), "feature", "left")
        .fillna(False, subset=["chi2_selected"])
        .select(
            "feature",
            "position",
            "tau_target",
            "strong",
            "chi2",
            "chi2_selected",
            "mutual_info",
            "mi_selected",
        )
    )
    return FeatureRanking(scores, by_chi2, by_mutual_info)


def reduce_features(stencil: StencilSet, output_dir: str) -> Components:
    """Fit PCA on the training split, filling null covariates with 0, and write ``<output_dir>/scores``."""
    train = stencil.patterns(stencil.frames_of(TRAIN)).fillna(0)
    components = Components.fit(train, FEATURES, len(FEATURES), weight="n")
    df = union_splits(
        *(stencil.rows(stencil.frames_of(split)).fillna(0) for split in SPLITS)
    )
    write_splits(
        components.project(df, [*ROW_KEY, "target", "split"]), output_dir, "scores"
    )
    components.save(train.sparkSession, output_dir)
    return components
