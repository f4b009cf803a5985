"""Scaling, class balancing, PCA and feature selection steps, mostly on the census data with its two income classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.operators.balancing import Smote, undersample
from cellcast.operators.cleaning import non_finite_to_null
from cellcast.operators.pca import Components
from cellcast.operators.scaling import StandardScaling, log_scale, min_max_scale
from cellcast.operators.selection import select_top_k_features
from cellcast.operators.splits import TRAIN
from cellcast.plans.profiling.census import census_records
from cellcast.plans.stencil.ranking import mutual_info
from cellcast.plans.stencil.training import ROW_KEY, StencilSet

NUMERIC_COLUMNS = ["age", "education_num", "capital_gain", "hours_per_week"]
Z_SCORE_COLUMNS = [f"z_{name}" for name in NUMERIC_COLUMNS]
NUM_TOP_STENCIL_FEATURES = 3


def _load_census_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return non_finite_to_null(
        census_records(spark, data_dir).select("record_id", "income", *NUMERIC_COLUMNS)
    )


def census_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric columns of complete census records to z-scores."""
    complete = _load_census_features(spark, data_dir).dropna()
    return complete.select(
        "record_id", "income", *StandardScaling.fit(complete, NUMERIC_COLUMNS).scaled()
    )


def census_unit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale age and weekly hours to [0, 1]."""
    output_cols = {"age": "age_norm", "hours_per_week": "hours_norm"}
    return min_max_scale(_load_census_features(spark, data_dir), output_cols).select(
        "record_id", *output_cols.values()
    )


def census_log_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale capital gains to [0, 1], returning null for records with no gain."""
    return log_scale(
        _load_census_features(spark, data_dir), {"capital_gain": "gain_log"}
    ).select("record_id", "gain_log")


def census_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete record onto the first two principal components."""
    scaled = census_z_scores(spark, data_dir)
    return Components.fit(scaled, Z_SCORE_COLUMNS, 2).project(scaled, ["record_id"])


def census_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the complete records with SMOTE to balance the income classes."""
    return Smote.fit(
        census_z_scores(spark, data_dir), ["record_id"], Z_SCORE_COLUMNS, "income"
    ).balanced()


def census_undersampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the complete records of each income class to the size of the minority class."""
    return undersample(
        _load_census_features(spark, data_dir).dropna(), ["record_id"], "income"
    )


def best_stencil_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the top three features by mutual information for the active stencil rows of both splits."""
    stencil = StencilSet.from_folder(spark, data_dir)
    scores = mutual_info(stencil.patterns(stencil.frames_of(TRAIN)))
    selected = select_top_k_features(scores, "mutual_info", NUM_TOP_STENCIL_FEATURES)
    return stencil.busy_rows().unpivot(
        [*ROW_KEY, "split"], selected, "feature", "value"
    )
