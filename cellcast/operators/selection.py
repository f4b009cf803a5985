"""Score features against a class label and select the top k.

The input is aggregated once. All later steps operate on one row per feature and class or
category.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import named, row_weight
from cellcast.functions.numbers import round_significant
from cellcast.sources.tables import create_small_df
from cellcast.workspace import checkpoint, checkpoint_with_metrics

# Scores that match to this many significant digits are treated as ties.
_RANK_DIGITS = 9


def _fill_missing_features(scores: DataFrame, features: Sequence[str]) -> DataFrame:
    rows = [(name, i + 1, i) for i, name in enumerate(features)]
    spine = create_small_df(
        scores.sparkSession, rows, "feature string, position int, _at int"
    )
    return spine.join(scores, "_at", "left").drop("_at")


def chi2_scores(
    df: DataFrame, features: Sequence[str], label_col: str, weight: str | None = None
) -> DataFrame:
    """Return ``feature``, ``position``, ``total`` and ``chi2`` for non-negative features.

    The score compares a feature's sum in each class with the sum expected from the class frequency;
    it is null for an all-zero feature. MLlib's chi-square test counts categories instead.
    """
    count = row_weight(weight)
    values = [named(name).cast("double") for name in features]
    class_stats = df.groupBy(label_col).agg(
        F.sum(count).alias("_rows"),
        F.array(*(F.sum(value * count) for value in values)).alias("_sums"),
        F.array(*(F.min(value) for value in values)).alias("_lowest"),
    )
    long_df = class_stats.select(
        "_rows", "_lowest", F.posexplode("_sums").alias("_at", "observed")
    )
    negative_feature_index = F.when(F.col("_lowest")[F.col("_at")] < 0, F.col("_at"))
    long_df, metrics = checkpoint_with_metrics(
        long_df, negative=F.collect_set(negative_feature_index)
    )
    if metrics["negative"]:
        names = ", ".join(features[i] for i in sorted(metrics["negative"]))
        raise ValueError(f"Chi-square needs non-negative features, unlike {names}")

    feature_window = Window.partitionBy("_at")
    expected = F.sum("observed").over(feature_window) * (
        F.col("_rows") / F.sum("_rows").over(feature_window)
    )
    terms = long_df.withColumn(
        "_term", F.try_divide((F.col("observed") - expected) ** 2, expected)
    )
    scores = terms.groupBy("_at").agg(
        F.sum("observed").alias("total"), F.sum("_term").alias("chi2")
    )
    return _fill_missing_features(scores, features).fillna(0.0, subset=["total"])


def mutual_information(
    df: DataFrame,
    categories: Mapping[str, Column],
    label_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return ``feature``, ``position``, ``n_categories`` and the exact ``mutual_info`` with the label, in nats.

    ``categories`` maps each feature to an integer category expression. Null counts as a separate category.
    """
    count = row_weight(weight).alias("n")
    long_df = df.select(
        label_col,
        count,
        F.posexplode(F.array(*categories.values())).alias("_at", "category"),
    )
    joint_df = (
        long_df.groupBy("_at", "category", label_col)
        .agg(F.sum("n").cast("double").alias("n"))
        .repartition("_at")
    )

    def total_by(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy("_at", *keys))

    term = (
        F.col("n")
        / total_by()
        * F.log(F.col("n") * total_by() / (total_by("category") * total_by(label_col)))
    )
    scores = (
        joint_df.withColumn("_term", term)
        .groupBy("_at")
        .agg(
            F.count_distinct(F.struct("category")).cast("int").alias("n_categories"),
            F.greatest(F.sum("_term"), F.lit(0.0)).alias("mutual_info"),
        )
    )
    return _fill_missing_features(scores, list(categories)).fillna(
        0, subset=["n_categories", "mutual_info"]
    )


def _collect_sorted_by_score(scores: DataFrame, score_col: str) -> list[Row]:
    """Collect one row per feature, sorted by descending score (nulls last), then by descending ``position``."""
    sort_key = F.coalesce(
        round_significant(F.col(score_col), _RANK_DIGITS), F.lit(-math.inf)
    )
    return sorted(
        scores.select(sort_key, "position", "feature").collect(), reverse=True
    )


def with_rank(scores: DataFrame, score_col: str) -> DataFrame:
    """Add each feature's 1-based ``rank`` by descending score."""
    scores = checkpoint(scores)
    ranked_features = [
        row.feature for row in _collect_sorted_by_score(scores, score_col)
    ]
    return scores.withColumn(
        "rank", F.array_position(F.lit(ranked_features), F.col("feature")).cast("int")
    )


def select_top_k_features(scores: DataFrame, score_col: str, k: int) -> list[str]:
    """Return the top k feature names in their original order, or all of them if there are at most k."""
    if k < 1:
        raise ValueError(f"At least one feature must be kept, not {k}")
    return [
        row.feature
        for row in sorted(
            _collect_sorted_by_score(scores, score_col)[:k],
            key=lambda row: row.position,
        )
    ]
