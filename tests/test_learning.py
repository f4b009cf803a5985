"""Tests for scaling, PCA, nearest neighbours, class balancing, embedding and classification on small synthetic data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cellcast.operators.balancing import Smote, balance_classes, undersample
from cellcast.operators.classifier import PROBABILITY_COLUMNS, LevelClassifier
from cellcast.operators.scaling import StandardScaling, log_scale, min_max_scale
from cellcast.plans.steps import learning
from tests import brute_force
from tests.support import rows, run_named_statement, table


def frame(spark, matrix, **extra_columns):
    """Return a DataFrame of ``id``, matrix columns ``f0``, ``f1``, ... and extra columns, plus the feature names."""
    features = {f"f{i}": column for i, column in enumerate(matrix.T)}
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), **features, **extra_columns})
    ), list(features)


def test_saved_standard_scaling_applies_to_new_data(spark, tmp_path):
    StandardScaling.fit(
        table(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "a int, b double"), ["a", "b"]
    ).save(spark, str(tmp_path))
    scaled_df = table(spark, [(4, 2.1)], "a int, b double").select(
        StandardScaling.load(spark, str(tmp_path)).scaled()
    )
    assert scaled_df.first().asDict() == pytest.approx({"z_a": 2.449490, "z_b": 2.0})


def test_standard_scaling_is_precise_and_independent_of_partitioning(spark):
    matrix = np.random.default_rng(0).pareto(1.5, (5000, 2)) + [0, 1e6]
    df, features = frame(spark, matrix)
    scaler = StandardScaling.fit(df, features)
    assert scaler == StandardScaling.fit(df.repartition(7, "f1"), features)
    assert list(scaler.means.values()) == pytest.approx(matrix.mean(axis=0), rel=1e-13)
    assert list(scaler.scales.values()) == pytest.approx(matrix.std(axis=0), rel=1e-12)


def test_min_max_and_log_scaling(spark):
    df = table(
        spark,
        [(2.0, 7, 0), (None, 7, 1), (4.0, None, 10), (6.0, 7, 100)],
        "a double, same int, c int",
    )
    scaled_df = log_scale(min_max_scale(df, {"a": "a", "same": "same"}), {"c": "c"})
    assert [tuple(row) for row in scaled_df.collect()] == [
        (0, 0, None),
        (None, 0, 0),
        (0.5, None, 0.5),
        (1, 0, 1),
    ]


@pytest.fixture
def classes(spark):
    matrix = np.random.default_rng(3).normal(size=(2043, 3))
    return matrix, *frame(
        spark,
        matrix,
        label=np.repeat(["big", "small", "pair", "single"], [2000, 40, 2, 1]),
    )


def test_smote_interpolates_between_nearest_neighbours_of_same_class(classes):
    matrix, df, features = classes
    balanced_pdf = (
        Smote.fit(df, ["id"], features, "label")
        .balanced()
        .toPandas()
        .sort_values(["label", "draw_no", "id"], ignore_index=True)
    )
    assert set(balanced_pdf["label"].value_counts()) == {2000}
    assert sorted(balanced_pdf.loc[~balanced_pdf["is_synthetic"], "id"]) == list(
        range(2043)
    )
    assert not balanced_pdf.duplicated(["id", "draw_no"]).any()
    assert (
        balanced_pdf.loc[balanced_pdf["label"] == "single", features].to_numpy()
        == matrix[-1]
    ).all()

    synthetic_pdf = balanced_pdf[
        balanced_pdf["is_synthetic"] & (balanced_pdf["label"] == "small")
    ]
    source_ids = synthetic_pdf["id"].to_numpy()
    neighbour_ids = synthetic_pdf["partner_id"].to_numpy(int)
    knn_ids = (
        brute_force.pairwise_distances(matrix[source_ids], matrix[2000:2040]).argsort(
            axis=1
        )[:, 1:6]
        + 2000
    )
    assert (knn_ids == neighbour_ids[:, None]).any(axis=1).all()
    assert (knn_ids == neighbour_ids[:, None]).mean(axis=0) == pytest.approx(
        0.2, abs=0.04
    )
    weights = (synthetic_pdf[features].to_numpy() - matrix[source_ids]) / (
        matrix[neighbour_ids] - matrix[source_ids]
    )
    np.testing.assert_allclose(weights, weights[:, [0, 0, 0]], atol=1e-9)
    np.testing.assert_allclose(
        np.sort(weights[:, 0]), np.linspace(0, 1, len(synthetic_pdf)), atol=0.04
    )
    assert len(set(source_ids)) == 40

    repartitioned_pdf = (
        Smote.fit(df.repartition(5, "f0"), ["id"], features, "label")
        .balanced()
        .toPandas()
    )
    assert repartitioned_pdf.sort_values(
        ["label", "draw_no", "id"], ignore_index=True
    ).equals(balanced_pdf)


def test_undersampling_is_exact_uniform_and_deterministic(spark):
    df = spark.range(20_400).withColumn("label", (F.col("id") >= 20_000).cast("int"))
    sample = rows(
        undersample(df, ["id"], "label").select("label", "draw_no", "class_size", "id")
    )
    assert [row[:3] for row in sample] == [
        (label, n, size)
        for label, size in [(0, 20_000), (1, 400)]
        for n in range(1, 401)
    ]
    assert len({row[3] for row in sample}) == 800
    np.testing.assert_allclose(
        sorted(row[3] for row in sample[:400]), np.linspace(0, 20_000, 400), atol=1700
    )
    assert (
        rows(
            undersample(df.repartition(3), ["id"], "label").select(
                "label", "draw_no", "class_size", "id"
            )
        )
        == sample
    )


def test_unknown_balancing_method_returns_input_unchanged(classes):
    _, df, features = classes
    assert balance_classes(df, "other", ["id"], features, "label") is df


def test_reloaded_classifier_predicts_expected_probabilities(spark, tmp_path):
    train_df = table(
        spark,
        [(None, 0, 900), (None, 1, 100), (0.0, 1, 500), (0.0, 2, 500), (1.0, 2, 800)],
        "x double, y int, n long",
    )
    LevelClassifier.fit(
        train_df, {"x": [-1, 0, 0.1, 0.2, 0.3, 0.4, 0.5]}, "y", weight="n"
    ).save(spark, str(tmp_path))
    predictions_df = LevelClassifier.load(spark, str(tmp_path)).predict(
        train_df.select("x").distinct(), "predicted"
    )
    assert predictions_df.columns == ["x", "predicted", *PROBABILITY_COLUMNS]
    expected = [(1, 0, 0.5, 0.5, 0), (2, 0, 0, 1, 0), (0, 0.9, 0.1, 0, 0)]
    np.testing.assert_allclose(
        [row[1:] for row in rows(predictions_df)], expected, atol=1e-4
    )


def test_census_pca_and_class_balancing(spark, awkward_dir):
    scaled_pdf = run_named_statement("census_z_scores", awkward_dir).to_pandas()
    class_sizes = scaled_pdf["income"].value_counts()
    assert set(
        learning.census_oversampled(spark, awkward_dir)
        .toPandas()["income"]
        .value_counts()
    ) == {class_sizes.max()}
    assert set(
        learning.census_undersampled(spark, awkward_dir)
        .toPandas()["income"]
        .value_counts()
    ) == {class_sizes.min()}
    scores_pdf = learning.census_components(spark, awkward_dir).toPandas()[
        ["pc1", "pc2"]
    ]
    top_eigenvalues = np.linalg.eigvalsh(scaled_pdf[learning.Z_SCORE_COLUMNS].cov())[
        ::-1
    ][:2]
    np.testing.assert_allclose(scores_pdf.cov(), np.diag(top_eigenvalues), atol=1e-9)
