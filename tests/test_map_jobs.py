"""Tests for heatmap, covariate and stencil jobs: file outputs and results with no SQL equivalent."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cellcast.functions.grid import CELL
from cellcast.functions.levels import LEVEL_COLOURS
from cellcast.operators.classifier import PROBABILITY_COLUMNS
from cellcast.operators.splits import TRAIN
from cellcast.plans.covariates import grids
from cellcast.plans.covariates.indicators import (
    read_indicator_files,
    get_indicators_for_year,
)
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.heatmap.queries import severity_episodes
from cellcast.plans.heatmap.series import HeatmapSeries
from cellcast.plans.stencil import queries
from cellcast.plans.stencil.forecast import forecast_next_month
from cellcast.plans.stencil.ranking import rank_exported
from cellcast.plans.stencil.training import FEATURES, ROW_KEY, StencilSet
from tests import brute_force
from tests.support import assert_same_rows, rows, run_named_statement


@pytest.fixture(scope="module")
def full_set(data_dir):
    return (
        run_named_statement("full_stencil_set", data_dir)
        .to_pandas()
        .sort_values(ROW_KEY)
    )


@pytest.fixture(scope="module")
def awkward_set(spark, awkward_dir):
    return StencilSet.from_folder(spark, awkward_dir)


def read_single_csv(folder):
    (path,) = folder.glob("part-*")
    return pd.read_csv(path, header=None)


def test_episodes_match_brute_force_connected_components(spark, folder):
    cells = [
        cell
        for cell in run_named_statement("severity_heatmap", folder).to_pylist()
        if cell["level"] > 0
    ]
    cells_by_key = {
        (
            cell["month"].year * 12 + cell["month"].month,
            cell["grid_r"],
            cell["grid_c"],
        ): cell
        for cell in cells
    }
    expected = [
        (
            cells_by_key[component[0]]["month"],
            *component[0][1:],
            cells_by_key[component[-1]]["month"],
            len(component),
            len({key[1:] for key in component}),
            pytest.approx(sum(cells_by_key[key]["deaths"] for key in component)),
            max(cells_by_key[key]["level"] for key in component),
        )
        for component in brute_force.components(set(cells_by_key), 200)
    ]
    assert rows(severity_episodes(spark, folder)) == expected


def test_export_removes_stale_frames(spark, awkward_dir, tmp_path):
    raw_df = read_raw_events(spark, awkward_dir)
    HeatmapSeries.build(raw_df).export(str(tmp_path))
    HeatmapSeries.build(raw_df.where("event_id = 2000")).export(str(tmp_path))
    assert sorted(path.name for path in (tmp_path / "frames").glob("file=*")) == [
        "file=grid_0.csv",
        "file=union_grid.csv",
    ]
    frame = read_single_csv(tmp_path / "frames/file=grid_0.csv").to_numpy()
    assert frame.shape == (100, 200) and frame.sum() == frame[45, 120] == 3


def test_covariates_round_trip_through_matrix_files(spark, awkward_dir, tmp_path):
    grids.write_covariates(
        grids.load_covariate_cells(spark, awkward_dir), str(tmp_path)
    )
    assert (
        read_single_csv(tmp_path / "covariates/file=country_codes.csv").iat[45, 120]
        == "AAA"
    )
    normalized_df = grids.export_normalized(
        grids.read_covariates(spark, str(tmp_path / "covariates")), str(tmp_path)
    )
    expected = run_named_statement("covariate_grids_normalized", awkward_dir)
    assert_same_rows(normalized_df.toArrow(), expected)
    stored = read_single_csv(tmp_path / "normalized/file=gdp_grid_normalized.csv")
    np.testing.assert_allclose(
        stored.to_numpy().ravel(),
        expected.to_pandas().sort_values(list(CELL))["gdp_norm"],
    )


def test_reads_indicators_from_wide_csv_files(spark, tmp_path):
    (tmp_path / "gdp.csv").write_text(
        'Country Name,Country Code,1999,2000\n"A, Land",AAA,1,2\nAgain,AAA,3,4\nB,BBB,5,..\n'
    )
    (tmp_path / "pop.csv").write_text("Country Code,2000\nBBB,7.5\n")
    indicators_df = read_indicator_files(
        spark,
        {
            "gdp_per_capita": str(tmp_path / "gdp.csv"),
            "pop_density": str(tmp_path / "pop.csv"),
        },
    )
    assert rows(get_indicators_for_year(indicators_df)) == [
        ("AAA", 4.0, None),
        ("BBB", None, 7.5),
    ]
    with pytest.raises(ValueError, match="y1950"):
        get_indicators_for_year(indicators_df, 1950)


def test_export_cell_writes_rows_in_frame_order(awkward_set, awkward_dir, tmp_path):
    awkward_set.export_cell(45, 120, str(tmp_path))
    expected = (
        run_named_statement("focus_cell_training_set", awkward_dir)
        .to_pandas()
        .sort_values("frame")
    )
    np.testing.assert_allclose(
        read_single_csv(tmp_path / "cell_features"), expected[FEATURES]
    )
    np.testing.assert_allclose(
        read_single_csv(tmp_path / "cell_targets"), expected[["target"]]
    )
    with pytest.raises(ValueError, match="not on the grid"):
        awkward_set.cell_rows(100, 0, awkward_set.frames_of(TRAIN))


def test_feature_selection_preserves_column_order_in_both_splits(
    spark, awkward_set, awkward_dir, tmp_path
):
    awkward_set.export(str(tmp_path))
    rank_exported(spark, str(tmp_path), str(tmp_path), chi2_keep=2, mutual_info_keep=3)
    for metric, k in [("chi2", 2), ("mutual_info", 3)]:
        top_features = {
            row["feature"]
            for row in run_named_statement(f"{metric}_scores", awkward_dir).to_pylist()
            if row["rank"] <= k
        }
        for split in ("train", "test"):
            stored = pd.read_parquet(tmp_path / f"by_{metric}" / split)
            assert list(stored) == [
                *ROW_KEY,
                *(name for name in FEATURES if name in top_features),
                "target",
            ]
            assert len(stored) == 20_000 * len(awkward_set.frames_of(split))


def test_stencil_pca_components_are_covariance_eigenvectors(spark, data_dir, full_set):
    train = full_set.loc[full_set["split"] == "train", FEATURES].fillna(0)
    pca_result = queries.stencil_pca(spark, data_dir).toPandas()
    loadings = pca_result.pivot(index="component", columns="feature", values="loading")[
        FEATURES
    ].to_numpy()
    variances = (
        pca_result.groupby("component")["variance_ratio"].first().to_numpy()
        * train.var().sum()
    )
    np.testing.assert_allclose(
        loadings @ train.cov().to_numpy(), variances[:, None] * loadings, atol=1e-12
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(7), atol=1e-12)
    np.testing.assert_allclose(
        pca_result["feature_mean"], train.mean()[pca_result["feature"]]
    )


def test_classifier_outperforms_class_prior_baseline_on_test_split(
    spark, data_dir, full_set
):
    levels = (3 * full_set["target"]).round().astype(int)
    priors = (
        levels[full_set["split"] == "train"]
        .value_counts(normalize=True)
        .reindex(range(4), fill_value=0)
    )
    test = full_set[full_set["split"] == "test"]
    result = (
        queries.next_period_classifier(spark, data_dir).toPandas().sort_values(ROW_KEY)
    )
    labels = result["actual_level"]
    probabilities = result[PROBABILITY_COLUMNS].to_numpy()
    np.testing.assert_array_equal(result[ROW_KEY], test[ROW_KEY])
    np.testing.assert_array_equal(labels, levels[test.index])
    np.testing.assert_array_equal(
        result["predicted_level"], probabilities.argmax(axis=1)
    )
    assert (
        test.assign(p0=probabilities[:, 0])
        .groupby(FEATURES, dropna=False)["p0"]
        .nunique()
        .max()
        == 1
    )
    assert brute_force.log_loss(probabilities, labels) < 0.9 * brute_force.log_loss(
        np.tile(priors, (len(labels), 1)), labels
    )


def test_forecast_assigns_higher_risk_to_recently_active_cells(
    spark, data_dir, tmp_path
):
    cells = run_named_statement("severity_heatmap", data_dir).to_pandas()
    latest_active = cells[
        (cells["month"] == cells["month"].max()) & (cells["level"] > 0)
    ]
    result = (
        queries.forecast_heatmap(spark, data_dir)
        .toPandas()
        .sort_values(list(CELL), ignore_index=True)
    )
    risk = 1 - result["p0"]
    was_active = result["last_level"] > 0
    assert len(result) == 20_000 and was_active.sum() == len(latest_active)
    assert set(result["month"]) == {
        (pd.Timestamp(cells["month"].max()) + pd.DateOffset(months=1)).date()
    }
    assert (
        risk[was_active].mean() > 5 * risk[~was_active].mean()
        and 0.5 < risk.sum() / len(latest_active) < 2
    )
    assert list(result["colour"]) == [LEVEL_COLOURS[level] for level in result["level"]]

    rerun_result = forecast_next_month(
        StencilSet.from_folder(spark, data_dir), str(tmp_path)
    ).toPandas()
    assert rerun_result.sort_values(list(CELL), ignore_index=True).equals(result)
    assert list(
        read_single_csv(tmp_path / "forecast/file=forecast_grid.csv").to_numpy().ravel()
    ) == list(result["level"])
