"""Tests that job side outputs are complete and correct, and that individual steps match hand-computed results."""

from __future__ import annotations

import logging
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellcast.operators.classifier import LevelClassifier
from cellcast.operators.splits import SPLITS, split_by_date
from cellcast.plans.panel import queries as panel
from cellcast.plans.panel.features import COLUMNS, PANEL_KEYS
from cellcast.plans.profiling.census import profile_report
from cellcast.plans.racing.exports import export_season
from cellcast.plans.stencil import forecast
from cellcast.plans.stencil import queries as stencil
from cellcast.plans.stencil.training import StencilSet
from cellcast.plans.steps import joining, series
from tests import awkward_data
from tests.awkward_data import make_event, ring
from tests.support import assert_same_rows, rows, run_named_statement, table

NUM_CELLS = 20_000


@pytest.fixture
def output(tmp_path, monkeypatch):
    """Redirect panel and stencil query output to a temporary directory and return its path."""
    for module in (panel, stencil):
        monkeypatch.setattr(module, "scratch_path", lambda *_: str(tmp_path / "output"))
    return tmp_path / "output"


def read_csv(csv_dir):
    return pd.concat(map(pd.read_csv, csv_dir.glob("*.csv")))


def test_panel_features_writes_full_panel(spark, awkward_dir, output):
    panel.panel_features(spark, awkward_dir)
    assert_same_rows(
        spark.read.parquet(str(output / "panel")).toArrow(),
        run_named_statement("full_panel", awkward_dir).select(COLUMNS),
    )


def test_both_splits_contain_only_selected_features(spark, awkward_dir, output):
    selected = [
        row.feature
        for row in panel.panel_select_k_best(spark, awkward_dir)
        .where("selected")
        .collect()
    ]
    expected = run_named_statement("forecast_panel", awkward_dir).to_pandas()
    for split in SPLITS:
        actual = pd.read_parquet(output / "selected" / split).sort_values(PANEL_KEYS)
        assert len(selected) == 5 and set(actual) == {
            *PANEL_KEYS,
            *selected,
            "next_label",
        }
        np.testing.assert_allclose(
            actual[selected],
            expected[expected["split"] == split].sort_values(PANEL_KEYS)[selected],
        )


def test_saved_classifier_reproduces_query_scores(spark, awkward_dir, output):
    query_scores = stencil.next_period_classifier(spark, awkward_dir).toArrow()
    rescored_df = forecast.score_test_period(
        StencilSet.from_folder(spark, awkward_dir),
        LevelClassifier.load(spark, str(output)),
    )
    assert query_scores.num_rows > 0
    assert_same_rows(rescored_df.toArrow(), query_scores)


def test_export_season_reports_all_skipped_meetings_and_preserves_extra_columns(
    spark, tmp_path, caplog
):
    meetings = [
        (i, 2024, f"Meeting {i} " + "x" * 60, None, datetime(2024, 3, 1))
        for i in range(301)
    ]
    data_dir = awkward_data.write(
        tmp_path,
        race_schedule=meetings,
        race_laps=[(1, 0, "R", "ANN", 1, 0, 5, 5, 1, 2, 2)],
    )
    laps_pdf = pd.read_parquet(tmp_path / "race_laps.parquet")
    laps_pdf.assign(**{"tyre.kind": "soft", "humidity": 7}).to_parquet(
        tmp_path / "race_laps.parquet"
    )
    with caplog.at_level(logging.INFO, "cellcast"):
        export_season(spark, data_dir, 2024, "R", str(tmp_path / "season"))
    skipped_pdf = read_csv(tmp_path / "season/skipped_2024_R.csv").sort_values(
        "meeting_id"
    )
    assert list(skipped_pdf["event_name"]) == [meeting[2] for meeting in meetings[1:]]
    assert read_csv(tmp_path / "season/laps_2024_R.csv")[
        ["tyre.kind", "humidity_lap"]
    ].values.tolist() == [["soft", 7]]
    assert (
        "Skipped 300 meetings" in caplog.text
        and "Wrote 1 rows and 21 columns" in caplog.text
    )


def test_value_counts_are_written_without_truncation(spark, tmp_path):
    value_col = F.concat(F.lit("x" * 60), F.col("id") % 19)
    profile_report(
        spark.range(38).select(*(value_col.alias(f"c{i}") for i in range(12))),
        str(tmp_path),
    )
    counts_pdf = pd.read_parquet(tmp_path / "value_counts")
    assert len(counts_pdf) == 12 * 19 and set(counts_pdf["n"]) == {2}
    assert set(counts_pdf["value"]) == {"x" * 60 + str(i) for i in range(19)}


def test_series_cover_all_cells_without_target_leakage_across_splits(spark, tmp_path):
    days = [
        "2021-11-05",
        "2021-12-05",
        "2021-12-06",
        "2022-01-05",
        "2022-01-06",
        "2022-01-07",
        "2022-02-05",
    ]
    data_dir = awkward_data.write(
        tmp_path,
        conflict_events=[make_event(1, date_start=day, best=1) for day in days],
    )
    targets_df = series.series_with_next_deaths(spark, data_dir)
    assert targets_df.count() == 2 * NUM_CELLS
    assert rows(
        targets_df.where("deaths + next_deaths > 0").select(
            "month", "split", "deaths", "next_deaths"
        )
    ) == [
        (date(2021, 11, 30), "train", 1, 2),
        (date(2022, 1, 31), "test", 3, 1),
    ]
    for query, column, expected in [
        (series.series_with_last_year, "deaths_lag1", [0, 1, 2, 3]),
        (series.series_with_trailing_year, "deaths_roll12_sum", [1, 3, 6, 7]),
    ]:
        monthly_stats = rows(
            query(spark, data_dir).groupBy("month").agg(F.count(column), F.sum(column))
        )
        assert [row[1:] for row in monthly_stats] == [
            (NUM_CELLS, total) for total in expected
        ]


def test_split_by_date_returns_null_for_null_date(spark):
    dates_df = table(
        spark, [(date(2021, 12, 31),), (date(2022, 1, 1),), (None,)], "day date"
    )
    assert rows(dates_df.select(split_by_date(F.col("day")))) == [
        ("test",),
        ("train",),
        (None,),
    ]


def test_shape_extents_lists_all_shapes_with_country_code_and_rings(spark, tmp_path):
    triangle = [ring((0, 0), (2, 0), (0, -1.5))]
    data_dir = awkward_data.write(
        tmp_path,
        country_shapes=[
            (1, "AAA", "A", triangle),
            (2, None, "B", triangle),
            (3, "C", "C", None),
        ],
    )
    extents = rows(
        joining.shape_extents(spark, data_dir).select(
            "country_code", "n_rings", "rings", "south", "east"
        )
    )
    ring_text = "(0.000000000 0.000000000, 2.000000000 0.000000000, 0.000000000 -1.500000000, 0.000000000 0.000000000)"
    assert extents == [
        ("AAA", 1, ring_text, -1.5, 2),
        ("C", 0, None, None, None),
        (None, 1, ring_text, -1.5, 2),
    ]
