"""Tests for panel time series features, train/test splits and settings validation."""

from __future__ import annotations

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from cellcast.functions.grid import Grid
from cellcast.operators.series import (
    series_window,
    with_lags,
    with_next_period,
    with_rolling,
)
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.panel.features import Panel, PanelSettings
from cellcast.sources.schemas import EVENT_REPORT_SCHEMA
from tests.awkward_data import make_event
from tests.support import rows, table

SMALL_PANEL_SETTINGS = PanelSettings(grid=Grid(30, 20))


def test_series_features_match_hand_computed_values(spark):
    series_df = table(
        spark, [(0, t, v) for t, v in enumerate([4, 0, 2, 6])], "k int, t int, v int"
    )
    window = series_window(["k"], "t")
    features_df = with_rolling(
        with_lags(series_df, window, ["v"], [1, 3]), window, {"v": ["sum", "mean"]}, 3
    )
    assert list(zip(*rows(features_df)))[3:] == [
        (0, 4, 0, 2),
        (0, 0, 0, 4),
        (4, 4, 6, 8),
        (4, 2, 2, 8 / 3),
    ]
    assert [
        row[2:] for row in rows(with_next_period(series_df, window, "v", "next"))
    ] == [(4, 0), (0, 2), (2, 6)]


def test_split_date_is_truncated_to_month_start(spark, awkward_dir):
    panel = Panel.build(
        read_raw_events(spark, awkward_dir),
        PanelSettings(Grid(2, 2), test_start=date(2021, 12, 31)),
    )
    month_counts_df = panel.forecast_set().rows.groupBy("split", "month_num").count()
    assert rows(month_counts_df) == [
        *(("test", month, 4) for month in (1, 2, 12)),
        *(("train", month, 4) for month in (7, 8, 9, 10)),
    ]


@pytest.mark.parametrize("settings", [{"cap_quantile": 99}, {"label_edges": (5, 0)}])
def test_invalid_settings_are_rejected_on_construction(settings):
    with pytest.raises(ValueError):
        PanelSettings(**settings)
