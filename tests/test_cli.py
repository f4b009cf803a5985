"""Tests that each CLI command runs its job and writes the expected outputs."""

from __future__ import annotations

import json
import logging

import pytest

from cellcast.cli import main
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.sources.csv import write_csv
from cellcast.sources.files import unpack_files
from cellcast.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    write_csv(read_raw_events(spark, awkward_dir), str(input_dir), "events.csv")
    for name in ("event_files", "grid_files"):
        unpack_files(read_table(spark, awkward_dir, name), str(input_dir / name))
    return {"data": awkward_dir, "files": input_dir}


@pytest.mark.parametrize(
    ("command", "outputs"),
    [
        ("ingest {files}/event_files {out}", ["events", "quarantine"]),
        (
            "ingest {files}/event_files {out} --new-only",
            ["events/batch=0", "checkpoint"],
        ),
        ("clean {files}/events.csv {out}", ["clean", "rejected"]),
        (
            "revise {data}/event_revisions.parquet {out} --initial-events {files}/events.csv --compact",
            ["manifests"],
        ),
        (
            "heatmaps {files}/events.csv {out} --grid 10 20 --attribution overlap",
            ["frames/file=grid_0.csv", "frame_index"],
        ),
        (
            "covariates {data}/country_shapes.parquet {out} --indicators {data}/country_indicators.parquet --year 2020",
            [
                "covariates/file=gdp_grid_2020.csv",
                "normalized/file=pop_grid_normalized.csv",
            ],
        ),
        (
            "rescale {files}/grid_files {out}",
            ["test/file=grid_scaled_10.csv", "normalized/file=layer_2.csv"],
        ),
        ("stencil {data} {out} --cell 45 120", ["cell_features", "cell_targets"]),
        (
            "forecast {data} {out}",
            ["model/forest", "test_predictions", "forecast/file=forecast_grid.csv"],
        ),
        (
            "season {data} 2024 R Q --output {out}",
            ["laps_2024_R.csv", "laps_2024_Q.csv"],
        ),
        ("archive-laps {data} {out}", ["manifests"]),
        ("export {data} race_laps {out}", ["race_laps.csv"]),
        (
            "distributions {files}/events.csv {out} best deaths_civilians --bins 4",
            ["summary.csv", "histograms.csv"],
        ),
        ("query {data} cleaning_audit --output {out}", ["cleaning_audit"]),
    ],
)
def test_commands_write_expected_outputs(inputs, tmp_path, command, outputs):
    main([arg.format(out=tmp_path, **inputs) for arg in command.split()])
    assert [name for name in outputs if not (tmp_path / name).exists()] == []


def test_commands_read_upstream_outputs(inputs, tmp_path, caplog):
    data_dir = inputs["data"]
    upstream_dir = str(tmp_path / "first")
    downstream_dir = tmp_path / "second"
    main(
        [
            "covariates",
            f"{data_dir}/country_shapes.parquet",
            upstream_dir,
            "--indicators",
            f"{data_dir}/country_indicators.parquet",
        ]
    )
    main(["normalize-covariates", f"{upstream_dir}/covariates", str(downstream_dir)])
    main(["stencil", data_dir, upstream_dir])
    main(["rank", upstream_dir, str(downstream_dir), "--chi2-keep", "2"])
    assert {path.name for path in downstream_dir.glob("[!.]*")} == {
        "normalized",
        "by_chi2",
        "by_mutual_info",
    }
    assert (
        "before and after scaling" in caplog.text
        and "Strongly correlated pairs" in caplog.text
    )


def test_bundle_saves_options_to_config(inputs, tmp_path, caplog):
    options = "--grid 4 8 --cap-quantile 0.9 --test-start 2021-12-15 --components 3 --embedding-dimensions 0"
    main(["bundle", f"{inputs['files']}/events.csv", str(tmp_path), *options.split()])
    config = json.loads((tmp_path / "config.json").read_text())
    assert (
        config["panel"]["cap_quantile"],
        config["panel"]["test_start"],
        config["components"],
    ) == (0.9, "2021-12-15", 3)
    assert "Cleaning dropped" in caplog.text and "Class balance" in caplog.text


def test_profile_logs_report_sections(inputs, caplog):
    with caplog.at_level(logging.INFO, "cellcast"):
        main(["profile", f"{inputs['data']}/census_records.parquet"])
    assert all(
        title in caplog.text
        for title in (
            "First records",
            "Value counts",
            "No mark for unknown",
            "non_null_after",
        )
    )
