"""Tests that streaming jobs match batch results despite late data and a crash before the checkpoint commit."""

from __future__ import annotations

import os

import pytest
from cellcast.plans.events.cleaning import read_raw_events
from cellcast.plans.events.reports import fit_train_cap
from cellcast.sources.files import unpack_files
from cellcast.sources.tables import read_table
from cellcast.streaming import jobs
from tests import awkward_data
from tests.support import assert_same_rows, rows, run_named_statement, table

JOBS = {
    "stream_clean_events": (
        "conflict_events",
        lambda stream, output, _: jobs.clean_reports(stream, output),
    ),
    "stream_rolling_features": (
        "conflict_events",
        lambda stream, output, _: jobs.rolling_totals(stream, output),
    ),
    "stream_severity_heatmap": (
        "conflict_events",
        lambda stream, output, _: jobs.live_heatmap(stream, output),
    ),
    "stream_event_revisions": (
        "event_revisions",
        lambda stream, output, _: jobs.current_revisions(stream, output),
    ),
    "stream_month_cell_totals": (
        "conflict_events",
        lambda stream, output, data_dir: jobs.month_cell_totals(
            stream,
            output,
            fit_train_cap(read_raw_events(stream.sparkSession, data_dir)),
        ),
    ),
    "stream_lap_telemetry": (
        "race_telemetry",
        lambda stream, output, data_dir: jobs.lap_summaries(
            stream, read_table(stream.sparkSession, data_dir, "race_laps"), output
        ),
    ),
}


def remove_last_batch_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def test_files_are_ingested_exactly_once_even_with_old_modification_time(
    spark, awkward_dir, tmp_path
):
    late_file, *initial_files = files = awkward_data.event_files()
    landing_dir = str(tmp_path / "landing")
    output = tmp_path / "output"
    unpack_files(table(spark, initial_files, awkward_data.FILES_SCHEMA), landing_dir)
    jobs.ingest_files(
        spark, landing_dir, str(output), files_per_batch=len(files) // 2
    ).catch_up()
    remove_last_batch_commit(output)

    unpack_files(table(spark, [late_file], awkward_data.FILES_SCHEMA), landing_dir)
    os.utime(tmp_path / "landing" / late_file[0], (1e9, 1e9))
    ingested_df = jobs.ingest_files(spark, landing_dir, str(output)).catch_up()
    assert_same_rows(
        ingested_df.toArrow(), run_named_statement("event_csv_ingest", awkward_dir)
    )
    quarantined_rows = rows(
        spark.read.parquet(str(output / "quarantine")).select("file_name")
    )
    assert quarantined_rows == [
        ("blank.csv",),
        ("empty.csv",),
        ("incomplete.csv",),
        ("ragged.csv",),
        ("repeated.csv",),
    ]
