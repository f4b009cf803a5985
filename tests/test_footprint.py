"""Tests for shuffle size, disk usage and per-task load on small synthetic tables."""

from __future__ import annotations

import time
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellcast.operators import joins
from cellcast.plans.events.cleaning import rejected
from cellcast.sources.csv import write_csv
from tests.support import rows


class ShuffleFileTracker:
    """Tracks the sizes of the session's new shuffle files, which may be deleted at any time."""

    def __init__(self, spark):
        manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        self._folders = [Path(local_dir) for local_dir in manager.localDirsString()]
        self._seen = {}
        self._earlier = self._paths()

    def _paths(self):
        return {
            path
            for local_dir in self._folders
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def bytes_kept(self):
        sizes = {}
        for path in self._paths() - self._earlier:
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        self._seen |= sizes
        return sum(sizes.values())

    def bytes_written(self):
        self.bytes_kept()
        return sum(self._seen.values())


@pytest.fixture
def shuffles(spark, monkeypatch):
    tracker = ShuffleFileTracker(spark)
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_track(df):
        checkpointed_df = original_checkpoint(df)
        tracker.bytes_kept()
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_track)
    return tracker


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins so small tables are shuffled like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_standardized_counts(num_rows):
    """Generate a matrix of standardized counts resembling panel features."""
    counts = np.random.default_rng(3).geometric(0.2, size=(num_rows, 15))
    return (counts - counts.mean(axis=0)) / counts.std(axis=0)


def test_multiline_csv_export_limits_records_per_file(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).withColumn("note", F.lit("two\nlines"))
    exported_df = write_csv(df, str(tmp_path), "notes.csv")
    assert rows(exported_df.groupBy(F.input_file_name()).count().select("count")) == [
        (50_000,),
        (100_000,),
        (100_000,),
    ]
    assert df.exceptAll(exported_df).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_full_row_comparison_is_limited_to_rejection_candidates(
    spark, shuffles, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    ids_df = spark.range(5003).selectExpr("id", "if(id < 5000, id, id % 2) as event_id")
    events_df = ids_df.selectExpr(
        "event_id",
        "if(event_id = 2, null, '2021-01-02') as date_start",
        "if(event_id = 1, double('nan'), 1d) as latitude",
        "double(if(id < 5000, '0', '-0.0')) as longitude",
        "1L as best",
        "cast(null as long) as deaths_civilians",
        "concat(sha2(string(event_id), 512), sha2(string(~event_id), 512)) as source_note",
    )
    expected = [
        (0, "duplicate"),
        (0, "duplicate"),
        (1, "duplicate"),
        (1, "missing_coordinates"),
        (2, "missing_start"),
    ]
    rejected_df = rejected(events_df)
    assert (
        rejected_df.columns == [*events_df.columns, "reason"]
        and rows(rejected_df.select("event_id", "reason")) == expected
    )
    if broadcast_limit:
        assert shuffles.bytes_written() < 5000 * 64
