"""Tests for the off-heap memory usage of the corpus jobs, using synthetic texts."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellcast.llm.batches import split_batches
from tests.support import rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark, monkeypatch):
    """Return an isolated session, with packing stubbed to report the size of each Arrow batch sent to Python."""

    def measure_batches(batches):
        return (
            pa.record_batch({"bytes": [batch.nbytes], "texts": [len(batch)]})
            for batch in batches
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "sequence_layout",
        lambda df: df.mapInArrow(measure_batches, "bytes long, texts long"),
    )
    return spark.newSession()


def test_stage_sends_all_texts_to_python_in_bounded_batches(session):
    docs_df = session.range(3000, numPartitions=1).select(
        F.repeat(F.lit("word "), 2000).alias("text")
    )
    batch_bytes, row_counts = zip(*rows(corpus_pipeline.packed(session, docs_df, "")))
    assert sum(row_counts) == 3000 and max(batch_bytes) < 4 << 20


@pytest.mark.parametrize("own_limit", [None, "1000000"])
def test_run_preserves_session_batch_limit(session, data_dir, monkeypatch, own_limit):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    if own_limit:
        session.conf.set(MAX_BATCH_BYTES_KEY, own_limit)
    corpus_pipeline.run(session, data_dir)
    assert session.conf.get(MAX_BATCH_BYTES_KEY, None) == own_limit


def test_releases_unused_memory_after_each_batch(monkeypatch):
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("release"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    for _ in split_batches(
        [pa.record_batch({"text": ["one", "two"]})] * 2, "text", 1024
    ):
        events.append("work")
    assert events == ["work", "work", "release"] * 2
