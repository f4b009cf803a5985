from __future__ import annotations

import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cellcast.session import build_session
from tests import awkward_data
from tests.support import QueryRunner

UNLOGGED_EVENTS = [
    "JobStart",
    "StageSubmitted",
    "StageCompleted",
    "TaskStart",
    "TaskEnd",
]


def assert_only_scalable_plans(event_log: Path) -> None:
    """Assert that query plans were logged and that none contains a cross join or a row-at-a-time Python UDF."""
    node_names = set()
    for path in event_log.rglob("events_*"):
        with path.open(encoding="utf-8") as log_file:
            node_names.update(
                name
                for line in log_file
                for name in re.findall(r'"nodeName":"(\w+)', line)
            )
    assert "Range" in node_names, "The event log lacks even the session's first plan"
    assert not node_names & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


@pytest.fixture(scope="session")
def event_log(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return the Spark event log directory, where every executed plan is recorded."""
    return tmp_path_factory.mktemp("event-log")


@pytest.fixture(scope="session")
def spark(event_log: Path) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log),
        "spark.eventLog.compress": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"SparkListener{event}" for event in UNLOGGED_EVENTS
        ),
        # Use a large UTC offset with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("cellcast-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    session.range(1).collect()
    yield session
    session.stop()
    assert_only_scalable_plans(event_log)


@pytest.fixture(scope="module")
def runner(spark: SparkSession) -> Iterator[QueryRunner]:
    pool = ThreadPoolExecutor(max_workers=4)
    yield QueryRunner(spark, pool)
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def many_ranges(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small tables still exercise partition boundaries."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="session")
def one_event_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory whose only event is in the test period, leaving no training data."""
    event = awkward_data.make_event(1, date_start="2022-03-01")
    return awkward_data.write(
        tmp_path_factory.mktemp("one-event"), conflict_events=[event]
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the supplied dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(request.param)
