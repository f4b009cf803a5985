"""Shared storage for lineage-truncating checkpoints and intermediate tables.

Everything is stored under ``spark.checkpoint.dir``. The directory is accessible to all
executors, so intermediate results survive executor loss.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory, initializing it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or create_local_temp_folder(sc.master)
        )
    return sc.getCheckpointDir()


def create_local_temp_folder(master: str) -> str:
    """Create a temporary directory that is removed on exit. Only allowed in local mode."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cellcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files, which would otherwise remain until garbage collection."""
    projected_df = df.select("*")
    checkpointed_df = checkpoint(projected_df)
    projected_df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and collect small aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]


def materialize_as_parquet(
    df: DataFrame, prefix: str, rows_per_file: int = 0
) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory. Suits wide tables that benefit from column pruning."""
    path = scratch_path(df.sparkSession, prefix)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_by_keys(
    df: DataFrame, *keys: Column | str, min_partitions: int = 0
) -> DataFrame:
    """Repartition by key into ``spark.sql.shuffle.partitions`` or ``min_partitions`` partitions, whichever is greater.

    Adaptive query execution coalesces partitions by input size. Use this for stages whose
    compute cost or output size is much larger than their input suggests.
    """
    return df.repartition(
        max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            min_partitions,
        ),
        *keys,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to avoid idle cores, and return their results."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
