"""Helpers for creating file source streams and running streaming queries."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from cellcast.sources.files import child_path
from cellcast.workspace import scratch_path

REPLAY_BATCHES = 3

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def build_file_stream_options(files_per_batch: int | None = None) -> dict[str, Any]:
    """Return file source options that process every file, however late it arrives."""
    return {"maxFileAge": _MAX_FILE_AGE} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def stream_parquet(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .options(**build_file_stream_options(files_per_batch))
        .parquet(source_dir)
    )


def replay_table(
    spark: SparkSession, path: str, schema: StructType, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table in micro-batches, first splitting it into more files if it has too few."""
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < n_batches:
        path = scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
    n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return stream_parquet(spark, path, schema, math.ceil(n_files / n_batches))


def checkpointed(stream: DataFrame, output_dir: str) -> DataStreamWriter:
    """Return a writer that checkpoints progress and state to ``<output_dir>/checkpoint`` so a restart can resume."""
    return stream.writeStream.option(
        "checkpointLocation", child_path(output_dir, "checkpoint")
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Use ``writer.start()`` to run continuously."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
