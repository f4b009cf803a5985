"""Process Arrow batches in Python as size-bounded sub-batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cellcast.workspace import repartition_by_keys

# Small enough that arrays derived from a sub-batch's text fit in the CPU cache.
SUB_BATCH_BYTES = 1 << 19
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_ROW_BYTES = 1024


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already has a limit configured.

    Spark's default batch of 10,000 texts takes tens of megabytes, and each task holds several off-heap copies.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 7 * SUB_BATCH_BYTES)


def _release_unused_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches with at most ``target_bytes`` in ``column``, excluding each one's last row.

    Memory freed while processing a batch is released to the OS before the next batch is read.
    """
    for batch in filter(len, batches):
        row_bytes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), _MIN_ROW_BYTES
        )
        sub_batch_ids = (np.cumsum(row_bytes) - row_bytes) // target_bytes
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(sub_batch_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)
        _release_unused_memory()


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema, target_bytes: int = 8 * SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches with roughly ``target_bytes`` of string data each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += max(
            _MIN_ROW_BYTES,
            sum(len(value) for value in row if isinstance(value, (str, bytes))),
        )
        if buffered_bytes >= target_bytes:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], widest_column: str
) -> Iterator[dict]:
    """Yield rows as dicts, converting one sub-batch at a time."""
    for sub_batch in split_batches(batches, widest_column):
        yield from sub_batch.to_pylist()


def map_small_groups(
    df: DataFrame,
    key: str,
    widest_column: str,
    func: Callable[[list[dict]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Group rows by ``key`` and apply ``func`` to each group. The caller must bound the group size.

    Many groups share one Arrow batch, which is far cheaper than ``applyInArrow`` when most have two or three rows.
    """
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(batches_to_rows(batches, widest_column), itemgetter(key))
        return rows_to_batches(
            (result for _, group in groups for result in func(list(group))), schema
        )

    return (
        repartition_by_keys(df, key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, ddl)
    )
