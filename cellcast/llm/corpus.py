"""Helpers for selecting keyed texts from a document table and joining results back to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import require_columns
from cellcast.llm.salting import salted_join
from cellcast.operators.joins import broadcast_if_small, fits_broadcast
from cellcast.workspace import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    materialize_as_parquet,
)

_BYTES_PER_KEYED_ROW = 96
_NARROW_ROWS_PER_TASK = 100_000


def document_key(prefix: str = "") -> Column:
    """Build a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    text = F.coalesce(f"{prefix}text", F.lit(""))
    return F.struct(
        F.col(f"{prefix}doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key``, ``doc_id`` and ``text``, replacing null text with an empty string."""
    require_columns(docs, ["doc_id", "text"])
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(document_key().alias("key"), F.col("doc_id").cast("long"), text)


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and coalesce it based on its row count and the default parallelism.

    Edge and candidate tables are usually much smaller than the document table, but inherit its partition count.
    """
    checkpointed, count = checkpoint_with_count(df)
    return checkpointed.coalesce(
        max(
            count // _NARROW_ROWS_PER_TASK,
            df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def _materialize_with_size(
    df: DataFrame, variable_bytes: Column | None
) -> tuple[DataFrame, int]:
    row_bytes = F.lit(_BYTES_PER_KEYED_ROW).cast("long") + (
        0 if variable_bytes is None else variable_bytes
    )
    checkpointed, metrics = checkpoint_with_metrics(df, total_bytes=F.sum(row_bytes))
    return checkpointed, metrics["total_bytes"] or 0


def measured_for_join(
    findings: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it is small, so the join avoids shuffling document text.

    ``variable_bytes`` is the per-row size of any string and array columns, used in the size estimate.
    """
    return broadcast_if_small(
        *_materialize_with_size(findings, variable_bytes), bytes_per_row=1
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, variable_bytes: Column
) -> DataFrame:
    """Inner join on a skewed key, using a broadcast join if ``lookup`` is small enough and a salted join otherwise."""
    checkpointed, size_bytes = _materialize_with_size(lookup, variable_bytes)
    if fits_broadcast(size_bytes):
        return df.join(F.broadcast(checkpointed), key)
    return salted_join(
        materialize_as_parquet(df, "lookup"), checkpointed, [key], salt_by
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join findings to documents on ``key``, aliasing the sides as ``doc`` and ``found`` to disambiguate columns."""
    return docs.alias("doc").join(
        findings.alias("found"), document_key("doc.") == F.col("found.key"), how
    )
