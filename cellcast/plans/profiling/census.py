"""Read and profile census tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import existing_columns
from cellcast.operators.cleaning import replace_sentinels_with_null
from cellcast.operators.ordering import first_rows
from cellcast.operators.profiling import LOW_CARDINALITY, ValueCounts, detect_sentinels
from cellcast.reporting import log_table
from cellcast.sources.csv import read_table_or_csv
from cellcast.sources.schemas import CENSUS_SCHEMA
from cellcast.sources.tables import table_path, write_parquet
from cellcast.workspace import run_concurrently, scratch_path

log = logging.getLogger(__name__)

CENSUS_TABLE = "census_records"

_PREVIEW_ROWS = 5


def read_census(spark: SparkSession, path: str) -> DataFrame:
    """Read census records from a Parquet table or a CSV file with a header."""
    return read_table_or_csv(spark, path, CENSUS_SCHEMA, infer_others=True)


def census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census table from a data directory."""
    return read_census(spark, table_path(data_dir, CENSUS_TABLE))


def _assert_no_sentinels(df: DataFrame) -> None:
    sentinel_columns = [
        row.column_name for row in detect_sentinels(df).filter("has_sentinel").collect()
    ]
    if sentinel_columns:
        raise ValueError(f"Marks for unknown are left in {', '.join(sentinel_columns)}")
    log.info("No mark for unknown is left after replacing them")


def _report_value_counts(counts: ValueCounts, output: str) -> None:
    frequencies = write_parquet(counts.frequencies(), output, "value_counts")
    log_table(
        log,
        f"Value counts, in full in {output}/value_counts",
        frequencies.orderBy("column_name", "rank"),
    )


def profile_report(df: DataFrame, output: str | None = None) -> DataFrame:
    """Return each column's type, cardinality and non-null counts before and after sentinel replacement.

    Logs a preview and writes the value counts of all low-cardinality columns to ``<output>/value_counts``.
    ``output`` defaults to a new scratch directory under the shared directory.
    """
    counts = ValueCounts.of(df).checkpointed()
    preview = first_rows(
        df, existing_columns(df, ["record_id"]) or df.columns, _PREVIEW_ROWS
    )
    run_concurrently(
        df.sparkSession,
        lambda: log_table(log, "First records", preview),
        lambda: _report_value_counts(
            counts, output or scratch_path(df.sparkSession, "profile")
        ),
        lambda: _assert_no_sentinels(replace_sentinels_with_null(df)),
    )
    derived_columns = {
        "low_cardinality": F.col("n_distinct") < LOW_CARDINALITY,
        "has_sentinel": F.col("n_sentinels") > 0,
        "non_null_after": F.col("non_null") - F.col("n_sentinels"),
    }
    return (
        counts.profile().withColumns(derived_columns).drop("top_count", "n_sentinels")
    )
