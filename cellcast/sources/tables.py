"""Read and write Parquet tables, and create small DataFrames of fitted values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellcast.sources.files import child_path, claim_output


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in ``data_dir``."""
    return child_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``<folder>/<name>`` and read it back."""
    path = claim_output(df.sparkSession, folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted values, using Arrow so that downstream plans don't need Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows))
    if not columns:
        return create_empty_df(spark, struct_type)
    return spark.createDataFrame(
        pa.table(dict(zip(struct_type.names, columns, strict=True))), struct_type
    )
