"""Read and write standard CSV: comma-delimited, with quotes escaped by doubling and literal backslashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cellcast.operators.cleaning import (
    coerce_types,
    nans_to_null,
    normalize_column_names,
    infer_numeric_types,
)
from cellcast.sources.deliveries import field_count
from cellcast.sources.files import claim_output
from cellcast.workspace import materialize_as_parquet

_CSV_OPTIONS = {
    "escape": '"',
    # Without this option, the parser drops a NUL character that follows a quote.
    "charToEscapeQuoteEscaping": "\uffff",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# Used as nullValue on read so that quoted empty strings are not parsed as null.
_SENTINEL_STRING = "\uffff\ufffe"
_CORRUPT_RECORD_COLUMN = "_misfit_record"
_RECORDS_PER_FILE = 100_000


def _has_string_columns(schema: StructType) -> bool:
    """Check for string columns, which may contain quoted line breaks. Files without them remain splittable."""
    return any(isinstance(field.dataType, StringType) for field in schema)


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    header: bool = True,
    quote_empty: bool = False,
) -> DataFrame:
    """Write ``df`` as CSV to ``<folder>/<name>`` and read it back with its original schema.

    Null and NaN are written as empty fields. So are empty strings, unless ``quote_empty`` writes them as ``""``.
    All other values round-trip exactly. Files with string columns are not splittable, so their number of
    records per file is capped.
    """
    path = claim_output(df.sparkSession, folder, name)
    writer = nans_to_null(df).write.mode("overwrite")
    if _has_string_columns(df.schema):
        writer = writer.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    writer.options(
        **_CSV_OPTIONS,
        header=header,
        emptyValue='""' if quote_empty else "",
        lineSep="\n",
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema, header)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read CSV in the ``write_csv`` format, matching columns by position and failing on malformed records."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(struct_type).options(
        **_CSV_OPTIONS, header=header, mode="FAILFAST", nullValue=_SENTINEL_STRING
    )
    if _has_string_columns(struct_type):
        reader = reader.options(multiLine=True, lineSep="\n")
    return reader.csv(path)


def read_csv_as_text(
    spark: SparkSession, path: str, single_line_records: bool = False
) -> DataFrame:
    """Read CSV files with a common header into string columns with normalized names.

    Short records are padded with nulls. Records with more fields than the header raise an error, since their values
    may be misaligned. The input is parsed once and materialized as multiple Parquet files in the shared directory so
    that downstream stages run in parallel. Parsing uses one task per file. Set ``single_line_records`` if no quoted
    field contains a line break, which lets Spark split the files.
    """
    options = {
        **_CSV_OPTIONS,
        "header": True,
        "multiLine": not single_line_records,
        "enforceSchema": False,
    }
    header_schema = spark.read.options(**options).csv(path).schema
    read_schema = StructType(
        [*header_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    reader = spark.read.schema(read_schema).options(
        **options, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    error_message = F.concat(
        F.lit(f"A record of {path} has more fields than the header: "), corrupt_record
    )
    field_count_check = F.assert_true(
        corrupt_record.isNull() | (field_count(corrupt_record) <= len(header_schema)),
        error_message,
    ).isNull()
    return materialize_as_parquet(
        normalize_column_names(
            reader.csv(path).filter(field_count_check).drop(_CORRUPT_RECORD_COLUMN)
        ),
        "csv",
        _RECORDS_PER_FILE,
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    infer_others: bool = False,
    single_line_records: bool = False,
) -> DataFrame:
    """Read CSV and cast columns to the types in ``schema``, matching header names case-insensitively.

    Other columns remain strings unless ``infer_others`` is set, which infers numeric types in an extra pass.
    """
    raw_df = read_csv_as_text(spark, path, single_line_records)
    inferred_fields = (
        infer_numeric_types(raw_df.drop(*schema.names)) if infer_others else []
    )
    return coerce_types(raw_df, StructType([*schema, *inferred_fields]))


def read_table_or_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    infer_others: bool = False,
    single_line_records: bool = False,
) -> DataFrame:
    """Read ``.csv`` and ``.csv.gz`` paths with ``read_csv_by_name``, and all other paths as Parquet."""
    if path.rstrip("/").lower().endswith((".csv", ".csv.gz")):
        return read_csv_by_name(spark, path, schema, infer_others, single_line_records)
    return normalize_column_names(spark.read.parquet(path))
