"""Load delivered CSV files whose headers vary between files.

Spark's CSV reader applies one header to all files. This module parses each file against its own
header using regular expressions in the JVM. Files are not splittable, as with any CSV that allows
line breaks in quoted fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellcast.functions.columns import evaluate_once
from cellcast.functions.text import NULL_STRINGS, lower_case, strip
from cellcast.operators.cleaning import coerce_types

STATUS_OK = "ok"

# A record ends at the first unquoted line ending; an opening quote is recognized only at the start of a field.
# Possessive quantifiers prevent backtracking, so matching runs in linear time without growing the stack.
_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_START_PATTERN = rf"(?<![^,\n{_BYTE_ORDER_MARK}])"
_RECORD_PREFIX_PATTERN = rf"\G(?:\A{_BYTE_ORDER_MARK})?+(?:\r?\n)*+"
_RECORD_PATTERN = rf'{_RECORD_PREFIX_PATTERN}((?:[^"\r\n]++|{_FIELD_START_PATTERN}{_QUOTED_PATTERN}|"|\r(?!\n))++)'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"

_NULL_FIELDS = [*NULL_STRINGS, *(f'"{null_string}"' for null_string in NULL_STRINGS)]


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN))


def field_count(record: Column) -> Column:
    """Count the fields in a raw CSV record."""
    return F.size(_extract_raw_fields(record))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _parse_nullable_field(field: Column) -> Column:
    return F.when(~field.isin(_NULL_FIELDS), _unquote(field))


@dataclass(frozen=True)
class DeliveryFormat:
    """The expected ``schema`` and ``required`` columns of a CSV delivery.

    Input files are passed as a batch or streaming DataFrame with ``file_name`` and ``file_text`` columns.
    """

    schema: StructType
    required: Sequence[str]

    def _inspect(self, files: DataFrame) -> DataFrame:
        """Add each file's ``header`` names, ``missing`` columns, validation ``status`` and data ``records``."""
        first_record = F.regexp_extract("file_text", _RECORD_PATTERN, 1)
        header_names = F.transform(
            _extract_raw_fields(first_record),
            lambda name: lower_case(strip(_unquote(name))),
        )
        header = F.col("header")
        status = (
            F.when(F.size(header) == 0, "empty")
            .when(F.size(F.array_distinct(header)) < F.size(header), "repeated_columns")
            .when(F.size("missing") > 0, "missing_columns")
            .otherwise(STATUS_OK)
        )
        return (
            files.withColumn(
                "header",
                evaluate_once(
                    F.when(first_record != "", header_names).otherwise(F.array())
                ),
            )
            .withColumn("missing", F.array_except(F.lit(sorted(self.required)), header))
            .withColumn("status", status)
            .withColumn(
                "records",
                F.filter(
                    F.regexp_extract_all("file_text", F.lit(_RECORD_PATTERN)),
                    lambda _, index: index > 0,
                ),
            )
        )

    def column_names(self, files: DataFrame) -> DataFrame:
        """Explode each file's header into trimmed, lowercase ``name`` values with a 1-based ``field`` position."""
        header_names = self._inspect(files).select(
            "file_name", F.posexplode("header").alias("field", "name")
        )
        return header_names.withColumn("field", F.col("field") + 1)

    def validate(self, files: DataFrame) -> DataFrame:
        """Return one row per file with its header status and counts of records with too few or too many fields."""
        field_counts = F.transform("records", field_count)
        inspected_files = self._inspect(files).withColumns(
            {"widths": field_counts, "n_columns": F.size("header")}
        )
        return inspected_files.select(
            "file_name",
            "status",
            F.nullif(F.array_join("missing", ","), F.lit("")).alias("missing"),
            "n_columns",
            F.size("widths").cast("long").alias("n_records"),
            F.size(F.filter("widths", lambda n_fields: n_fields < F.col("n_columns")))
            .cast("long")
            .alias("n_short"),
            F.size(F.filter("widths", lambda n_fields: n_fields > F.col("n_columns")))
            .cast("long")
            .alias("n_long"),
        )

    def parse(self, files: DataFrame) -> DataFrame:
        """Return one row per record in valid files and one row per invalid file, tokenizing each record only once.

        Valid records have ``fields`` in schema order, padded with nulls if short. Rejected rows have a
        ``reason`` and the raw ``text`` of the record or file.
        """
        is_valid_file = F.col("status") == STATUS_OK
        positions = F.transform(
            F.lit(self.schema.names),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        raw_texts = F.when(is_valid_file, F.col("records")).otherwise(
            F.array("file_text")
        )
        reject_reason = F.when(~is_valid_file, F.col("status")).when(
            F.size("raw") > F.col("n_columns"), "too_many_fields"
        )
        fields = F.transform(
            "positions", lambda position: _parse_nullable_field(F.get("raw", position))
        )
        return (
            self._inspect(files)
            .withColumns(
                {
                    "positions": positions,
                    "n_columns": F.size("header"),
                    "units": raw_texts,
                }
            )
            .select(
                "file_name",
                "status",
                "positions",
                "n_columns",
                F.explode_outer("units").alias("text"),
            )
            .filter(F.col("text").isNotNull() | ~is_valid_file)
            .withColumn(
                "raw",
                evaluate_once(
                    F.when(is_valid_file, _extract_raw_fields(F.col("text")))
                ),
            )
            .withColumn("reason", reject_reason)
            .select(
                "file_name",
                "reason",
                F.when(F.isnotnull("reason"), F.col("text")).alias("text"),
                F.when(F.isnull("reason"), fields).alias("fields"),
            )
        )

    def accepted(self, parsed: DataFrame) -> DataFrame:
        """Return the valid records from ``parse``, cast to the schema, with their ``file_name``."""
        string_columns = [
            F.col("fields")[index].alias(name)
            for index, name in enumerate(self.schema.names)
        ]
        return coerce_types(
            parsed.filter(F.isnull("reason")).select("file_name", *string_columns),
            self.schema,
        )

    def quarantined(self, parsed: DataFrame) -> DataFrame:
        """Return the rejected files and records from ``parse`` as ``file_name``, ``reason`` and raw ``text``."""
        return parsed.filter(F.isnotnull("reason")).drop("fields")
