"""Individual data cleaning steps. Steps that repair values skip columns missing from the DataFrame."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import compress, product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructField, StructType

from cellcast.functions.columns import (
    float_columns,
    named,
    existing_columns,
    string_columns,
)
from cellcast.functions.dates import parse_day
from cellcast.functions.hashing import fingerprint
from cellcast.functions.numbers import (
    finite_or_null,
    finite_or_zero,
    nan_to_null,
    parse_as,
)
from cellcast.functions.text import (
    NULL_STRINGS,
    MISSING_VALUE_MARKERS,
    is_marker,
    marker_to_null,
    strip,
)
from cellcast.operators.joins import fits_broadcast
from cellcast.workspace import checkpoint_with_count, repartition_by_keys

_FINGERPRINT_COLUMNS = ["_row_high", "_row_low"]
_REPEATS_PER_TASK = 100_000
_BYTES_PER_HASH = 48


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {name: transform(named(name)) for name in existing_columns(df, columns)}
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, raising ``ValueError`` if the results collide."""
    names = [name.strip().lower() for name in df.columns]
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise ValueError(
            f"Column names collide once trimmed and lower-cased: {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns. Null equals null and NaN equals NaN."""
    return df.dropDuplicates()


def with_row_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of the full row, so duplicates can be detected after columns are modified or dropped."""
    return df.withColumns(dict(zip(_FINGERPRINT_COLUMNS, fingerprint(df.columns))))


def select_deduplicated(fingerprinted: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, deduplicating rows that were identical when fingerprinted.

    Only the selected columns and the fingerprint are shuffled, and only the fingerprint is kept in streaming state.
    """
    projected = fingerprinted.select(*columns, *_FINGERPRINT_COLUMNS)
    deduplicated = (
        projected.dropDuplicates(_FINGERPRINT_COLUMNS)
        if projected.isStreaming
        else projected.distinct()
    )
    return deduplicated.drop(*_FINGERPRINT_COLUMNS)


def select_with_duplicate_counts(
    fingerprinted: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate like ``select_deduplicated`` and add each row's occurrence count as ``copies``."""
    return (
        fingerprinted.groupBy(*columns, *_FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .drop(*_FINGERPRINT_COLUMNS)
    )


def flag_possible_duplicates(df: DataFrame, flag_column: str) -> DataFrame:
    """Flag rows with a non-unique hash. This catches all duplicates, with rare false positives from hash collisions.

    Only hashes are counted and looked up, so no task has to buffer or sort full rows.
    """
    hashed = df.withColumn("_row_hash", fingerprint(df.columns)[0])
    hash_flags = hashed.groupBy("_row_hash").agg((F.count("*") > 1).alias(flag_column))
    duplicate_hashes, hash_count = checkpoint_with_count(
        hash_flags.filter(named(flag_column))
    )
    lookup = duplicate_hashes.hint(
        "broadcast" if fits_broadcast(hash_count * _BYTES_PER_HASH) else "shuffle_hash"
    )
    return (
        hashed.join(lookup, "_row_hash", "left")
        .withColumn(flag_column, named(flag_column).isNotNull())
        .drop("_row_hash")
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``. Large counts are split across tasks."""
    chunks = df.filter(F.col(count_column) > 0).withColumn(
        "_done",
        F.explode(
            F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(_REPEATS_PER_TASK))
        ),
    )
    chunk_size = F.least(
        F.col(count_column) - F.col("_done"), F.lit(_REPEATS_PER_TASK)
    ).cast("int")
    repartitioned = repartition_by_keys(chunks, *map(named, chunks.columns))
    return repartitioned.withColumn(
        "_done", F.explode(F.array_repeat(F.lit(0), chunk_size))
    ).drop("_done", count_column)


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are in range. Evaluates to false or null if either is missing."""
    return named(latitude).between(-90, 90) & named(longitude).between(-180, 180)


def keep_valid_coordinates(
    df: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Drop rows with missing or out-of-range coordinates."""
    return df.filter(has_valid_coordinates(latitude, longitude))


def drop_where_equal(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Nulls are kept unless ``value`` is None."""
    return df.filter(~named(column).eqNullSafe(value))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any required column is null or NaN."""
    return df.dropna(subset=list(required))


def parse_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as dates; unparseable values become null."""
    return _transform_columns(df, columns, parse_day)


def coerce_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns listed in ``schema`` to their declared types; unparseable values become null."""
    fields_to_cast = [field for field in schema if field.name in string_columns(df)]
    return df.withColumns(
        {
            field.name: parse_as(named(field.name), field.dataType)
            for field in fields_to_cast
        }
    )


def infer_numeric_types(df: DataFrame) -> StructType:
    """Infer a bigint or double type for each string column that is numeric apart from null markers."""

    def all_parse_as(name: str, data_type: DataType) -> Column:
        text = marker_to_null(named(name), NULL_STRINGS)
        return F.bool_and(
            F.when(text.isNotNull(), parse_as(text, data_type).isNotNull())
        )

    candidates = list(product(string_columns(df), [DoubleType(), LongType()]))
    is_parseable = (
        df.agg(*(all_parse_as(*candidate) for candidate in candidates)).first()
        if candidates
        else []
    )
    narrowest_types = dict(compress(candidates, is_parseable))
    return StructType(
        [StructField(name, data_type) for name, data_type in narrowest_types.items()]
    )


def negatives_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace negative counts with null."""
    return _transform_columns(df, columns, lambda count: F.when(count >= 0, count))


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return _transform_columns(df, float_columns(df), nan_to_null)


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all floating-point columns."""
    return _transform_columns(df, float_columns(df), finite_or_null)


def non_finite_to_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null, NaN and infinities with 0 so the columns are valid model inputs."""
    return _transform_columns(df, columns, finite_or_zero)


def fill_constant(df: DataFrame, columns: Iterable[str], value: float = 0) -> DataFrame:
    """Replace null and NaN with a constant."""
    return df.fillna(value, subset=existing_columns(df, columns))


def fill_from_column(df: DataFrame, column: str, source: str) -> DataFrame:
    """Fill nulls in ``column`` with the value of ``source``."""
    return _transform_columns(
        df, [column], lambda value: F.coalesce(value, named(source))
    )


def trim_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing Unicode whitespace, preserving nulls."""
    return _transform_columns(df, columns, strip)


def replace_sentinels_with_null(
    df: DataFrame,
    sentinels: Sequence[str] = MISSING_VALUE_MARKERS,
    count_as: str | None = None,
) -> DataFrame:
    """Replace missing-value sentinels in string columns with null, optionally counting them per row in ``count_as``."""
    columns = string_columns(df)
    if count_as:
        df = df.withColumn(
            count_as,
            sum(
                (is_marker(named(name), sentinels).cast("int") for name in columns),
                F.lit(0),
            ),
        )
    return _transform_columns(df, columns, lambda text: marker_to_null(text, sentinels))
