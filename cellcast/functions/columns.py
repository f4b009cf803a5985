"""Helpers for inspecting DataFrame columns by name and type, and for building wide expressions.

Every Column operation is a call into the JVM. An expression with hundreds of terms takes seconds to
build that way, so those are written as SQL strings with ``quoted`` and ``sql_number``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_number(value: float | None) -> str:
    """Format an integer or a double as a SQL expression without losing precision."""
    if value is None:
        return "double(null)"
    return str(value) if isinstance(value, int) else f"double('{float(value)!r}')"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return F.col(quoted(name))


def row_weight(weight_col: str | None) -> Column:
    """Return each row's frequency weight: the value of ``weight_col``, or 1 if no column is given."""
    return named(weight_col) if weight_col else F.lit(1)


def array_of(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(exprs)})")


def explode_range(numbers: range) -> Column:
    """Explode a possibly empty range of consecutive integers into one row per value."""
    return F.explode(
        F.expr(f"slice(sequence({numbers.start}, {numbers.stop}), 1, {len(numbers)})")
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that Spark doesn't inline it into every filter that references its column."""
    return F.explode_outer(F.array(expr))


def lookup(values: Iterable[int], index: Column) -> Column:
    """Return the element of ``values`` at a zero-based index, or 0 if the index is null or out of bounds."""
    return F.coalesce(F.get(array_of(map(str, values)), index), F.lit(0))


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise ``ValueError`` if a required column is missing, before any Spark job starts."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the subset of ``names`` present in the DataFrame."""
    return [name for name in names if name in df.columns]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can contain NaN and infinities."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
