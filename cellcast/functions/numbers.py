"""Parse, clean and rescale numeric columns.

Missing values are always represented as null. Spark orders NaN above every number, so a NaN left
in a column would satisfy ``value > 100`` and be returned by ``max``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from cellcast.functions.columns import sql_number

MICROS_PER_SECOND = 1_000_000

_DECIMAL_NUMBER = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_EXTREME_EXPONENT = r"[eE][+-]?0*+[0-9]{4}"
_PLAIN_INTEGER = r"^-?[0-9]{1,18}\z"


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinities with 0."""
    return F.when(is_finite(value), value).otherwise(0)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.when(~F.isnan(value), value)


def clip_upper(value: Column, cap: float | None) -> Column:
    """Clip values above ``cap`` and return a double. Nulls are preserved; a cap of ``None`` disables clipping."""
    return F.when(exceeds(value, cap), F.lit(cap)).otherwise(value.cast("double"))


def exceeds(value: Column, cap: float | None) -> Column:
    """Check whether a value is strictly greater than ``cap``. Always false if ``cap`` is ``None``."""
    return F.lit(False) if cap is None else value > cap


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null. Allows a sign, exponent and surrounding spaces."""
    return finite_or_null(F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse a string (``3``, ``3.0``, ``3e2``) as an integer. Return null if it is invalid or overflows the type."""
    # Casting via decimal preserves all 19 digits of a large ID, but can't handle extreme exponents.
    rounded = F.when(text.rlike(_EXTREME_EXPONENT), 0).otherwise(
        text.try_cast("decimal(19,0)").try_cast("bigint")
    )
    # Rounding was lossless if the digits still match after stripping leading and trailing zeros.
    digits = F.btrim(F.regexp_replace(text, r"[eE].*|[^0-9]", ""), F.lit("0"))
    is_integer = text.rlike(_DECIMAL_NUMBER) & (
        F.btrim(rounded.cast("string"), F.lit("-0")) == digits
    )
    return (
        F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
        .when(is_integer, rounded)
        .try_cast(data_type)
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given type. Unparseable values become null."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, (DoubleType, FloatType)):
        return parse_number(text).cast(data_type)
    return text.try_cast(data_type)


def round_significant(value: Column, digits: int) -> Column:
    """Round to ``digits`` significant digits so that floating-point summation order can't break a tie."""
    return F.when(
        value.isNotNull(), F.format_string(f"%.{digits - 1}e", value).try_cast("double")
    )


def unit_interval(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale from ``[low, high]`` to ``[0, 1]``. Return 0 if ``high <= low``; nulls are preserved."""
    # Halving is exact and prevents the range width from overflowing, even for the most extreme doubles.
    scaled = (value / 2 - low / 2) / (high / 2 - low / 2)
    return F.when(value.isNotNull(), F.when(high / 2 > low / 2, scaled).otherwise(0.0))


def scale_by_constant(value: Column, divisor: float) -> Column:
    """Divide in single precision."""
    return (value.cast("float") / divisor).cast("float")


def integer_divide(value: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values beyond double precision."""
    return F.call_function("div", value, F.lit(divisor))


def squared_norm(exprs: Iterable[str]) -> Column:
    """Return the sum of squares of the given SQL expressions."""
    return F.expr(" + ".join(f"({expr}) * ({expr})" for expr in exprs))


def weighted_sum(exprs: Iterable[str], weights: Iterable[float]) -> Column:
    """Return the dot product of the given SQL expressions and constant weights."""
    return F.expr(
        " + ".join(
            [
                "0D",
                *(
                    f"({expr}) * {sql_number(weight)}"
                    for expr, weight in zip(exprs, weights)
                ),
            ]
        )
    )
