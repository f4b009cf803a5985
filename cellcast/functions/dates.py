"""Column expressions for dates, calendar months and durations.

Month arithmetic uses a month index, ``12 * year + month - 1``: consecutive months differ by
one, regardless of their length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DayTimeIntervalType

from cellcast.functions.numbers import MICROS_PER_SECOND

# Years outside this range are sentinel values such as 0001-01-01 and 9999-12-31. The range also
# bounds the size of all per-month data: no list of months is longer than MAX_MONTHS.
FIRST_YEAR = 1678
LAST_YEAR = 2261
MAX_MONTHS = 12 * (LAST_YEAR - FIRST_YEAR + 1)


def parse_day(value: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date. Return null if it is invalid or out of range."""
    text = value.cast("string")
    in_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    return F.when(
        in_range & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        text.substr(1, 10).try_cast("date"),
    )


def month_end(date: Column) -> Column:
    """Return the last day of the date's month."""
    return F.last_day(date)


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date.cast("string").substr(1, 7)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the year, month number and month label of a date, for use with ``withColumns``."""
    return {
        "year": F.year(date),
        "month_num": F.month(date),
        "month_label": month_label(date),
    }


def month_index(date: Column) -> Column:
    """Return the month index of a date."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given index."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return micros.cast("double") / MICROS_PER_SECOND


def to_seconds(duration: Column, data_type: DataType) -> Column:
    """Convert a day-time interval or a microsecond count to fractional seconds."""
    if isinstance(data_type, DayTimeIntervalType):
        return duration.cast("interval second").cast("decimal(19,6)").cast("double")
    return micros_to_seconds(duration)
