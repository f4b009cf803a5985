"""Normalize strings and detect missing-value markers in source data."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers used in survey data for an unknown answer.
MISSING_VALUE_MARKERS = (" ?", "? ", "?", "N/A", "n.a.", "-", "missing", ".")

# Strings that represent null in incoming CSV files.
NULL_STRINGS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "null", "NULL")

# Characters with Unicode's White_Space property. Excludes the four extra control codes that Python's isspace matches.
_WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. A plain ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def lower_case(text: Column) -> Column:
    """Lowercase a string, with an ASCII fast path because Spark's Unicode case tables take seconds to load."""
    is_ascii = F.length(text) == F.octet_length(text)
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, ascii_lower).otherwise(F.lower(text))


def is_marker(text: Column, markers: Sequence[str] = MISSING_VALUE_MARKERS) -> Column:
    """Check whether the untrimmed value exactly matches one of ``markers``. Return false for null."""
    return text.isNotNull() & text.isin(*markers)


def marker_to_null(
    text: Column, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Replace values that exactly match one of ``markers`` with null. Values are not trimmed first."""
    return F.when(~text.isin(*markers), text)
