"""Bin death counts into ordinal severity classes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bin edges, in deaths per cell and month. The highest class is unbounded.
SEVERITY_EDGES = (0, 5, 100)
LABEL_EDGES = (0, 5, 20)

# Heat map legend, from level 0 to level 3.
LEVEL_NAMES = ("Seguro", "Bajo", "Medio", "Alto")
LEVEL_COLOURS = ("white", "yellow", "orange", "red")

TOP_LEVEL = len(SEVERITY_EDGES)
LEVELS = tuple(range(TOP_LEVEL + 1))


def settled(total: Column) -> Column:
    """Round a sum to six decimals so that floating-point summation order can't push it across a bin edge."""
    return F.round(total, 6)


def validate_bin_edges(edges: Sequence[float]) -> None:
    """Raise ``ValueError`` if the bin edges are empty or not strictly increasing."""
    if not edges or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Class edges must increase strictly: {list(edges)}")


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return a value's bin index, from 0 to ``len(edges)``. Upper edges are inclusive; null and NaN map to 0."""
    validate_bin_edges(edges)
    result = F.when(value.isNull() | F.isnan(value), 0)
    for bin_index, edge in enumerate(edges):
        result = result.when(value <= edge, bin_index)
    return result.otherwise(len(edges))


def severity_level(deaths: Column) -> Column:
    """Return the heat map level for a cell's monthly death count."""
    return bucketize(deaths, SEVERITY_EDGES)


def legend_columns(level: Column) -> dict[str, Column]:
    """Return the ``level_name`` and ``colour`` of a level, for use with ``withColumns``."""
    return {
        "level_name": F.get(F.lit(list(LEVEL_NAMES)), level),
        "colour": F.get(F.lit(list(LEVEL_COLOURS)), level),
    }
