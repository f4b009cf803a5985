"""Gather each cell's spatial and temporal neighbours from a sparse series of grids."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import array_of, named
from cellcast.functions.grid import CELL, WORLD, Grid


class Offset(NamedTuple):
    """A neighbour's position relative to a cell, in rows south, columns east and frames ahead."""

    rows: int = 0
    cols: int = 0
    frames: int = 0


DIRECTIONS = {
    "north": Offset(rows=-1),
    "south": Offset(rows=1),
    "east": Offset(cols=1),
    "west": Offset(cols=-1),
}
CROSS = {"center": Offset(), **DIRECTIONS}
NEXT_FRAME = Offset(frames=1)


def block(radius: int) -> dict[str, Offset]:
    """Return the offsets of the square neighbourhood within ``radius``, in row-major order from the north-west."""
    deltas = range(-radius, radius + 1)
    return {
        f"at_{rows + radius}_{cols + radius}": Offset(rows, cols)
        for rows in deltas
        for cols in deltas
    }


def gather_neighbours(
    cells: DataFrame, value_col: str, offsets: Mapping[str, Offset], grid: Grid = WORLD
) -> DataFrame:
    """Return one column per offset for every ``frame`` and cell whose stencil includes at least one of ``cells``.

    Missing cells and cells beyond a pole are treated as 0, nulls are preserved, and grid columns wrap around.
    Each input value is scattered to the cells whose stencil includes it, so any number of offsets takes
    a single shuffle and empty regions require no work.
    """
    field = cells.schema[value_col]
    # Encode nulls as NaN, because sum ignores nulls.
    encoded_value = (
        F.coalesce(named(value_col).cast("double"), F.lit(math.nan))
        if field.nullable
        else named(value_col)
    )
    decode_template = "nanvl({}, null)" if field.nullable else "coalesce({}, 0)"

    slots = array_of(
        f"struct({slot}, {o.rows}, {o.cols}, {o.frames})"
        for slot, o in enumerate(offsets.values())
    )
    scattered_df = (
        cells.select("*", F.inline(slots).alias("_slot", "_rows", "_cols", "_frames"))
        .select(
            (F.col("frame") - F.col("_frames")).alias("frame"),
            (F.col("grid_r") - F.col("_rows")).alias("grid_r"),
            F.pmod(F.col("grid_c") - F.col("_cols"), grid.cols).alias("grid_c"),
            "_slot",
            encoded_value.alias("_value"),
        )
        .filter(F.col("grid_r").between(0, grid.rows - 1))
    )
    neighbour_cols = [
        F.expr(decode_template.format(f"sum(if(_slot = {slot}, _value, 0))"))
        .cast(field.dataType)
        .alias(name)
        for slot, name in enumerate(offsets)
    ]
    return scattered_df.groupBy("frame", *CELL).agg(*neighbour_cols)
