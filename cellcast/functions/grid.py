"""Map coordinates to the cells of a regular global latitude/longitude grid."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.numbers import is_finite

CELL = ("grid_r", "grid_c")


@dataclass(frozen=True)
class Grid:
    """A grid of ``rows`` by ``cols`` equal cells covering the globe.

    Maps number rows from the north (``grid_r``); the panel's ``cell_id`` numbers them from the
    south. A point on a cell boundary gets the higher row index in both schemes, so the two are
    not mirror images there. Finite out-of-range coordinates are clamped to the border cells;
    missing coordinates yield null.
    """

    rows: int = 100
    cols: int = 200

    def __post_init__(self) -> None:
        if min(self.rows, self.cols) < 1 or self.size >= 2**31:
            raise ValueError(
                f"A grid needs between 1 and 2^31 - 1 cells, not {self.rows} x {self.cols}"
            )

    @property
    def size(self) -> int:
        return self.rows * self.cols

    @property
    def lat_step(self) -> float:
        return 180 / self.rows

    @property
    def lon_step(self) -> float:
        return 360 / self.cols

    def row_north(self, latitude: Column) -> Column:
        """Return the row index of a latitude, with row 0 at the north pole."""
        return _index(90.0 - latitude.cast("double"), self.lat_step, self.rows)

    def row_south(self, latitude: Column) -> Column:
        """Return the row index of a latitude, with row 0 at the south pole."""
        return _index(latitude.cast("double") + 90.0, self.lat_step, self.rows)

    def column(self, longitude: Column) -> Column:
        """Return the column index of a longitude, with column 0 starting at 180 degrees west."""
        return _index(longitude.cast("double") + 180.0, self.lon_step, self.cols)

    def cell_id(self, latitude: Column, longitude: Column) -> Column:
        """Return the cell ID of a point, numbered in row-major order from the south-west corner."""
        return self.row_south(latitude) * self.cols + self.column(longitude)

    def locate(self, latitude: Column, longitude: Column) -> list[Column]:
        """Return the ``grid_r`` and ``grid_c`` map indices of a point."""
        return [
            self.row_north(latitude).alias("grid_r"),
            self.column(longitude).alias("grid_c"),
        ]

    def unravel(self, flat_index: Column) -> list[Column]:
        """Convert a flat row-major cell index to ``grid_r`` and ``grid_c``."""
        return [
            F.floor(flat_index / self.cols).cast("int").alias("grid_r"),
            (flat_index % self.cols).cast("int").alias("grid_c"),
        ]

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``grid_r`` and ``grid_c`` with one row per cell."""
        return spark.range(self.size).select(self.unravel(F.col("id")))

    def centre(self) -> dict[str, Column]:
        """Return the ``latitude`` and ``longitude`` of each row's cell centre, for use with ``withColumns``."""
        rows_below = self.rows - 1 - F.col("grid_r")
        return {
            "latitude": (self.lat_step / 2 - 90) + self.lat_step * rows_below,
            "longitude": (self.lon_step / 2 - 180) + self.lon_step * F.col("grid_c"),
        }


def _index(degrees: Column, step: float, num_cells: int) -> Column:
    # greatest and least skip nulls, so without the guard a missing coordinate would map to a border cell.
    clamped = F.greatest(
        F.lit(0), F.least(F.lit(num_cells - 1), F.floor(degrees / step))
    )
    return F.when(is_finite(degrees), clamped.cast("int"))


WORLD = Grid()
