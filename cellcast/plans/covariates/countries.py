"""Point-in-polygon country lookup for grid cells and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.grid import CELL, WORLD, Grid
from cellcast.functions.levels import settled
from cellcast.operators.joins import broadcast_if_small
from cellcast.operators.polygons import PolygonIndex

SHAPES_TABLE = "country_shapes"


def build_country_index(shapes: DataFrame) -> PolygonIndex:
    """Index the shapes that have a country code. Overlaps resolve to the lowest code, then the lowest shape ID."""
    valid_shapes = shapes.filter(F.col("country_code").isNotNull())
    return PolygonIndex.build(
        valid_shapes.select("country_code", "shape_id", "country_name", "rings")
    )


def cell_countries(shapes: DataFrame, grid: Grid = WORLD) -> DataFrame:
    """Return every cell with its centre and the ``country_code`` at that point, or null if no country matches."""
    geocoded_df = build_country_index(shapes).locate(
        grid.cells(shapes.sparkSession).withColumns(grid.centre())
    )
    return geocoded_df.withColumn("country_code", F.col("shape.country_code")).drop(
        "shape"
    )


def locate_events(events: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add the ``shape_id`` and ``country_code`` at each event's location, and whether the reported country matches."""
    geocoded_df = build_country_index(shapes).locate(events)
    name_matches = (F.col("shape.country_name") == F.col("country")).alias(
        "name_agrees"
    )
    return geocoded_df.select(
        *events.columns, "shape.shape_id", "shape.country_code", name_matches
    )


def severity_by_country(
    cells: DataFrame, shapes: DataFrame, grid: Grid = WORLD
) -> DataFrame:
    """Aggregate a heat map by month and country. Cells outside all countries form one group."""
    country_lookup = cell_countries(shapes, grid).select(
        *CELL,
        "country_code",
        F.count("*").over(Window.partitionBy("country_code")).alias("country_cells"),
    )
    totals = (
        cells.join(broadcast_if_small(country_lookup, grid.size), list(CELL))
        .groupBy("month", "country_code")
        .agg(
            settled(F.sum("deaths")).alias("deaths"),
            F.max("level").alias("max_level"),
            F.count_if(F.col("level") > 0).alias("active_cells"),
            F.max("country_cells").alias("country_cells"),
        )
    )
    return totals.withColumn(
        "active_share", F.col("active_cells") / F.col("country_cells")
    )
