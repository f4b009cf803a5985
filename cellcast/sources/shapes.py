"""Read country boundaries as one row per polygon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import require_columns

SHAPE_COLUMNS = ("shape_id", "country_code", "country_name", "rings")

# Nesting depth varies by geometry type, so coordinates are read as strings and parsed once the type is known.
_GEOMETRY_SCHEMA = "struct<type: string, coordinates: string>"
_FEATURE_COLLECTION_SCHEMA = f"features array<struct<properties: map<string, string>, geometry: {_GEOMETRY_SCHEMA}>>"
_POLYGON_SCHEMA = "array<array<array<double>>>"


def read_geojson(
    spark: SparkSession, path: str, code_property: str, name_property: str
) -> DataFrame:
    """Read GeoJSON feature collections, exploding MultiPolygons into one row per polygon and dropping points and lines."""
    feature_collections = (
        spark.read.schema(_FEATURE_COLLECTION_SCHEMA)
        .options(multiLine=True, mode="FAILFAST")
        .json(path)
    )
    geometry_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    polygon_array = F.coalesce(
        F.when(
            geometry_type == "Polygon",
            F.array(F.from_json(coordinates, _POLYGON_SCHEMA)),
        ),
        F.when(
            geometry_type == "MultiPolygon",
            F.from_json(coordinates, f"array<{_POLYGON_SCHEMA}>"),
        ),
    )
    polygons = feature_collections.select(F.inline("features")).select(
        F.col("properties")[code_property].alias("country_code"),
        F.col("properties")[name_property].alias("country_name"),
        F.explode(polygon_array).alias("rings"),
    )
    rings = F.expr(
        "transform(rings, ring -> transform(ring, point -> named_struct('x', point[0], 'y', point[1])))"
    )
    return polygons.withColumns(
        {"shape_id": F.xxhash64(*polygons.columns), "rings": rings}
    ).select(*SHAPE_COLUMNS)


def read_shapes(
    spark: SparkSession,
    path: str,
    code_property: str = "country_code",
    name_property: str = "country_name",
) -> DataFrame:
    """Read ``.geojson`` and ``.json`` paths with ``read_geojson``, and all other paths as Parquet."""
    if path.rstrip("/").lower().endswith((".geojson", ".json")):
        return read_geojson(spark, path, code_property, name_property)
    shapes = spark.read.parquet(path)
    require_columns(shapes, SHAPE_COLUMNS)
    return shapes
