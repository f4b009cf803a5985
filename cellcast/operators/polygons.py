"""Planar point-in-polygon joins using ray casting.

Polygons are indexed by map tile, and each tile stores only the edges that an eastward ray from
inside it can intersect. Each point joins to at most one tile, so rows are never duplicated, and
points are not shuffled as long as the tiles are small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.grid import Grid
from cellcast.functions.numbers import is_finite
from cellcast.operators.joins import broadcast_if_small
from cellcast.workspace import checkpoint_with_metrics, repartition_by_keys

# Use short, wide tiles: a horizontal ray intersects few edges in a thin band, regardless of its width.
TILES = Grid(rows=180, cols=36)

_TILE = ["_band", "_tile"]
_EDGE_BYTES = 48


def ring_edges(shapes: DataFrame, rings_col: str = "rings") -> DataFrame:
    """Return one row per edge: ``shape`` (a struct of the other columns), ``ring`` (0 is the exterior) and endpoints.

    ``(x1, y1)`` is the lower endpoint, regardless of winding order. Open rings are closed.
    """
    vertices = F.transform(
        F.filter("_ring", lambda point: is_finite(point["x"]) & is_finite(point["y"])),
        lambda point: F.struct(point["y"].alias("y"), point["x"].alias("x")),
    )
    next_vertices = F.concat(
        F.slice("_from", 2, F.size("_from")), F.slice("_from", 1, 1)
    )
    lower = F.least("_from", "_to")
    upper = F.greatest("_from", "_to")
    return (
        shapes.select(
            F.struct(*shapes.drop(rings_col).columns).alias("shape"),
            F.posexplode(rings_col).alias("ring", "_ring"),
        )
        .filter(F.col("_ring").isNotNull())
        .select("shape", "ring", vertices.alias("_from"))
        .withColumn("_to", next_vertices)
        .select("shape", "ring", F.inline(F.arrays_zip("_from", "_to")))
        .select(
            "shape",
            "ring",
            lower.x.alias("x1"),
            lower.y.alias("y1"),
            upper.x.alias("x2"),
            upper.y.alias("y2"),
        )
    )


def _count_ray_crossings(edges: Column, x: Column, y: Column) -> Column:
    """Count the edges crossed by an eastward ray from the point. Return null if the point lies on an edge."""

    def add_crossing(count: Column, edge: Column) -> Column:
        cross_product = (edge.x2 - edge.x1) * (y - edge.y1) - (edge.y2 - edge.y1) * (
            x - edge.x1
        )
        return (
            F.when(
                (y < edge.y1) | (y > edge.y2) | (x > F.greatest(edge.x1, edge.x2)),
                count,
            )
            .when(
                (x < F.least(edge.x1, edge.x2)) | (cross_product > 0),
                count + (y < edge.y2).cast("int"),
            )
            .when(cross_product < 0, count)
        )

    return F.aggregate(edges, F.lit(0), add_crossing)


@dataclass(frozen=True)
class PolygonIndex:
    """A reusable, tile-based spatial index for point-in-polygon lookups."""

    tiles: DataFrame
    grid: Grid

    @classmethod
    def build(
        cls, shapes: DataFrame, rings_col: str = "rings", grid: Grid = TILES
    ) -> PolygonIndex:
        """Build an index from shapes whose ``rings_col`` holds an exterior ring followed by any holes.

        The other columns must uniquely identify each shape. Where shapes overlap, the one that sorts
        first by these columns takes precedence.
        """
        min_x = F.least("x1", "x2")
        max_x = F.greatest("x1", "x2")
        candidate_edges = F.filter(
            "edges",
            lambda edge: grid.column(F.greatest(edge.x1, edge.x2)) >= F.col("_tile"),
        )
        bands = F.sequence(grid.row_south(F.col("y1")), grid.row_south(F.col("y2")))
        tiles = (
            repartition_by_keys(
                ring_edges(shapes, rings_col).withColumn("_band", F.explode(bands)),
                "_band",
            )
            .groupBy("_band", "shape", "ring")
            .agg(
                F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
                F.sequence(grid.column(F.min(min_x)), grid.column(F.max(max_x))).alias(
                    "_tiles"
                ),
            )
            .withColumn("_tile", F.explode("_tiles"))
            .withColumn("edges", candidate_edges)
            .groupBy(*_TILE)
            .agg(
                F.collect_list(F.struct("shape", "ring", "edges")).alias("_rings"),
                F.sum(
                    _EDGE_BYTES * (F.size("edges") + 1)
                    + F.octet_length(F.to_json("shape"))
                ).alias("_bytes"),
            )
        )
        checkpointed, metrics = checkpoint_with_metrics(
            tiles, rows=F.count("*"), width=F.ceil(F.avg("_bytes"))
        )
        return cls(
            broadcast_if_small(
                checkpointed.drop("_bytes"), metrics["rows"], metrics["width"]
            ),
            grid,
        )

    def locate(
        self, points: DataFrame, x_col: str = "longitude", y_col: str = "latitude"
    ) -> DataFrame:
        """Add the ``shape`` that strictly contains each point, or null. Points on edges or in holes don't match."""
        px, py = F.col(x_col), F.col(y_col)

        def contains_point(ring: Column) -> Column:
            # A point on the boundary counts as inside a hole, but outside an exterior ring.
            return F.coalesce(
                _count_ray_crossings(ring.edges, px, py) % 2 == 1, ring.ring > 0
            )

        def is_outside_holes(hit: Column) -> Column:
            return ~F.exists(
                "_hits", lambda other: (other.ring > 0) & (other.shape == hit.shape)
            )

        return (
            points.withColumns(
                {"_band": self.grid.row_south(py), "_tile": self.grid.column(px)}
            )
            .join(self.tiles, _TILE, "left")
            .withColumn("_hits", F.filter("_rings", contains_point))
            .withColumn(
                "shape", F.array_min(F.filter("_hits", is_outside_holes)["shape"])
            )
            .drop(*_TILE, "_rings", "_hits")
        )
