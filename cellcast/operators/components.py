"""Connected-component labelling of grid cells in space and time.

Components are computed per tile and merged across progressively larger tiles. Each task processes only
the edges that cross its subtile boundaries, so its input is bounded by the tile geometry. The number
of iterations depends on the grid size rather than the graph diameter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.grid import WORLD, Grid
from cellcast.workspace import checkpoint

TILE_SIDE = 16


def _find_component_roots(links: pa.Table) -> pa.Table:
    """Map each non-root node in a tile's edge list to the smallest node in its component, using union-find."""
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return pa.table({"_node": nodes[is_non_root], "_root": nodes[root[is_non_root]]})


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("_node", column), column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")


def with_component(
    cells: DataFrame, period: Column, grid: Grid = WORLD, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Add a ``component`` ID to each row. Rows must be unique on ``period``, ``grid_r`` and ``grid_c``.

    Rows are connected if their cells share a side in the same period (grid columns wrap around) or they
    occupy the same cell in consecutive periods. The component ID is its smallest node ID, computed as
    ``period * grid.size + grid_r * grid.cols + grid_c``.
    """
    if tile_side < 2:
        raise ValueError("A tile must be at least two cells wide")
    row, col = F.col("grid_r"), F.col("grid_c")

    def encode_node_id(t: Column, r: Column, c: Column) -> Column:
        return t.cast("long") * grid.size + r * grid.cols + c

    labelled = checkpoint(
        cells.withColumn("component", encode_node_id(period, row, col))
    )
    forward_neighbours = [
        (period + 1, row, col),
        (period, row + 1, col),
        (period, row, (col + 1) % grid.cols),
    ]
    dst_nodes = F.array(
        *(
            F.struct(encode_node_id(t, r, c).alias("b"), r.alias("b_r"), c.alias("b_c"))
            for t, r, c in forward_neighbours
        )
    )
    links = (
        labelled.select(F.col("component").alias("a"), row, col, F.inline(dst_nodes))
        .filter(F.col("b_r") < grid.rows)
        .join(labelled.select(F.col("component").alias("b")), "b", "left_semi")
    )

    side = tile_side
    while True:
        tile_keys = [
            F.floor(row / side).alias("_tile_r"),
            F.floor(col / side).alias("_tile_c"),
        ]
        is_within_tile = (F.floor(F.col("b_r") / side) == tile_keys[0]) & (
            F.floor(F.col("b_c") / side) == tile_keys[1]
        )
        links_by_tile = (
            links.filter(is_within_tile)
            .select("a", "b", *tile_keys)
            .groupBy("_tile_r", "_tile_c")
        )
        roots = checkpoint(
            links_by_tile.applyInArrow(_find_component_roots, "_node long, _root long")
        )
        labelled = _relabel(labelled, "component", roots)
        if side >= max(grid.rows, grid.cols):
            return labelled.select(*cells.columns, "component")
        links = _relabel(
            _relabel(links.filter(~is_within_tile), "a", roots), "b", roots
        )
        side *= tile_side
