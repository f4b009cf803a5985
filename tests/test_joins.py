"""Tests for temporal, spatial and key-based joins against brute-force reference results."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellcast.functions.grid import Grid
from cellcast.operators import joins
from cellcast.operators.asof import join_nearest
from cellcast.operators.components import with_component
from cellcast.operators.intervals import IntervalIndex
from cellcast.operators.polygons import PolygonIndex
from cellcast.operators.stencil import CROSS, NEXT_FRAME, gather_neighbours
from tests import brute_force
from tests.awkward_data import make_box, ring
from tests.support import get_physical_plan, rows, table

SHAPE_SCHEMA = "name string, rings array<array<struct<x: double, y: double>>>"


def test_join_nearest_breaks_ties_by_earlier_time(spark):
    left_df = table(
        spark,
        [(1, -5), (1, 30), (1, 31), (1, 500), (1, None), (2, 0), (None, 0)],
        "k int, t long",
    )
    right_df = table(
        spark,
        [(1, 0, 1), (1, 60, 2), (1, 60, 3), (2, None, 4), (None, 0, 5)],
        "k int, t long, id long",
    )
    joined_df = join_nearest(left_df, right_df, ["k"], "t", "t", prefer_highest="id")
    assert joined_df.columns == ["k", "t", "t_right", "id"]
    assert [row[2:] for row in rows(joined_df)] == [
        (0, 1),
        (0, 1),
        (60, 3),
        (60, 3),
        *[(None, None)] * 3,
    ]


def test_join_nearest_matches_across_ranges_without_right_rows(spark, many_ranges):
    rng = random.Random(3)
    starts = [rng.randrange(1000) for _ in range(600)] + [500] * 300
    times = [3, 10, 20, 980, 990]
    left_df = table(spark, [(0, start) for start in starts], "k int, start long")
    right_df = table(
        spark, [(0, time, time) for time in times], "k int, time long, id long"
    )
    joined_df = join_nearest(
        left_df, right_df, ["k"], "start", "time", prefer_highest="id"
    ).select("start", "time")
    assert rows(joined_df) == sorted(
        (start, min(times, key=lambda time: abs(time - start))) for start in starts
    )


def test_join_nearest_supports_timestamps(spark):
    left_df = table(
        spark, [(1, datetime(2024, 1, 1, 12, 40))], "k int, start timestamp_ntz"
    )
    right_df = table(
        spark,
        [(1, datetime(2024, 1, 1, hour), hour) for hour in (12, 13)],
        "k int, time timestamp_ntz, id int",
    )
    assert (
        join_nearest(left_df, right_df, ["k"], "start", "time", prefer_highest="id")
        .first()
        .id
        == 13
    )


def test_interval_join_handles_any_interval_length(spark):
    rng = random.Random(4)
    intervals = [
        (0, start, start + rng.choice([0, -3, 1, 10, 700, 10**9]))
        for start in range(-200, 200, 7)
    ]
    intervals += [intervals[3], (1, -(2**63), 2**63 - 1)]
    points = list(product([0, 1, 2], [*range(-260, 260, 5), 10**12]))
    index = IntervalIndex.build(
        table(spark, intervals, "k int, a long, b long"),
        ["k"],
        "a",
        "b",
        usual_length=10,
    )
    points_df = table(spark, points, "k int, t long")

    expected = sorted(
        (k, t, a, b)
        for k, t in points
        for key, a, b in set(intervals)
        if key == k and a <= t < b
    )
    assert rows(index.matches(points_df, "t")) == expected
    assert rows(index.strays(points_df, "t")) == sorted(
        set(points) - {match[:2] for match in expected}
    )
    assert index.buckets.groupBy("a", "b").count().agg(F.max("count")).first()[0] <= 65


def test_interval_join_scans_points_once_with_multiple_bucket_widths(spark, tmp_path):
    table(spark, [(0, 5)], "k int, t long").write.parquet(str(tmp_path / "points"))
    index = IntervalIndex.build(
        table(spark, [(0, 0, 9), (0, 0, 10**9)], "k int, a long, b long"),
        ["k"],
        "a",
        "b",
        10,
    )
    matches_df = index.matches(spark.read.parquet(str(tmp_path / "points")), "t")
    assert (
        len(index.widths) == 2
        and get_physical_plan(matches_df).count("ReadSchema") == 1
    )


def test_aggregates_are_exact_for_heavily_overlapping_intervals(spark):
    rng = random.Random(8)
    intervals = {
        (0, start, start + rng.randrange(1, 900))
        for start in (rng.randrange(-600, 100) for _ in range(900))
    }
    intervals |= {(0, -512, 512), (0, 1 - 2**63, 2**63 - 1), (1, 0, 10), (1, 5, 2000)}
    points = [
        (rng.randrange(2), rng.randrange(-700, 1100), rng.randrange(10**6))
        for _ in range(1500)
    ]
    index = IntervalIndex.build(
        table(spark, intervals, "k int, a long, b long"),
        ["k"],
        "a",
        "b",
        usual_length=100,
    )
    assert rows(index.crowded_keys) == [(0,)]

    values_by_interval = {
        (key, a, b): [v for k, t, v in points if k == key and a <= t < b]
        for key, a, b in intervals
    }
    points_df = table(spark, [*points, (0, None, 1)], "k int, t long, v long")
    summary_df = index.summarize(
        points_df, "t", sums={"total": F.col("v")}, maxima={"peak": F.col("v")}
    )
    assert rows(summary_df) == sorted(
        (*interval, sum(values), max(values))
        for interval, values in values_by_interval.items()
        if values
    )


def test_point_in_polygon_excludes_boundaries_and_holes(spark):
    index = PolygonIndex.build(
        table(
            spark,
            [("square", [make_box(0, 0, 4, 4), make_box(1, 1, 2, 2)])],
            SHAPE_SCHEMA,
        )
    )
    outside = [
        (1.5, 1.5),
        (0.0, 2.0),
        (4.0, 4.0),
        (2.0, 4.0),
        (1.0, 1.5),
        (5.0, 5.0),
        (None, 1.0),
        (float("nan"), 1.0),
    ]
    located_df = index.locate(
        table(
            spark,
            [(3.0, 3.0), (0.5, 1.0), *outside],
            "longitude double, latitude double",
        )
    )
    assert located_df.count() == 10
    assert rows(located_df.filter("shape is not null").drop("shape")) == [
        (0.5, 1.0),
        (3.0, 3.0),
    ]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_point_in_polygon_matches_exact_reference_on_random_polygons(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(5)

    def make_random_ring(num_vertices):
        return ring(
            *(
                (float(rng.randint(-14, 14)), float(rng.randint(-6, 6)))
                for _ in range(num_vertices)
            )
        )

    shapes = [
        (
            name,
            [
                make_random_ring(7)[: rng.choice([7, 8])],
                make_random_ring(3),
                make_random_ring(3),
            ],
        )
        for name in "abcd"
    ]
    points = [(x / 2, y / 2) for x in range(-30, 31) for y in range(-13, 14)]

    def contains_point(rings, point):
        return [
            brute_force.locate_point_in_ring(point, vertices) for vertices in rings
        ] == ["inside", "outside", "outside"]

    expected = [
        (
            *point,
            next(
                (name for name, rings in shapes if contains_point(rings, point)), None
            ),
        )
        for point in points
    ]
    index = PolygonIndex.build(
        table(
            spark,
            [*shapes, ("no rings", None), ("no points", [[], None])],
            SHAPE_SCHEMA,
        )
    )
    located_df = index.locate(table(spark, points, "x double, y double"), "x", "y")
    assert rows(located_df.select("x", "y", "shape.name")) == expected


def test_stencil_wraps_columns_but_not_rows(spark):
    cells = [
        (0, r, c, None if (r, c) == (2, 0) else 3 * r + c + 1)
        for r in range(3)
        for c in range(3)
    ]
    grid_df = table(
        spark, [*cells, (1, 1, 1, 7)], "frame int, grid_r int, grid_c int, v int"
    )
    neighbours = {
        row[:3]: row[3:]
        for row in rows(
            gather_neighbours(grid_df, "v", {**CROSS, "next": NEXT_FRAME}, Grid(3, 3))
        )
    }
    assert neighbours[0, 1, 1] == (5, 2, 8, 6, 4, 7)
    assert neighbours[0, 0, 0] == (1, 0, 4, 2, 3, 0)
    assert neighbours[0, 2, 2] == (9, 6, 0, None, 8, 0)


@pytest.mark.parametrize("tile_side", [3, 16])
def test_connected_components_match_flood_fill(spark, tile_side):
    grid, rng = Grid(11, 20), random.Random(6)
    active_cells = {
        cell
        for cell in product(range(4), range(grid.rows), range(grid.cols))
        if rng.random() < 0.33
    }
    active_cells |= {
        (9, r, c)
        for r in range(grid.rows)
        for c in range(1, 19)
        if r % 2 == 0 or c == (1, 18)[r // 2 % 2]
    }
    labelled_df = with_component(
        table(spark, active_cells, "t int, grid_r int, grid_c int"),
        F.col("t"),
        grid,
        tile_side,
    )
    expected = [
        (*cell, first_cell[0] * grid.size + first_cell[1] * grid.cols + first_cell[2])
        for first_cell, *other_cells in brute_force.components(active_cells, grid.cols)
        for cell in (first_cell, *other_cells)
    ]
    assert rows(labelled_df) == sorted(expected)


def test_join_one_to_one_raises_on_missing_or_duplicate_key(spark):
    features_df = table(spark, [(1, 0.5), (2, 0.25)], "k int, x double")
    targets_df = table(spark, [(2, 1), (1, 0)], "k int, y int")
    assert rows(joins.join_one_to_one(features_df, targets_df, ["k"])) == [
        (1, 0.5, 0),
        (2, 0.25, 1),
    ]
    duplicated_df = targets_df.union(targets_df.filter("k = 2"))
    for join_inputs in [
        (features_df, targets_df.filter("k = 1")),
        (features_df.filter("k = 1"), targets_df),
        (features_df, duplicated_df),
    ]:
        with pytest.raises(PySparkException, match='pair up at {"k":2}'):
            joins.join_one_to_one(*join_inputs, ["k"]).count()
