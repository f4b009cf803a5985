"""Kendall's rank correlation (tau-b) without materializing pairs of rows.

Rows are first aggregated into a contingency table of counts per ``(x, y)``. Pairs are then counted by
sorting, in ``O(m log m)`` for ``m`` cells. A table too large for one task is partitioned into strips
(bins of adjacent values on one axis). Pairs within a strip are counted locally, and pairs across
strips are counted on the much smaller binned table. The result is exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cellcast.functions.columns import array_of, named, row_weight
from cellcast.operators.joins import broadcast_if_small, union_by_name
from cellcast.operators.ordering import value_bin, with_running_total, with_value_bins
from cellcast.sources.tables import create_small_df
from cellcast.workspace import checkpoint, checkpoint_with_count, repartition_by_keys

# Minimum absolute tau for a correlation to count as strong.
STRONG_TAU_THRESHOLD = 0.65
MAX_CELLS_PER_TASK = 1_000_000
PAIR_KEYS = ["column_a", "column_b"]

_SUM_COLUMNS = ("n", "score", "untied_x", "untied_y")
_MIN_BATCHES = 64
_CELLS_PER_BATCH = 20_000


def _exclusive_cumsum_by_run(weights: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    """Return the exclusive cumulative sum of ``weights`` within each run of equal ``run_ids``."""
    prefix_sums = weights.cumsum() - weights
    return prefix_sums - np.maximum.accumulate(
        prefix_sums * (np.diff(run_ids, prepend=-1) != 0)
    )


def _count_untied_pairs(
    table_ids: np.ndarray, ranks: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count the pairs of rows with different ranks in each contingency table."""
    rank_weights = np.bincount(ranks, weights)
    table_by_rank = np.empty(len(rank_weights), int)
    table_by_rank[ranks] = table_ids
    return np.bincount(
        table_by_rank,
        rank_weights * _exclusive_cumsum_by_run(rank_weights, table_by_rank),
    )


def _count_inversions(
    table_ids: np.ndarray, ranks: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count the rank inversions in each contingency table. Each pair is counted at its highest differing bit."""
    inversions = np.zeros(table_ids.max() + 1)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_set = (ranks >> bit) & 1 == 1
        inversions += np.bincount(
            table_ids,
            weights
            * ~is_set
            * _exclusive_cumsum_by_run(weights * is_set, ranks >> (bit + 1)),
        )
        order = np.argsort(is_set, kind="stable")
        table_ids = table_ids[order]
        ranks = ranks[order]
        weights = weights[order]
    return inversions


def _compute_batch_sums(cells: pa.Table) -> pa.Table:
    """Count rows, concordant minus discordant pairs, and pairs untied in x and in y, for each table in a batch."""
    keys = cells.drop_columns(["x", "y", "n"]).flatten()
    grouped = keys.append_column("row", [np.arange(len(keys))]).group_by(
        keys.column_names, use_threads=False
    )
    row_indices = grouped.aggregate([("row", "list")])["row_list"].combine_chunks()
    cells, table_ids = (
        cells.take(row_indices.flatten()),
        row_indices.value_parent_indices().to_numpy(),
    )

    def dense_rank(axis: str) -> np.ndarray:
        # Ranks keep increasing from one table to the next, so cross-table pairs never count as inversions.
        value_ranks = np.unique(cells[axis].to_numpy(), return_inverse=True)[1]
        return np.unique(
            table_ids * len(value_ranks) + value_ranks, return_inverse=True
        )[1]

    x = dense_rank("x")
    y = dense_rank("y")
    weights = cells["n"].to_numpy().astype(float)
    coarse_ranks, fine_ranks = (x, y) if x.max() <= y.max() else (y, x)
    order = np.lexsort((coarse_ranks, fine_ranks))
    discordant = _count_inversions(
        table_ids[order], coarse_ranks[order], weights[order]
    )
    untied_x, untied_y, untied_either = (
        _count_untied_pairs(table_ids, ranks, weights)
        for ranks in (x, y, np.arange(len(x)))
    )
    sums = [
        np.bincount(table_ids, weights),
        untied_x + untied_y - untied_either - 2 * discordant,
        untied_x,
        untied_y,
    ]
    return pa.table(
        [cells["_group"].take(row_indices.offsets[:-1]), *sums],
        names=["_group", *_SUM_COLUMNS],
    )


def _compute_group_sums(cells: DataFrame, n_cells: int, *extra_keys: str) -> DataFrame:
    """Compute the sums for each group's table. Small tables are batched to amortize the Python UDF call overhead."""
    schema = StructType(
        [
            cells.schema["_group"],
            *(StructField(name, DoubleType()) for name in _SUM_COLUMNS),
        ]
    )
    batch_id = F.pmod(
        F.xxhash64("_group", *extra_keys),
        max(_MIN_BATCHES, n_cells // _CELLS_PER_BATCH),
    )
    return (
        repartition_by_keys(cells.withColumn("_lot", batch_id), "_lot")
        .groupBy("_lot")
        .applyInArrow(_compute_batch_sums, schema)
    )


def _merge_strips(
    cells: DataFrame, axis: str, width: int
) -> tuple[DataFrame, DataFrame]:
    """Bin one axis into strips. Return the binned table and the sums for the pairs that binning turns into ties."""
    cells_per_value = cells.groupBy("_group", axis).agg(F.count("*").alias("_cells"))
    strips = with_value_bins(cells_per_value, ["_group"], axis, "_cells", width).drop(
        "_cells"
    )
    cells, n_cells = checkpoint_with_count(cells.join(strips, ["_group", axis]))
    strip_sums = _compute_group_sums(
        cells.filter(~F.col("alone")), n_cells, "bin"
    ).select("_group", "score", f"untied_{axis}")
    merged = (
        cells.withColumn(axis, F.col("bin"))
        .groupBy("_group", "x", "y")
        .agg(F.sum("n").alias("n"))
    )
    return merged, strip_sums


def kendall_tau(
    counts: DataFrame, keys: Sequence[str], max_cells_per_task: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """Compute ``n`` and the exact ``tau`` per group from distinct non-null ``(x, y)`` pairs and their counts ``n``.

    ``tau`` is null if either variable is constant.
    """
    return _compute_pair_sums(counts, keys, max_cells_per_task).select(
        *keys, "n", _tau().alias("tau")
    )


def _compute_pair_sums(
    counts: DataFrame, keys: Sequence[str], max_cells_per_task: int
) -> DataFrame:
    """Compute ``_SUM_COLUMNS`` per group; ``score`` is concordant minus discordant pairs."""
    cells = counts.select(F.struct(*keys).alias("_group"), "x", "y", "n")
    partial_sums = []
    while True:
        cells, n_cells = checkpoint_with_count(cells)
        max_group_size = (
            cells.groupBy("_group").count().agg(F.max("count")).first()[0]
            if n_cells > max_cells_per_task
            else n_cells
        )
        if max_group_size <= max_cells_per_task:
            break
        # Strips at least this wide shrink even a fully dense table to about a quarter of its size.
        width = max(max_cells_per_task // 2, 4 * math.isqrt(max_group_size))
        for axis in "xy":
            cells, strip_sums = _merge_strips(cells, axis, width)
            partial_sums.append(strip_sums)
    sums = _compute_group_sums(cells, n_cells)
    if partial_sums:
        sums = (
            union_by_name([sums, *partial_sums])
            .groupBy("_group")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
    return sums.select("_group.*", *_SUM_COLUMNS).withColumn(
        "n", F.col("n").cast("long")
    )


def _tau() -> Column:
    untied_product = F.col("untied_x") * F.col("untied_y")
    return F.when(
        untied_product > 0,
        F.greatest(
            F.lit(-1.0), F.least(F.lit(1.0), F.col("score") / F.sqrt(untied_product))
        ),
    )


def is_strong(tau: Column, threshold: float = STRONG_TAU_THRESHOLD) -> Column:
    """Return whether ``abs(tau)`` is at least ``threshold``; false for null."""
    return F.coalesce(F.abs(tau) >= threshold, F.lit(False))


def pair_counts(
    df: DataFrame, pairs: Sequence[tuple[str, str]], weight: str | None = None
) -> DataFrame:
    """Build the contingency table for each pair of columns from the rows where both are non-null."""
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    index_pairs = array_of(
        f"struct({columns.index(a)}, {columns.index(b)})" for a, b in pairs
    )
    values = F.array(*(named(name).cast("double") for name in columns))
    return (
        df.select(values.alias("_values"), row_weight(weight).alias("n"))
        .select("*", F.inline(index_pairs).alias("a", "b"))
        .select(
            "a",
            "b",
            F.col("_values")[F.col("a")].alias("x"),
            F.col("_values")[F.col("b")].alias("y"),
            "n",
        )
        .groupBy("a", "b", "x", "y")
        .agg(F.sum("n").alias("n"))
        .dropna()
        .select(
            *(
                F.lit(columns)[F.col(index_col)].alias(name)
                for index_col, name in zip("ab", PAIR_KEYS)
            ),
            "x",
            "y",
            "n",
        )
    )


def _fill_missing_pairs(
    correlations: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    spine = create_small_df(
        correlations.sparkSession, pairs, "column_a string, column_b string"
    )
    return spine.join(correlations, PAIR_KEYS, "left").fillna(0, subset=["n"])


def kendall_matrix(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``n`` and ``tau`` for every ordered column pair. The diagonal is 1 for columns with a non-null value."""
    pairs = [*combinations(columns, 2), *zip(columns, columns)]
    upper_triangle = _fill_missing_pairs(
        kendall_tau(pair_counts(df, pairs, weight), PAIR_KEYS), pairs
    )
    a, b = map(F.col, PAIR_KEYS)
    symmetric_pairs = F.array_distinct(
        F.array(F.struct(a, b), F.struct(b.alias(PAIR_KEYS[0]), a.alias(PAIR_KEYS[1])))
    )
    with_diagonal = upper_triangle.withColumn(
        "tau", F.when((a == b) & (F.col("n") > 0), 1.0).otherwise(F.col("tau"))
    )
    return with_diagonal.select(F.inline(symmetric_pairs), "n", "tau")


def approximate_kendall(
    df: DataFrame, columns: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Compute ``n`` and ``tau`` for each pair of finite numeric columns, guaranteed to be within ``tolerance``.

    Adjacent values are merged into bins of at most ``bin_size`` rows. This omits fewer than ``n * bin_size / 2`` pairs
    per column from the numerator, while the denominator stays exact, so each column pair derives its own bin size from
    the tolerance. Every value is joined to its rank range, which determines its bin for any bin size.
    """
    rows = df.select(
        *(
            (named(name).cast("double") + 0.0).alias(f"_value{i}")
            for i, name in enumerate(columns)
        )
    )
    counts = (
        rows.select(F.posexplode(F.array(*rows.columns)).alias("at", "value"))
        .groupBy("at", "value")
        .count()
    )
    cumulative_counts = checkpoint(with_running_total(counts, ["at"], "value", "count"))
    count = F.col("count").cast("decimal(18,0)")
    totals = (
        cumulative_counts.groupBy("at")
        .agg(F.count("*"), F.sum("count"), F.sum(count * count))
        .collect()
    )
    n_rows, untied, cardinalities = (
        0,
        dict.fromkeys(columns, 0.0),
        dict.fromkeys(columns, 0),
    )
    for i, n_distinct, n_rows, sum_of_squares in totals:
        untied[columns[i]], cardinalities[columns[i]] = (
            n_rows**2 - int(sum_of_squares)
        ) / 2, n_distinct
    for i, name in enumerate(columns):
        column_counts = cumulative_counts.filter(F.col("at") == i)
        ranks = column_counts.select(
            *(
                F.col(field).alias(f"_{field}{i}")
                for field in ("value", "before", "count")
            )
        )
        rows = rows.join(broadcast_if_small(ranks, cardinalities[name]), f"_value{i}")

    def build_binned_cell(a: str, b: str) -> Column:
        bin_size = max(
            int(tolerance * math.sqrt(untied[a] * untied[b]) / max(n_rows, 1)), 1
        )
        x, y = (
            value_bin(F.col(f"_before{i}"), F.col(f"_count{i}"), bin_size)
            for i in map(columns.index, (a, b))
        )
        return F.struct(
            F.lit(a).alias(PAIR_KEYS[0]),
            F.lit(b).alias(PAIR_KEYS[1]),
            x.alias("x"),
            y.alias("y"),
        )

    pairs = list(combinations(columns, 2))
    cells = rows.select(
        F.inline(F.array(*(build_binned_cell(*pair) for pair in pairs)))
    )
    sums = _compute_pair_sums(
        cells.groupBy(cells.columns).agg(F.count("*").alias("n")),
        PAIR_KEYS,
        MAX_CELLS_PER_TASK,
    )
    exact_untied = F.create_map(
        *(F.lit(item) for entry in untied.items() for item in entry)
    )
    sums = sums.withColumns(
        {
            "untied_x": exact_untied[F.col("column_a")],
            "untied_y": exact_untied[F.col("column_b")],
        }
    )
    return _fill_missing_pairs(sums.select(*PAIR_KEYS, "n", _tau().alias("tau")), pairs)
