"""Measure class imbalance and correct it by resampling.

All random values are derived by hashing the seed and a key, so results don't depend on row order,
partitioning or task retries. Label columns must have low cardinality and no nulls.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import named, quoted
from cellcast.functions.hashing import uniform, uniform_below
from cellcast.operators.joins import broadcast_if_small, union_by_name
from cellcast.operators.neighbours import nearest_neighbours
from cellcast.operators.ordering import number_rows
from cellcast.workspace import checkpoint

log = logging.getLogger(__name__)

Label = int | str

SEED = 42
SMOTE_NEIGHBOURS = 5


def class_distribution(
    df: DataFrame, label: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and ``share`` for each label, overall or per group."""
    counts = df.groupBy(*group_by, label).agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*group_by))
    )


def class_sizes(df: DataFrame, label: str) -> dict[Label, int]:
    """Return the row count for each label, sorted by label."""
    return dict(sorted(df.groupBy(label).count().collect()))


def value_by_class(label: str, values: Mapping[Label, float]) -> Column:
    """Map each row's label to its constant in ``values``, defaulting to 0."""
    return F.coalesce(
        *(F.when(F.col(label) == key, value) for key, value in values.items()),
        F.lit(0).cast("long"),
    )


def undersample(
    df: DataFrame, keys: Sequence[str], label: str, seed: int = SEED
) -> DataFrame:
    """Downsample every class to the size of the smallest, without replacement.

    Keeps the rows with the lowest random sort keys in each class. Adds ``draw_no``, the 1-based
    rank within the class, and ``class_size``, the row count before sampling.
    """
    sizes = class_sizes(df, label)
    target_size = min(sizes.values(), default=0)
    with_random_key = df.withColumn("_ticket", uniform(seed, "undersample", *keys))

    # Prefilter on the random key to sort fewer rows; retry with higher thresholds if any class has too few.
    expected_count = target_size + 6 * math.sqrt(target_size) + 20
    while True:
        thresholds = {key: expected_count / size for key, size in sizes.items()}
        candidates = checkpoint(
            with_random_key.filter(F.col("_ticket") < value_by_class(label, thresholds))
        )
        candidate_counts = class_sizes(candidates, label)
        if all(candidate_counts.get(key, 0) >= target_size for key in sizes):
            break
        expected_count *= 2

    offsets = dict(
        zip(candidate_counts, accumulate(candidate_counts.values(), initial=0))
    )
    ranked = number_rows(
        candidates, [label, "_ticket", *keys], "draw_no", start=1
    ).withColumns(
        {
            "draw_no": F.col("draw_no") - value_by_class(label, offsets),
            "class_size": value_by_class(label, sizes),
        }
    )
    return ranked.filter(F.col("draw_no") <= target_size).drop("_ticket")


def _consecutive_ranges(sizes: Mapping[Label, int]) -> dict[Label, range]:
    """Return each class's range of row numbers when rows are numbered consecutively by class."""
    offsets = accumulate(sizes.values(), initial=0)
    return {
        key: range(offset, offset + size)
        for (key, size), offset in zip(sizes.items(), offsets)
    }


def _with_nearest_neighbours(
    numbered: DataFrame, group: Column, num_neighbours: int
) -> DataFrame:
    """Add the row numbers of each row's nearest neighbours (``partners``) and their maximum distance (``reach``).

    A row with no neighbours uses itself, at distance 0.
    """
    points = numbered.select(
        F.col("_number").alias("id"), group.alias("group"), "vector"
    )
    neighbours = (
        nearest_neighbours(points, num_neighbours)
        .groupBy(F.col("id").alias("_number"))
        .agg(
            F.sort_array(F.collect_list("neighbour_id")).alias("partners"),
            F.max("distance").alias("reach"),
        )
    )
    defaults = {
        "partners": F.coalesce("partners", F.array("_number")),
        "reach": F.coalesce("reach", F.lit(0.0)),
    }
    return numbered.join(neighbours, "_number", "left").withColumns(defaults)


@dataclass(frozen=True)
class Smote:
    """Oversample every class to the size of the largest using SMOTE (Chawla et al., 2002).

    Each synthetic row is a random interpolation between a randomly sampled real row and one of its
    nearest neighbours in the same class. Samples are generated as a range and joined to their source
    rows, so the work is evenly distributed even when a tiny class is heavily oversampled.

    ``sources`` holds the real rows of the minority classes, each with its feature ``vector`` and its
    ``reach``: the distance to the farthest neighbour eligible for interpolation.
    """

    real: DataFrame
    sources: DataFrame
    source_numbers: dict[Label, range]
    class_size: int
    keys: list[str]
    features: list[str]
    label: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        features: Sequence[str],
        label: str,
        num_neighbours: int = SMOTE_NEIGHBOURS,
    ) -> Smote:
        """Find the nearest neighbours of every minority-class row."""
        sizes = class_sizes(df, label)
        majority_size = max(sizes.values(), default=0)
        row_ranges = _consecutive_ranges(
            {key: size for key, size in sizes.items() if size < majority_size}
        )

        vector = F.array(*map(named, features)).cast("array<double>").alias("vector")
        minority_rows = df.filter(F.col(label).isin(list(row_ranges))).select(
            *keys, label, vector
        )
        class_index = value_by_class(
            label, {key: index for index, key in enumerate(row_ranges)}
        )
        sources = checkpoint(
            _with_nearest_neighbours(
                number_rows(minority_rows, [label, *keys], "_number"),
                class_index,
                num_neighbours,
            )
        )
        return cls(
            df.select(*keys, label, *features),
            sources,
            row_ranges,
            majority_size,
            list(keys),
            list(features),
            label,
        )

    def sources_to_join(self) -> DataFrame:
        """Return ``sources``, with a broadcast hint if it is small enough."""
        row_count = sum(map(len, self.source_numbers.values()))
        return broadcast_if_small(
            self.sources, row_count, bytes_per_row=8 * len(self.real.columns) + 128
        )

    def _draws(self, seed: int) -> DataFrame:
        """Return one row per synthetic sample, with its per-class ``draw_no`` and its source row's ``_number``."""
        spark = self.real.sparkSession
        samples = [spark.range(0).selectExpr("id as draw_no", "id as _number")]
        for key, row_range in self.source_numbers.items():
            source_number = row_range.start + uniform_below(
                len(row_range), seed, f"source of {key}", "draw_no"
            )
            class_samples = spark.range(1, self.class_size - len(row_range) + 1).toDF(
                "draw_no"
            )
            samples.append(class_samples.withColumn("_number", source_number))
        return union_by_name(samples)

    def balanced(self, seed: int = SEED) -> DataFrame:
        """Return all real and synthetic rows, with an ``is_synthetic`` flag.

        A synthetic row inherits its source row's keys and stores its neighbour's keys as
        ``partner_<key>``. ``draw_no`` is 0 for real rows; together with the keys it identifies a row.
        """
        sources = self.sources_to_join()
        partner_keys = {key: f"partner_{key}" for key in self.keys}
        partner_aliases = {
            "_number": "_partner",
            "vector": "_partner_vector",
            **partner_keys,
        }
        partner_index = uniform_below(
            F.size("partners"), seed, "partner", self.label, "draw_no"
        ).cast("int")
        interpolation_sql = (
            "vector[{0}] + _step * (_partner_vector[{0}] - vector[{0}]) as {1}"
        )
        synthetic = (
            self._draws(seed)
            .join(sources, "_number")
            .withColumn("_partner", F.col("partners")[partner_index])
            .join(
                sources.select(*partner_aliases).withColumnsRenamed(partner_aliases),
                "_partner",
            )
            .withColumn("_step", uniform(seed, "step", self.label, "draw_no"))
            .select(
                *self.keys,
                "draw_no",
                self.label,
                *(
                    F.expr(interpolation_sql.format(index, quoted(name)))
                    for index, name in enumerate(self.features)
                ),
                *partner_keys.values(),
            )
        )
        combined = union_by_name(
            [self.real.withColumn("draw_no", F.lit(0).cast("long")), synthetic]
        )
        return combined.withColumn("is_synthetic", F.col("draw_no") > 0)


def balance_classes(
    df: DataFrame,
    method: str,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    seed: int = SEED,
) -> DataFrame:
    """Balance classes with ``smote`` or ``undersample``. Other methods log a warning and return ``df`` unchanged."""
    if method == "smote":
        return Smote.fit(df, keys, features, label).balanced(seed)
    if method == "undersample":
        return undersample(df, keys, label, seed).select(df.columns)
    log.warning("Unknown balancing method %r: the classes stay as they are", method)
    return df
