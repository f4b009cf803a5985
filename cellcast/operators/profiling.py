"""Profile all columns of a table in one scan: missing values, cardinality, skew and sentinel values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from cellcast.functions.columns import array_of, float_columns, named, string_columns
from cellcast.functions.numbers import nan_to_null
from cellcast.functions.text import is_marker
from cellcast.operators.joins import broadcast_if_small
from cellcast.sources.tables import create_small_df
from cellcast.workspace import checkpoint

# Value frequencies are reported for columns with fewer distinct values than this.
LOW_CARDINALITY = 20

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _normalize_values(df: DataFrame) -> list[Column]:
    """Return all columns, normalizing NaN to null and -0.0 to 0.0."""
    float_cols = float_columns(df)
    return [
        nan_to_null(named(name)) + 0.0 if name in float_cols else named(name)
        for name in df.columns
    ]


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the ``column_name``, 1-based ``position`` and ``data_type`` of each column."""
    rows = [
        (name, position, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return create_small_df(
        df.sparkSession, rows, "column_name string, position int, data_type string"
    )


def _as_text(slot: StructField) -> Column:
    value = F.col(slot.name)
    if isinstance(slot.dataType, DoubleType):
        return F.when(
            value.isNotNull(),
            F.replace(F.format_string("%.6f", value), F.lit("Infinity"), F.lit("inf")),
        )
    return value.cast("string")


@dataclass(frozen=True)
class ValueCounts:
    """Value counts, including nulls, for every column of a table.

    All columns are counted in one aggregation. Values are unpivoted into one column (slot) per data
    type, which avoids casting them to strings.
    """

    table: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> ValueCounts:
        """Compute the value counts of a DataFrame, treating NaN as null."""
        values = _normalize_values(df)
        types = [field.dataType for field in df.select(values).schema]
        slots = {
            f"_slot{i}": data_type for i, data_type in enumerate(dict.fromkeys(types))
        }

        def build_entry(i: int) -> Column:
            slot_values = [
                (values[i] if types[i] == t else F.lit(None).cast(t)).alias(slot)
                for slot, t in slots.items()
            ]
            return F.struct(F.lit(i + 1).alias("position"), *slot_values)

        unpivoted = df.select(F.inline(F.array(*map(build_entry, range(len(values))))))
        return cls(
            df, unpivoted.groupBy("position", *slots).agg(F.count("*").alias("n"))
        )

    def checkpointed(self) -> ValueCounts:
        """Return a copy with the counts checkpointed for reuse across reports."""
        return ValueCounts(self.table, checkpoint(self.counts))

    @property
    def _slots(self) -> list[StructField]:
        return self.counts.drop("position", "n").schema.fields

    def _has_value(self) -> Column:
        return F.array_contains(
            F.array(*(F.col(slot.name).isNotNull() for slot in self._slots)), True
        )

    def profile(self) -> DataFrame:
        """Return ``describe_schema`` with ``n_rows``, ``non_null``, ``n_distinct``, ``top_count`` and ``n_sentinels``."""
        string_cols = string_columns(self.counts)
        is_sentinel = is_marker(F.col(string_cols[0])) if string_cols else F.lit(False)
        non_null_count = F.when(self._has_value(), F.col("n"))
        aggregates = {
            "n_rows": F.sum("n"),
            "non_null": F.sum(non_null_count),
            "n_distinct": F.count(non_null_count),
            "top_count": F.max(non_null_count),
            "n_sentinels": F.sum(F.when(is_sentinel, F.col("n"))),
        }
        summary = self.counts.groupBy("position").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        schema_df = describe_schema(self.table)
        return (
            schema_df.join(summary, "position", "left")
            .select(*schema_df.columns, *aggregates)
            .fillna(0)
        )

    def frequencies(self, threshold: int = LOW_CARDINALITY) -> DataFrame:
        """Return ``column_name``, string ``value``, ``n`` and ``rank`` for columns with cardinality below ``threshold``."""
        non_null_counts = self.counts.filter(self._has_value())
        low_cardinality = (
            non_null_counts.groupBy("position")
            .count()
            .filter(F.col("count") < threshold)
            .select("position")
        )
        column_name = F.lit(self.table.columns)[F.col("position") - 1].alias(
            "column_name"
        )
        frequencies = (
            non_null_counts.join(
                broadcast_if_small(low_cardinality, len(self.table.columns)), "position"
            )
            .groupBy(
                column_name, F.coalesce(*map(_as_text, self._slots)).alias("value")
            )
            .agg(F.sum("n").alias("n"))
        )
        rank_window = Window.partitionBy("column_name").orderBy(
            F.col("n").desc(), "value"
        )
        return frequencies.withColumn("rank", F.row_number().over(rank_window))


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return ``describe_schema`` with ``n_rows`` and ``non_null`` (excluding NaN), without shuffling column values."""
    totals = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.count, _normalize_values(df))).alias("counts"),
    )
    column_counts = totals.select(
        "n_rows", F.posexplode("counts").alias("at", "non_null")
    )
    column_name, data_type = (
        F.lit(list(items))[F.col("at")] for items in zip(*df.dtypes)
    )
    schema_cols = [
        column_name.alias("column_name"),
        (F.col("at") + 1).alias("position"),
        data_type.alias("data_type"),
    ]
    return column_counts.select(*schema_cols, "n_rows", "non_null")


def value_frequencies(df: DataFrame, threshold: int = LOW_CARDINALITY) -> DataFrame:
    """Compute ``ValueCounts.frequencies``, pruning provably high-cardinality columns before the shuffle.

    A first pass hashes each column into 64 buckets; the number of occupied buckets is a lower bound on its cardinality.
    """
    buckets = (
        F.when(value.isNotNull(), F.pmod(F.xxhash64(value), F.lit(64)).cast("int"))
        for value in _normalize_values(df)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bucket)
        for bucket in buckets
    )
    lower_bounds = df.agg(*(F.bit_count(F.bit_or(mask)) for mask in masks)).first()
    candidate_cols = [
        named(name)
        for name, bound in zip(df.columns, lower_bounds)
        if (bound or 0) < threshold
    ]
    return (
        ValueCounts.of(df.select(candidate_cols) if candidate_cols else df.limit(0))
        .checkpointed()
        .frequencies(threshold)
    )


def detect_sentinels(df: DataFrame) -> DataFrame:
    """Return each ``column_name`` and whether the column contains a missing-value sentinel (``has_sentinel``)."""
    string_cols = string_columns(df)
    checks = [
        F.count_if(is_marker(named(name)) if name in string_cols else F.lit(False)) > 0
        for name in df.columns
    ]
    flags = df.agg(
        F.map_from_arrays(F.lit(df.columns), F.array(*checks)).alias("flags")
    )
    return flags.select(F.explode("flags").alias("column_name", "has_sentinel"))


def approximate_cardinalities(
    df: DataFrame, period: Column, overall_label: str = "all"
) -> DataFrame:
    """Return ``non_null`` and a distinct count ``estimate`` per ``column_name``, both by ``period`` and overall.

    Only HyperLogLog sketches are shuffled, and the overall estimate merges the per-period sketches.
    """
    hashes = {
        f"_hash{i}": F.when(value.isNotNull(), F.xxhash64(value))
        for i, value in enumerate(_normalize_values(df))
    }
    aggregates = array_of(
        f"struct(count({name}), hll_sketch_agg({name}, {_SKETCH_BITS}))"
        for name in hashes
    )
    sketches = (
        df.withColumns(hashes)
        .groupBy(period.alias("period"))
        .agg(aggregates.alias("entries"))
        .select("period", F.posexplode("entries").alias("_at", "entry"))
        .select("period", "_at", "entry.*")
        .toDF("period", "_at", "non_null", "sketch")
        .withColumn(
            "period",
            F.explode(F.array(F.col("period").cast("string"), F.lit(overall_label))),
        )
        .groupBy("period", "_at")
        .agg(
            F.sum("non_null").alias("non_null"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    # Force a merge: an unmerged sketch's estimate depends on insertion order, a merged one's only on its registers.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    estimates = sketches.select("_at", "period", "non_null", estimate.alias("estimate"))
    spine = create_small_df(
        df.sparkSession,
        [(i, overall_label) for i in range(len(hashes))],
        "_at int, period string",
    )
    column_name = F.lit(df.columns)[F.col("_at")].alias("column_name")
    return (
        estimates.join(spine, ["_at", "period"], "full")
        .select(column_name, "period", "non_null", "estimate")
        .fillna(0)
    )
