"""Point-in-interval range joins and per-interval aggregation.

A plain Spark range join compares every point of a key with every interval of that key.
This module adds a time bucket to the join key instead. Unusually long intervals use
wider buckets, so that an interval of any length covers only a few of them.

For dense keys, where many intervals overlap, even the true matches are too many to materialize.
Their points are pre-aggregated into hierarchical time blocks instead, and each interval combines
the few blocks that cover it exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import explode_range
from cellcast.functions.numbers import integer_divide
from cellcast.operators.joins import broadcast_if_small, union_by_name
from cellcast.workspace import checkpoint, checkpoint_with_count

# A key is dense if any of its buckets has more distinct intervals than this.
DENSE_BUCKET_THRESHOLD = 200

_MAX_BUCKETS = 64
_MAX_BUCKET_WIDTH = 2**62
# Each time block consists of 2^3 child blocks.
_BLOCK_BITS = 3


def _bucket_width(length: Column, min_width: int) -> Column:
    """Return the smallest candidate width for which ``length`` is at most ``_MAX_BUCKETS`` buckets."""
    candidates = [min_width]
    while candidates[-1] * _MAX_BUCKETS < _MAX_BUCKET_WIDTH:
        candidates.append(candidates[-1] * _MAX_BUCKETS)
    required_width = length / _MAX_BUCKETS
    return F.coalesce(
        *(F.when(required_width <= width, width) for width in candidates),
        F.lit(_MAX_BUCKET_WIDTH),
    )


def _low_bits_mask(n_bits: Column) -> Column:
    return F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), n_bits))


def _block_start(timestamp: Column, bits: Column) -> Column:
    """Round a timestamp down to the start of its aligned block of size ``2^bits``."""
    return timestamp.bitwiseAND(F.bitwise_not(_low_bits_mask(bits)))


def _explode_block_sizes(df: DataFrame, max_length: int) -> DataFrame:
    levels = range(
        min(max_length, _MAX_BUCKET_WIDTH - 1).bit_length() // _BLOCK_BITS + 1
    )
    return df.withColumn("_bits", explode_range(levels)).withColumn(
        "_bits", F.col("_bits") * _BLOCK_BITS
    )


def _split_into_blocks(
    intervals: DataFrame, start: Column, end: Column, max_length: int
) -> DataFrame:
    """Explode each interval into the largest aligned blocks it contains, identified by ``_bits`` and ``_block``."""
    bits = F.col("_bits")
    parent_bits = F.col("_bits") + _BLOCK_BITS

    def is_contained(block_col: str, block_bits: Column) -> Column:
        return (F.col(block_col) >= start) & (
            F.col(block_col).bitwiseOR(_low_bits_mask(block_bits)) < end
        )

    # Only the first and last parent blocks can extend beyond the interval.
    boundary_parents = F.array_distinct(
        F.array(_block_start(start, parent_bits), _block_start(end - 1, parent_bits))
    )
    return (
        _explode_block_sizes(intervals, max_length)
        .withColumn("_parent", F.explode(boundary_parents))
        .filter(~is_contained("_parent", parent_bits))
        .withColumn("_child", explode_range(range(2**_BLOCK_BITS)))
        .withColumn(
            "_block", F.col("_parent") + F.col("_child") * (_low_bits_mask(bits) + 1)
        )
        .filter(is_contained("_block", bits))
    )


@dataclass(frozen=True)
class IntervalIndex:
    """An index of the distinct half-open intervals ``[start, end)`` per key, with times as long integers.

    Intervals are deduplicated, so duplicates on both sides of a join can't multiply rows.
    Null keys and times, and empty or reversed intervals, match nothing.
    """

    buckets: DataFrame
    keys: list[str]
    start: str
    end: str
    widths: list[int]
    crowded_keys: DataFrame | None
    further_widths: DataFrame | None

    @classmethod
    def build(
        cls, df: DataFrame, keys: Sequence[str], start: str, end: str, usual_length: int
    ) -> IntervalIndex:
        """Build an index from a DataFrame of intervals. ``usual_length`` only affects performance."""
        width = _bucket_width(
            F.col(end).cast("double") - F.col(start).cast("double"), usual_length
        )
        intervals = (
            df.filter(F.col(start) < F.col(end))
            .select(*keys, start, end, width.alias("_width"))
            .distinct()
        )
        bucket_ids = F.sequence(
            integer_divide(F.col(start), F.col("_width")),
            integer_divide(F.col(end) - 1, F.col("_width")),
        )
        buckets = intervals.withColumn("_bucket", F.explode(bucket_ids))

        bucket_stats = (
            buckets.groupBy(*keys, "_width", "_bucket")
            .agg((F.count("*") > DENSE_BUCKET_THRESHOLD).alias("_crowded"))
            .dropna()
        )
        widths, has_dense_keys = bucket_stats.agg(
            F.collect_set("_width"), F.bool_or("_crowded")
        ).first()
        dense_keys = (
            bucket_stats.filter("_crowded").select(*keys).distinct()
            if has_dense_keys
            else None
        )
        widths = sorted(widths) or [usual_length]
        extra_widths = None
        if len(widths) > 1:
            long_intervals = intervals.filter(F.col("_width") > widths[0])
            widths_by_key = long_intervals.groupBy(*keys).agg(
                F.collect_set("_width").alias("_further")
            )
            extra_widths = broadcast_if_small(
                *checkpoint_with_count(widths_by_key),
                bytes_per_row=64 * len(keys) + 8 * len(widths),
            )
        return cls(buckets, list(keys), start, end, widths, dense_keys, extra_widths)

    def stored(self) -> IntervalIndex:
        """Return a checkpointed copy of the index for reuse."""
        dense_keys = (
            None if self.crowded_keys is None else checkpoint(self.crowded_keys)
        )
        return replace(self, buckets=checkpoint(self.buckets), crowded_keys=dense_keys)

    @property
    def interval(self) -> list[str]:
        """The columns that identify an interval."""
        return [*self.keys, self.start, self.end]

    def _join(
        self, points: DataFrame, time_col: str, width: Column, how: str
    ) -> DataFrame:
        timestamp = F.col(time_col)
        key_aliases = {key: f"_key_{key}" for key in self.keys}
        key_conditions = [
            *(F.col(key) == F.col(alias) for key, alias in key_aliases.items()),
            width == F.col("_width"),
        ]
        time_conditions = [
            integer_divide(timestamp, width) == F.col("_bucket"),
            timestamp >= F.col(self.start),
            timestamp < F.col(self.end),
        ]
        return points.join(
            self.buckets.withColumnsRenamed(key_aliases),
            key_conditions + time_conditions,
            how,
        )

    def matches(self, points: DataFrame, time_col: str) -> DataFrame:
        """Return one row per point and containing interval, with that interval's bounds.

        The points are read and joined once. Only keys with very long intervals probe additional bucket widths.
        """
        probes = points
        width = F.lit(self.widths[0]).cast("long")
        if self.further_widths is not None:
            widths = F.array_append(F.coalesce("_further", F.array()), width)
            probes = points.join(self.further_widths, self.keys, "left").withColumn(
                "_tried", F.explode(widths)
            )
            width = F.col("_tried")
        return self._join(probes, time_col, width, "inner").select(
            *points.columns, self.start, self.end
        )

    def strays(self, points: DataFrame, time_col: str) -> DataFrame:
        """Return the points that don't match any interval."""
        for width in self.widths:
            points = self._join(
                points, time_col, F.lit(width).cast("long"), "left_anti"
            )
        return points

    def summarize(
        self,
        points: DataFrame,
        time_col: str,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
    ) -> DataFrame:
        """Compute the named sums and maxima over each interval's points. Intervals without points are omitted."""
        values = points.select(
            *self.keys,
            time_col,
            *(expr.alias(name) for name, expr in {**sums, **maxima}.items()),
        )
        aggregates = [
            *(F.sum(name).alias(name) for name in sums),
            *(F.max(name).alias(name) for name in maxima),
        ]
        if self.crowded_keys is None:
            parts = [self.matches(values, time_col)]
        else:
            sparse_index = replace(
                self,
                buckets=self.buckets.join(self.crowded_keys, self.keys, "left_anti"),
            )
            parts = [
                sparse_index.matches(values, time_col),
                self._block_totals(values, time_col, aggregates),
            ]
        return union_by_name(parts).groupBy(self.interval).agg(*aggregates)

    def _block_totals(
        self, values: DataFrame, time_col: str, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Split the intervals of dense keys into blocks and return the partial aggregates of each block."""
        max_length = self.widths[-1] * _MAX_BUCKETS
        intervals, points = (
            df.join(self.crowded_keys, self.keys, "left_semi")
            for df in (self.buckets, values)
        )
        interval_blocks = _split_into_blocks(
            intervals.select(self.interval).distinct(),
            F.col(self.start),
            F.col(self.end),
            max_length,
        )
        block = _block_start(F.col(time_col), F.col("_bits")).alias("_block")
        block_totals = (
            _explode_block_sizes(points, max_length)
            .groupBy(*self.keys, "_bits", block)
            .agg(*aggregates)
        )
        return interval_blocks.join(block_totals, [*self.keys, "_bits", "_block"])
