"""Exact top-k inner product search on a pivot-distance index (iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot (its radius). Vectors are sorted by this key,
stored in *shards* of bounded size, and searched in *annuli*, narrow radius ranges around a pivot. The triangle
inequality gives an upper bound on the scores in an annulus. A query starts near its own radius and expands from
there, pruning any annulus that cannot beat its current k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.columns import require_columns
from cellcast.llm.batches import arrow_schema, rows_to_batches, batches_to_rows
from cellcast.llm.words import positions_within_groups
from cellcast.workspace import checkpoint, materialize_as_parquet, repartition_by_keys

_SHARD_SCHEMA = "pivot int, inner double, outer double, longest double, shard long, ids binary, radii binary, vectors binary"
_QUERY_BATCH_SCHEMA = "pivot int, nearest double, farthest double, query_ids binary, floors binary, queries binary"
_RESULT_SCHEMA = "query_id long, vec_id long, score long"

_INT64_INFO = np.iinfo(np.int64)
_ANNULUS_ROWS = 256
_MATRIX_ROWS = 2048
_LLOYD_STEPS = 5
# A query probes its nearest pivot, then up to the eighth nearest, then the rest, tightening its k-th score each round.
_PROBE_ROUND_BOUNDS = (0, 1, 8, _INT64_INFO.max)
# Bounds are widened by this relative tolerance so that floating-point rounding never excludes a result.
_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, ["vec_id", "vector"])
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded or truncated to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), np.int64)
    matrix[np.repeat(np.arange(len(sizes)), sizes), positions_within_groups(sizes)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix[:, :width]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)


def _pivot_distance_scores(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a vector-by-pivot score matrix whose rows rank the pivots in the same order as Euclidean distance."""
    return np.square(pivots).sum(axis=1) - 2 * (vectors.astype(float) @ pivots.T)


def _fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    pivots = (
        np.unique(sample[:count], axis=0).astype(float)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_LLOYD_STEPS if len(sample) else 0):
        chunks = np.split(sample, range(_MATRIX_ROWS, len(sample), _MATRIX_ROWS))
        nearest = np.concatenate(
            [_pivot_distance_scores(chunk, pivots).argmin(axis=1) for chunk in chunks]
        )
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return np.round(pivots)


def _exact_scores(
    queries: np.ndarray, vectors: np.ndarray, ceiling: float
) -> np.ndarray:
    """Compute all inner products, using doubles when they are exact. ``ceiling`` must bound every partial sum."""
    if ceiling < 2.0**52:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T,
        -_INT64_INFO.max,
        _INT64_INFO.max,
    ).astype(np.int64)


def _radius_bounds(
    queries: np.ndarray, min_scores: np.ndarray, pivot: np.ndarray, max_norm: float
) -> np.ndarray:
    """Return the minimum and maximum distance from a pivot at which a vector can reach each query's minimum score.

    Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, such a vector lies within a bounded distance of the query, and by the
    triangle inequality its radius differs from the query's by at most that distance. The upper bound
    ``q.x <= q.p + |q| |x - p|`` must also reach the minimum score.
    """
    norms = _l2_norms(queries)
    radii = _l2_norms(queries - pivot)
    slack = _TOLERANCE * (np.square(norms + max_norm + np.linalg.norm(pivot)) + 1)
    relaxed_scores = np.where(
        min_scores > -_INT64_INFO.max, min_scores - slack, -np.inf
    )
    max_distance_sq = np.square(norms) + max_norm**2 - 2 * relaxed_scores
    max_distance = np.where(
        max_distance_sq >= 0, np.sqrt(np.abs(max_distance_sq)), -np.inf
    )
    projection_bound = (relaxed_scores - queries @ pivot) / np.maximum(norms, 1)
    return np.stack(
        [np.maximum(radii - max_distance, projection_bound), radii + max_distance]
    )


def _assign_pivots(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_MATRIX_ROWS):
            vectors = _to_matrix(chunk["vector"], pivots.shape[1])
            nearest = (
                _pivot_distance_scores(vectors, pivots).argmin(axis=1).astype(np.int32)
            )
            yield chunk.append_column("pivot", nearest).append_column(
                "radius", _l2_norms(vectors - pivots[nearest])
            )


def _build_shards(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Serialize sorted rows into shards, one per pivot within each Arrow batch."""
    for batch in filter(len, batches):
        pivots, ids, radii = (
            batch[name].to_numpy() for name in ("pivot", "vec_id", "radius")
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(pivots)) + 1), len(batch)]
        ):
            vectors = _to_matrix(batch["vector"][start:end], width)
            bounds = (radii[start], radii[end - 1], _l2_norms(vectors).max())
            serialized = (
                values.tobytes()
                for values in (ids[start:end], radii[start:end], vectors)
            )
            yield pivots[start], *bounds, ids[start], *serialized


def _build_query_batches(
    pivots: np.ndarray,
    extents: list[tuple],
    wave: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Batch the queries that probe each pivot in this round, pruning those whose results it cannot improve."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_MATRIX_ROWS):
            queries = _to_matrix(chunk["vector"], pivots.shape[1])
            ids, min_scores = chunk["query_id"].to_numpy(), chunk["floor"].to_numpy()
            ranks = (
                _pivot_distance_scores(queries, pivots)
                .argsort(axis=1, kind="stable")
                .argsort(axis=1)
            )
            for pivot, outer_radius, max_norm in extents:
                active = np.flatnonzero(
                    (wave.start <= ranks[:, pivot]) & (ranks[:, pivot] < wave.stop)
                )
                min_radii, max_radii = _radius_bounds(
                    queries[active], min_scores[active], pivots[pivot], max_norm
                )
                if (in_range := min_radii <= np.minimum(max_radii, outer_radius)).any():
                    serialized = (
                        values[active[in_range]].tobytes()
                        for values in (ids, min_scores, queries)
                    )
                    yield pivot, min_radii[in_range].min(), max_radii[
                        in_range
                    ].max(), *serialized


def _search_shard(
    probe: dict, pivot: np.ndarray, k: int, skip_own_id: bool
) -> pa.RecordBatch:
    """Return a shard's top k results for each query in a batch, excluding those below the query's minimum score."""
    ids, query_ids, min_scores = (
        np.frombuffer(probe[name], np.int64).copy()
        for name in ("ids", "query_ids", "floors")
    )
    vectors, queries = (
        np.frombuffer(probe[name], np.int64).reshape(-1, len(pivot))
        for name in ("vectors", "queries")
    )
    radii = np.frombuffer(probe["radii"])
    norms = _l2_norms(vectors)
    max_query_norm = _l2_norms(queries).max()
    median_query_radius = np.median(_l2_norms(queries - pivot))
    top_k = np.empty((3, 0), np.int64)
    for start in sorted(
        range(0, len(ids), _ANNULUS_ROWS),
        key=lambda start: abs(radii[start] - median_query_radius),
    ):
        annulus = slice(start, start + _ANNULUS_ROWS)
        min_radii, max_radii = _radius_bounds(
            queries, min_scores, pivot, norms[annulus].max()
        )
        active = np.flatnonzero(
            (min_radii <= radii[annulus][-1]) & (max_radii >= radii[start])
        )
        scores = _exact_scores(
            queries[active], vectors[annulus], max_query_norm * norms[annulus].max()
        )
        if skip_own_id:
            scores[query_ids[active, None] == ids[annulus]] = _INT64_INFO.min
        if scores.shape[1] >= k:
            min_scores[active] = np.maximum(
                min_scores[active], np.partition(scores, -k, axis=1)[:, -k]
            )
        rows, columns = np.nonzero(scores >= min_scores[active, None])
        top_k = np.hstack(
            [top_k, [active[rows], ids[annulus][columns], scores[rows, columns]]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = positions_within_groups(np.bincount(top_k[0]))
        min_scores[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return pa.record_batch(
        [query_ids[top_k[0]], top_k[1], top_k[2]], names=["query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class PivotIndex:
    """Checkpointed ``shards`` of vectors clustered by ``pivots``; ``extents`` holds each pivot's max radius and norm.

    Indexed rows and queries are DataFrames with ``vec_id`` and an integer array ``vector``. Rows with a null id,
    vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Shorter vectors are zero-padded. Scores are clamped to the range of a long.
    """

    pivots: np.ndarray
    extents: list[tuple[int, float, float]]
    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 1024, sample_rows: int = 16_384
    ) -> PivotIndex:
        """Index every row. Pivots are k-means centroids of up to ``sample_rows`` rows and affect only performance."""
        clean_df = materialize_as_parquet(_clean_vectors(vectors), "vectors")
        count, width = clean_df.agg(
            F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
        ).first()
        sample = (
            clean_df.orderBy(F.xxhash64("vec_id"))
            .limit(sample_rows)
            .toArrow()["vector"]
        )
        pivots = _fit_pivots(
            _to_matrix(sample, width), min(max_pivots, isqrt(count) // 4 + 1)
        )

        keyed_df = clean_df.mapInArrow(
            partial(_assign_pivots, pivots),
            "vec_id long, vector array<long>, pivot int, radius double",
        )
        sort_keys = ["pivot", "radius", "vec_id"]
        schema = arrow_schema(_SHARD_SCHEMA)
        sorted_df = (
            materialize_as_parquet(keyed_df, "keyed")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        serialized_df = sorted_df.mapInArrow(
            lambda batches: rows_to_batches(_build_shards(width, batches), schema),
            _SHARD_SCHEMA,
        )
        shards_df = checkpoint(serialized_df)
        extents = (
            shards_df.groupBy("pivot").agg(F.max("outer"), F.max("longest")).collect()
        )
        return cls(pivots, sorted(map(tuple, extents)), shards_df)

    def _visit(
        self,
        queries: DataFrame,
        shard_bounds_df: DataFrame,
        wave: range,
        k: int,
        skip_own_id: bool,
    ) -> DataFrame:
        pivots = self.pivots
        extents = self.extents
        schema = arrow_schema(_QUERY_BATCH_SCHEMA)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = {}
            for row in batches_to_rows(batches, "queries"):
                if row["queries"] is None:
                    shard = {name: row[name] for name in ("ids", "radii", "vectors")}
                else:
                    yield _search_shard(
                        row | shard, pivots[row["pivot"]], k, skip_own_id
                    )

        batch_queries = partial(_build_query_batches, pivots, extents, wave)
        query_batches_df = queries.mapInArrow(
            lambda batches: rows_to_batches(batch_queries(batches), schema),
            _QUERY_BATCH_SCHEMA,
        )
        probes_df = query_batches_df.join(shard_bounds_df, "pivot").filter(
            "nearest <= outer and farthest >= inner"
        )
        # Each shard is shuffled to its task only once and sorted ahead of the query batches that probe it.
        combined_df = self.shards.unionByName(probes_df, allowMissingColumns=True)
        return (
            repartition_by_keys(combined_df, "shard")
            .sortWithinPartitions("shard", F.isnull("ids"))
            .mapInArrow(search_partition, _RESULT_SCHEMA)
        )

    def search(
        self, queries: DataFrame, k: int, skip_own_id: bool = False
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by the smaller ``vec_id``. With ``skip_own_id``, the row with the query's own id is excluded.
        The result is empty if there are no queries or the index is empty. Neither side is broadcast.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        clean_queries_df = checkpoint(
            _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        shard_bounds_df = checkpoint(
            self.shards.select("pivot", "inner", "outer", "shard")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        top_k_df = None
        for probe_ranks in (
            range(*bounds)
            for bounds in pairwise(_PROBE_ROUND_BOUNDS)
            if bounds[0] < len(self.pivots)
        ):
            if top_k_df is None:
                candidates_df = self._visit(
                    clean_queries_df.withColumn("floor", F.lit(-_INT64_INFO.max)),
                    shard_bounds_df,
                    probe_ranks,
                    k,
                    skip_own_id,
                )
            else:
                kth_score_df = clean_queries_df.join(
                    top_k_df.filter(F.col("rank") == k), "query_id", "left"
                )
                bounded_queries_df = kth_score_df.select(
                    "query_id",
                    "vector",
                    F.coalesce("score", F.lit(-_INT64_INFO.max)).alias("floor"),
                )
                candidates_df = self._visit(
                    bounded_queries_df, shard_bounds_df, probe_ranks, k, skip_own_id
                ).union(top_k_df.drop("rank"))
            top_k_df = checkpoint(
                candidates_df.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
        return top_k_df.select("query_id", "rank", "vec_id", "score")
