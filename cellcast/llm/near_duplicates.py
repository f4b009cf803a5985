"""Group near-duplicate documents using MinHash LSH, Bayesian candidate pruning and exact shingle set verification.

Candidate pairs are never materialized as a table. Documents are partitioned into *blocks* of bounded size, and each
task processes a comparison group (a *lot*) of one or two blocks: it screens pairs by signature, then verifies the
remaining pairs against the texts. It returns only the edges needed to connect the matches.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is assigned an *anchor*, the best-connected document that shares a bucket with it. Documents with
   the same anchor are compared block by block, with the anchor added to each block. This connects most of a
   near-duplicate cluster in linear time, regardless of its size.
3. Buckets that still span multiple components are resolved exactly: their members are compared in lots of two
   blocks, skipping pairs of blocks that lie entirely in the bucket's leading component.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.llm.batches import map_small_groups, split_batches
from cellcast.llm.components import find_connected_components
from cellcast.llm.corpus import (
    checkpoint_and_coalesce,
    select_keyed_texts,
    measured_for_join,
)
from cellcast.llm.minhash import SIGNATURE_DTYPE, MinHashConfig
from cellcast.llm.salting import salted_join, with_group_aggregates
from cellcast.workspace import materialize_as_parquet

_SCREENED_PAIRS_SCHEMA = (
    "lot long, doc_id long, component long, slot int, partners binary"
)


@dataclass(frozen=True)
class BlockLimits:
    """Limits that control how work is partitioned. They don't affect the result.

    A block holds about ``documents`` documents or ``text_bytes`` of text, whichever is less. Buckets with more than
    ``crowd`` members are considered hot, and members that provably have no match in them are pruned first.
    """

    documents: int = 1024
    text_bytes: int = 2 << 20
    crowd: int = 256


def _screen_candidate_pairs(
    similarity: MinHashConfig, lot: list[dict]
) -> Iterator[tuple]:
    """Screen pairs by signature, yielding each remaining document's slot and a bitmap of its partners in earlier slots.

    Pairs that match on any entry of ``known`` are skipped: they are already connected, or are compared in another lot.
    """
    lot.sort(key=lambda member: (-member["reach"], member["doc_id"]))
    signatures = np.stack(
        [np.frombuffer(member["signature"], SIGNATURE_DTYPE) for member in lot]
    )
    bands = similarity.band_values(signatures)
    exclusion_keys = np.array([member["known"] for member in lot])
    pair_mask = np.zeros((len(lot), len(lot)), bool)
    for slot in range(1, len(lot)):
        eligible = np.flatnonzero(
            (exclusion_keys[:slot] != exclusion_keys[slot]).all(axis=1)
        )
        candidates = eligible[(bands[eligible] == bands[slot]).any(axis=1)]
        pair_mask[
            slot, similarity.survivors(signatures[slot], signatures, candidates)
        ] = True
    for slot in np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1)).tolist():
        member = lot[slot]
        yield member["lot"], member["doc_id"], member["component"], slot, np.packbits(
            pair_mask[slot, :slot]
        ).tobytes()


def _verify_candidate_pairs(
    similarity: MinHashConfig, lot: list[dict]
) -> set[tuple[int, int]]:
    """Verify unconnected pairs on their full shingle sets, and map merged components to their smallest id."""
    members = {
        member["slot"]: member
        for member in sorted(lot, key=lambda member: member["slot"])
    }
    get_shingles = cache(lambda slot: similarity.shingle_set(members[slot]["text"]))
    roots = np.zeros(max(members) + 1, np.int64)
    roots[list(members)] = [member["component"] for member in members.values()]
    for slot, member in members.items():
        partners = np.flatnonzero(
            np.unpackbits(np.frombuffer(member["partners"], np.uint8))
        )
        while len(partners := partners[roots[partners] != roots[slot]]):
            matches = (
                other
                for other in partners.tolist()
                if similarity.is_link(get_shingles(slot), get_shingles(other))
            )
            if (partner := next(matches, None)) is None:
                break
            smaller_root, larger_root = sorted(roots[[slot, partner]])
            roots[roots == larger_root] = smaller_root
            partners = partners[partners > partner]
    return {(member["component"], int(roots[slot])) for slot, member in members.items()}


def _find_component_edges(
    lots: DataFrame, candidates: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Find edges between components within each lot, given ``lot``, ``doc_id``, ``component`` and ``known`` columns."""
    with_signatures = lots.join(
        candidates.select("doc_id", "reach", "signature"), "doc_id"
    )
    screened = map_small_groups(
        with_signatures,
        "lot",
        "signature",
        partial(_screen_candidate_pairs, similarity),
        _SCREENED_PAIRS_SCHEMA,
    )
    with_texts = screened.join(candidates.select("doc_id", "text"), "doc_id")
    return map_small_groups(
        with_texts,
        "lot",
        "text",
        partial(_verify_candidate_pairs, similarity),
        "node long, root long",
    )


def _compute_sketches(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    sketch = F.struct("n_shingles", "set_high", "set_low", "key", "signature")
    doc_sketches = (
        similarity.sketch(texts)
        .groupBy(F.col("key.doc_id").alias("doc_id"))
        .agg(F.max(sketch).alias("sketch"))
    )
    return materialize_as_parquet(doc_sketches.select("doc_id", "sketch.*"), "sketches")


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate document (``node``) to the smallest id with the same shingle set (``root``)."""
    set_hashes = sketches.filter("n_shingles > 0").select(
        F.col("doc_id").alias("node"), "set_high", "set_low"
    )
    grouped = with_group_aggregates(
        set_hashes,
        ["set_high", "set_low"],
        "node",
        {"root": F.min("node")},
        F.count("*") > 1,
    )
    return checkpoint_and_coalesce(
        grouped.filter("node != root").select("node", "root")
    )


def _find_shared_buckets(
    representatives: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the members of all non-singleton buckets. A document's ``reach`` is the total ``size`` of its buckets."""
    doc_buckets = representatives.select(
        "doc_id", F.explode(similarity.buckets("signature")).alias("bucket")
    )
    members = with_group_aggregates(
        doc_buckets, ["bucket"], "doc_id", {"size": F.count("*")}, F.count("*") > 1
    )
    return materialize_as_parquet(
        members.withColumn("reach", F.sum("size").over(Window.partitionBy("doc_id"))),
        "buckets",
    )


def _select_candidates(
    members: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Select documents that share a bucket, with their anchor, sketch and text. Later steps read only these texts."""
    with_bucket_anchor = with_group_aggregates(
        members, ["bucket"], "doc_id", {"best": F.max(F.struct("reach", "doc_id"))}
    )
    anchors = with_bucket_anchor.groupBy("doc_id", "reach").agg(
        F.max("best")["doc_id"].alias("anchor")
    )
    candidate_texts = texts.join(measured_for_join(anchors), "doc_id").dropDuplicates(
        ["key"]
    )
    candidates = candidate_texts.join(
        sketches.select("key", "n_shingles", "signature"), "key"
    )
    return materialize_as_parquet(
        candidates.drop("key").withColumn("text_bytes", F.octet_length("text")),
        "candidates",
    )


def _assign_blocks(
    docs: DataFrame, group_keys: Sequence[str], limits: BlockLimits
) -> DataFrame:
    """Add a ``block`` column by hash-partitioning each group into as many blocks as its size requires."""
    effective_bytes = F.greatest(
        F.col("text_bytes").cast("long"),
        F.lit(max(limits.text_bytes // limits.documents, 1)),
    )
    with_block_count = with_group_aggregates(
        docs,
        group_keys,
        "doc_id",
        {"blocks": F.ceil(F.sum(effective_bytes) / limits.text_bytes)},
    )
    return with_block_count.withColumn(
        "block", F.xxhash64(*group_keys, F.pmod(F.xxhash64("doc_id"), "blocks"))
    ).drop("blocks")


def _build_anchor_groups(doc_blocks: DataFrame) -> DataFrame:
    members = doc_blocks.select(
        F.col("block").alias("lot"),
        F.explode(F.array("doc_id", "anchor")).alias("doc_id"),
    )
    return members.distinct().withColumns(
        {"component": F.col("doc_id"), "known": F.array("doc_id")}
    )


def _with_component(docs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = docs.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _prune_hot_buckets(
    members: DataFrame,
    candidates: DataFrame,
    similarity: MinHashConfig,
    size_threshold: int,
) -> DataFrame:
    """Drop hot bucket members that share too few shingles with all other hot bucket documents to have a match.

    Boilerplate fills buckets with otherwise unrelated documents. A shingle unique to one of them can't be in any
    intersection, which gives an upper bound on that document's similarity to every other member.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles, sizes = similarity.shingle_hashes(batch["text"])
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
            yield pa.record_batch(
                [doc_ids, shingles.view(np.int64)], names=["doc_id", "shingle"]
            )

    is_hot = F.col("size") > size_threshold
    hot_bucket_docs = candidates.select("doc_id", "text").join(
        members.filter(is_hot), "doc_id", "left_semi"
    )
    shingles = hot_bucket_docs.mapInArrow(explode_shingles, "doc_id long, shingle long")
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("owners"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_frequencies.filter("owners = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    max_intersection = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    min_union = F.col("n_shingles") + F.greatest(
        F.col("fewest_shingles") - max_intersection, F.lit(0)
    )
    can_match = 100 * max_intersection >= similarity.percent * min_union
    return checkpoint_and_coalesce(
        members.join(unique_counts, "doc_id", "left")
        .filter(~is_hot | can_match)
        .drop("private")
    )


def _build_cross_block_groups(members: DataFrame, limits: BlockLimits) -> DataFrame:
    """Build lots that cover every pair of members in a bucket, unless both are in its leading component."""
    leader_agg = {"leader": F.max(F.struct("reach", "component"))["component"]}
    docs = members.select(
        "doc_id", "reach", "anchor", "text_bytes", "component", "first_block"
    ).distinct()
    with_leader = with_group_aggregates(
        docs, ["anchor"], "doc_id", leader_agg
    ).withColumn("is_led", F.expr("component = leader"))
    doc_blocks = checkpoint_and_coalesce(
        _assign_blocks(with_leader, ["anchor", "is_led"], limits)
    )

    unresolved = with_group_aggregates(
        members, ["bucket"], "doc_id", leader_agg, _has_multiple_values("component")
    )
    bucket_blocks = checkpoint_and_coalesce(
        unresolved.join(doc_blocks.select("doc_id", "block"), "doc_id")
        .groupBy("bucket", "block")
        .agg(
            F.collect_list("doc_id").alias("ids"),
            F.bool_or(F.expr("component != leader")).alias("has_outsider"),
        )
    )
    non_leader_blocks = bucket_blocks.filter("has_outsider").select(
        "bucket", F.col("block").alias("other")
    )
    symmetric_pairs = F.stack(F.lit(2), "block", "other", "other", "block").alias(
        "block", "other"
    )
    block_pairs = (
        bucket_blocks.select("bucket", "block")
        .join(non_leader_blocks, "bucket")
        .select("bucket", symmetric_pairs)
    )
    ids = F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids")
    ids_by_pair = (
        block_pairs.join(bucket_blocks, ["bucket", "block"])
        .groupBy("block", "other")
        .agg(ids)
    )
    pair_members = ids_by_pair.select("other", F.explode("ids").alias("doc_id")).join(
        doc_blocks, "doc_id"
    )
    side_key = F.when(F.col("block") != F.col("other"), F.col("block")).otherwise(
        F.col("doc_id")
    )
    lot = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    exclusion_keys = F.array("component", "first_block", side_key)
    return pair_members.select(
        lot.alias("lot"), "doc_id", "component", exclusion_keys.alias("known")
    )


def _link_candidates(
    members: DataFrame,
    candidates: DataFrame,
    similarity: MinHashConfig,
    limits: BlockLimits,
) -> DataFrame:
    """Return edges that connect all candidates linked directly or transitively by verified pairs."""
    doc_metadata = candidates.select("doc_id", "anchor", "n_shingles", "text_bytes")
    doc_blocks = checkpoint_and_coalesce(
        _assign_blocks(doc_metadata, ["anchor"], limits)
    )
    roots = find_connected_components(
        _find_component_edges(_build_anchor_groups(doc_blocks), candidates, similarity)
    )

    doc_components = _with_component(doc_blocks, roots).withColumnRenamed(
        "block", "first_block"
    )
    labelled_members = checkpoint_and_coalesce(members.join(doc_components, "doc_id"))
    is_unresolved = _has_multiple_values("component") & _has_multiple_values(
        "first_block"
    )
    unresolved = with_group_aggregates(
        labelled_members,
        ["bucket"],
        "doc_id",
        {"fewest_shingles": F.min("n_shingles")},
        is_unresolved,
    )
    unresolved = checkpoint_and_coalesce(unresolved)
    (max_bucket_size,) = unresolved.agg(F.max("size")).first()
    if max_bucket_size is None:
        return roots
    if max_bucket_size > limits.crowd:
        unresolved = _prune_hot_buckets(
            unresolved, candidates, similarity, limits.crowd
        )
    return roots.union(
        _find_component_edges(
            _build_cross_block_groups(unresolved, limits), candidates, similarity
        )
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle
    size is a single shingle. Null and blank texts have no shingles and match nothing, not even each other. Rows
    with the same id count as one document, using the text with the most shingles; rows with a null id are excluded.
    Empty input returns no rows.
    """
    texts = select_keyed_texts(docs).filter(F.isnotnull("doc_id"))
    sketches = _compute_sketches(texts, similarity)
    duplicates = _find_identical_shingle_sets(sketches)
    duplicate_ids = measured_for_join(duplicates.selectExpr("node as doc_id"))
    representatives = sketches.filter("n_shingles > 0").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    members = _find_shared_buckets(representatives, similarity)
    edges = _link_candidates(
        members, _select_candidates(members, sketches, texts), similarity, limits
    )
    roots = find_connected_components(edges)
    final_roots = roots.selectExpr("node as root", "root as final_root")
    duplicate_roots = salted_join(duplicates, final_roots, ["root"], "node").select(
        "node", "final_root"
    )
    all_roots = (
        roots.union(duplicates)
        .union(duplicate_roots)
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    doc_components = _with_component(sketches.select("doc_id", "n_shingles"), all_roots)
    return doc_components.selectExpr(
        "doc_id",
        "n_shingles",
        "component as component_id",
        "doc_id = component as kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Keep rows with the smallest id in their near-duplicate group or with a null id, preserving all columns."""
    duplicate_ids = measured_for_join(
        near_duplicate_groups(docs, similarity, limits)
        .filter("not kept")
        .select("doc_id")
    )
    return docs.alias("doc").join(
        duplicate_ids.alias("found"),
        F.col("doc.doc_id") == F.col("found.doc_id"),
        "left_anti",
    )
