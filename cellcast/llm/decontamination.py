"""Detect documents that contain benchmark passages, allowing for some word substitutions.

A spaced seed hashes the words where a mask is 1 and ignores those where it is 0. Document seeds are joined to
benchmark item seeds, and each hit is verified by comparing the surrounding context word by word. Matching ignores
case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import evaluate_once, require_columns
from cellcast.llm.batches import split_batches
from cellcast.llm.corpus import (
    join_findings,
    select_keyed_texts,
    skew_safe_join,
    measured_for_join,
)
from cellcast.llm.words import Words, hash_at_offsets
from cellcast.workspace import checkpoint_with_count

_SEED_SCHEMA = "key struct<doc_id: long, text_hash: long>, n_words long, position long, seed long, around array<long>"
_FILTER_BITS_PER_SEED = 5
_FILTER_ADDRESS_BITS = range(16, 23)


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if at least ``matches`` of ``window`` consecutive aligned words are equal.

    Items with fewer than ``matches`` words must match in full, and those below ``min_item_words`` are ignored as too
    short to indicate contamination. For any 3 substitutions in 16 words, at least one default mask avoids them all,
    so the defaults produce no false negatives.
    """

    window: int = 16
    matches: int = 13
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "110010100111", "11010011000101")

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - set("01") or mask[:1] + mask[-1:] != "11" for mask in self.masks
        ):
            raise ValueError(
                "Masks consist of ones and zeros, and begin and end with a one"
            )
        if not max(self.matches, *map(len, self.masks)) <= self.window <= 32:
            raise ValueError(
                "The window must hold every mask and all matches, and at most 32 words"
            )

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter of benchmark seeds (at most 32 MB) that prefilters the join input with no false negatives."""

    address_bits: int
    blocks: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame, count: int) -> _SeedBloomFilter:
        address_bits = next(
            (bits for bits in _FILTER_ADDRESS_BITS if 1 << bits >= count),
            _FILTER_ADDRESS_BITS[-1],
        )
        bits_sql = " | ".join(
            f"shiftleft(1L, int(seed >> {6 * probe} & 63))"
            for probe in range(_FILTER_BITS_PER_SEED)
        )
        address = F.shiftrightunsigned("seed", 64 - address_bits).alias("address")
        nonzero_blocks = (
            seeds.groupBy(address)
            .agg(F.bit_or(F.expr(bits_sql)).alias("bits"))
            .toArrow()
        )
        blocks = np.zeros(1 << address_bits, np.int64)
        blocks[nonzero_blocks["address"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(address_bits, blocks.view(np.uint64))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        blocks = self.blocks[
            (seeds >> np.uint64(64 - self.address_bits)).view(np.int64)
        ]
        indices = np.flatnonzero(_has_bit(blocks, seeds))
        for probe in range(1, _FILTER_BITS_PER_SEED):
            indices = indices[
                _has_bit(blocks[indices], seeds[indices] >> np.uint64(6 * probe))
            ]
        return indices


def _has_bit(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return ((blocks >> (hashes & np.uint64(63))) & np.uint64(1)).astype(bool)


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    filler: int,
    wanted: _SeedBloomFilter | None = None,
) -> DataFrame:
    """Extract each text's seeds with their context word hashes, padding both ends of the text with ``filler``."""
    context_offsets = np.arange(-rule.lead, rule.window)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.alphanumeric(batch["text"])
            hashes, starts = words.hashes_apart(rule.window, filler)
            for mask_id, mask in enumerate(rule.masks):
                seeds = hash_at_offsets(
                    hashes, [i for i, bit in enumerate(mask) if bit == "1"]
                ) + np.uint64(mask_id)
                indices = wanted.passing(seeds) if wanted else np.arange(len(seeds))
                rows = np.searchsorted(starts, indices, side="right") - 1
                in_bounds = (rows >= 0) & (
                    indices - starts[rows] + len(mask) <= words.counts[rows]
                )
                indices = indices[in_bounds]
                rows = rows[in_bounds]
                offsets = len(context_offsets) * np.arange(
                    len(indices) + 1, dtype=np.int32
                )
                context = pa.ListArray.from_arrays(
                    offsets,
                    hashes[indices[:, None] + context_offsets].view(np.int64).ravel(),
                )
                columns = [
                    words.counts[rows],
                    indices - starts[rows],
                    seeds[indices].view(np.int64),
                    context,
                ]
                names = ["key", "n_words", "position", "seed", "around"]
                yield pa.record_batch([batch["key"].take(rows), *columns], names=names)

    return texts.select("key", "text").mapInArrow(extract_partition, _SEED_SCHEMA)


def _extract_benchmark_seeds(
    benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, int]:
    require_columns(benchmark, ["item_id", "text"])
    seeds = _extract_seeds(
        select_keyed_texts(benchmark.select(F.col("item_id").alias("doc_id"), "text")),
        rule,
        filler=1,
    )
    item_seeds = seeds.filter(F.col("n_words") >= rule.min_item_words).select(
        "seed",
        F.col("key.doc_id").alias("item_id"),
        F.least("n_words", F.lit(rule.matches)).alias("needed"),
        F.col("around").alias("item_around"),
    )
    return checkpoint_with_count(item_seeds.distinct())


def _max_window_matches(match_bits: Column, rule: OverlapRule) -> Column:
    counts = (
        F.bit_count(match_bits.bitwiseAND(((1 << rule.window) - 1) << start))
        for start in range(rule.lead + 1)
    )
    return reduce(F.greatest, counts)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping pair of document ``key`` and benchmark ``item_id``.

    ``first_word`` is the word offset of the first verified seed in the document, and ``matches`` is the maximum
    number of matching words in any window. ``benchmark`` has columns ``item_id`` and ``text`` and can be any size.
    """
    item_seeds, n_seeds = _extract_benchmark_seeds(benchmark, rule)
    probes = _extract_seeds(
        select_keyed_texts(docs),
        rule,
        filler=0,
        wanted=_SeedBloomFilter.of(item_seeds, n_seeds),
    )
    context_len = rule.lead + rule.window
    hits = skew_safe_join(probes, item_seeds, "seed", "key", F.lit(8 * context_len))
    match_bits = F.expr(
        " | ".join(
            f"if(around[{i}] = item_around[{i}], {1 << i}L, 0L)"
            for i in range(context_len)
        )
    )
    scored = hits.select(
        "key", "item_id", "position", "needed", evaluate_once(match_bits).alias("equal")
    )
    verified = scored.withColumn(
        "matches", _max_window_matches(F.col("equal"), rule)
    ).filter("matches >= needed")
    return verified.groupBy("key", "item_id").agg(
        F.min("position").alias("first_word"), F.max("matches").alias("matches")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the overlapping item count ``n_items`` for each row of ``docs``.

    Null, empty and too-short texts never match, on either side, and an empty benchmark flags no documents. Rows with
    null or duplicate ids are each evaluated on their own text. Items with the same id, including null, count as one.
    """
    overlap_counts = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"))
    )
    joined = select_keyed_texts(docs).join(overlap_counts, "key", "left")
    n_items = F.coalesce("n_items", F.lit(0)).alias("n_items")
    return joined.select(
        "doc_id", F.isnotnull("n_items").alias("contaminated"), n_items
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags as contaminated, preserving all columns."""
    contaminated_keys = find_overlaps(docs, benchmark, rule).select("key").distinct()
    return join_findings(docs, measured_for_join(contaminated_keys), "left_anti")
