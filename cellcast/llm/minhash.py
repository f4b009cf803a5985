"""MinHash signatures of word shingles, with BayesLSH candidate pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cellcast.functions.columns import array_of
from cellcast.llm.batches import split_batches
from cellcast.llm.words import Words, hash_at_offsets, mix64, positions_within_groups

SIGNATURE_DTYPE = np.dtype("<u2")

_SKETCH_SCHEMA = "key struct<doc_id: long, text_hash: long>, n_shingles long, set_high long, set_low long, signature binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent. Candidate pairs match in at least one of ``bands`` bands of ``rows`` hashes. Their
    signatures are compared ``batch`` hashes at a time, and a pair is pruned once its posterior probability of meeting
    the threshold falls below ``miss_probability``. With the defaults, the false negative rate is under 8e-6 for a
    pair exactly at the threshold and about 1e-8 at 80 per cent similarity.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    rows: int = 5
    batch: int = 40
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "The similarity is 1 to 100 per cent, and the miss probability lies between 0 and 1"
            )
        if min(self.shingle_words, self.bands, self.rows, self.batch) < 1:
            raise ValueError("Shingles, bands, rows and batches can't be empty")

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.rows

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of hashes compared after each batch.

        Under a uniform prior, ``m`` matches out of ``n`` give the posterior Beta(m + 1, n - m + 1). Its mass above the
        threshold equals the probability of at most ``m`` successes under Binomial(n + 1, threshold).
        """
        min_matches = {}
        for n_compared in [*range(self.batch, self.hashes, self.batch), self.hashes]:
            trials = n_compared + 1
            terms = (
                comb(trials, m) * self.percent**m * (100 - self.percent) ** (trials - m)
                for m in range(trials)
            )
            posteriors = (total / 100**trials for total in accumulate(terms))
            min_matches[n_compared] = min(
                sum(p < self.miss_probability for p in posteriors), n_compared
            )
        return min_matches

    def survivors(
        self, signature: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune ``candidates`` (row indices into ``signatures``) against ``signature`` and return those remaining."""
        matches = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in self.least_matches.items():
            if not len(candidates):
                break
            matches += (signatures[candidates, start:end] == signature[start:end]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return candidates

    def band_values(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an integer, so that equal bands have equal values."""
        return signatures.reshape(-1, self.bands, self.rows) @ mix64(
            np.arange(self.rows, dtype=np.uint64)
        )

    def buckets(self, signature_col: str) -> Column:
        """Return the LSH bucket for each band of a binary signature column."""
        band_bytes = self.rows * SIGNATURE_DTYPE.itemsize
        return array_of(
            f"xxhash64({i}, substr({signature_col}, {i * band_bytes + 1}, {band_bytes}))"
            for i in range(self.bands)
        )

    def shingle_set(self, text: str) -> set[bytes]:
        """Return a text's unhashed shingles for exact comparison."""
        words = text.encode().lower().split()
        starts = range(max(len(words) - self.shingle_words + 1, min(len(words), 1)))
        return {
            b" ".join(words[start : start + self.shingle_words]) for start in starts
        }

    def is_link(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard similarity threshold."""
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated into one array, and the count per text."""
        words = Words.between_spaces(texts)
        hashes, starts = words.hashes_apart(self.shingle_words)
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        positions = positions_within_groups(counts)
        shingles = mix64(
            hash_at_offsets(hashes, range(self.shingle_words))[
                np.repeat(starts, counts) + positions
            ]
        )
        for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
            text_shingles.sort()
        distinct_mask = (positions == 0) | (shingles != np.roll(shingles, 1))
        row_indices = np.repeat(np.arange(len(counts)), counts)
        return shingles[distinct_mask], np.bincount(
            row_indices[distinct_mask], minlength=len(counts)
        )

    def _signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures, keeping 16 bits of each minimum.

        Each hash function multiplies by an odd number, which permutes the odd 32-bit integers.
        """
        values = shingles.astype(np.uint32) | np.uint32(1)
        multipliers = mix64(np.arange(self.hashes, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(values)
        minima = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        return (np.stack(minima, axis=1) >> np.uint32(1)).astype(SIGNATURE_DTYPE)

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Compute ``n_shingles``, a 128-bit shingle set digest and the signature for each ``key`` and ``text``."""

        def sketch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                shingles, counts = self.shingle_hashes(batch["text"])
                non_empty = counts > 0
                starts = (np.cumsum(counts) - counts)[non_empty]
                digests = np.zeros((2, len(counts)), np.uint64)
                digests[:, non_empty] = [
                    np.add.reduceat(values, starts)
                    for values in (shingles, mix64(shingles))
                ]
                signatures = np.zeros((len(counts), self.hashes), SIGNATURE_DTYPE)
                signatures[non_empty] = self._signatures(shingles, starts)
                columns = [
                    batch["key"],
                    counts,
                    *digests.view(np.int64),
                    [row.tobytes() for row in signatures],
                ]
                yield pa.record_batch(
                    columns,
                    names=["key", "n_shingles", "set_high", "set_low", "signature"],
                )

        return texts.select("key", "text").mapInArrow(sketch_partition, _SKETCH_SCHEMA)
