"""Vectorized word tokenization and hashing on Arrow buffers, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for all counts."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def hash_at_offsets(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at ``offsets`` (ascending) into one hash for each complete sliding window."""
    num_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + num_windows]
        combined *= _GOLDEN
    return combined


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, padding each with eight spaces so 64-bit reads stay in bounds."""
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()), b" " * 8, b"")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the alphanumeric bytes in lowercase UTF-8.

    All non-ASCII characters count as letters, except Latin-1, general and CJK punctuation.
    """
    mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, max_second_byte, width in (
        (0xC2, 0xBF, 2),
        (0xE2, 0x81, 3),
        (0xE3, 0x80, 3),
    ):
        positions = np.flatnonzero(data == lead_byte)
        mask[
            positions[data[positions + 1] <= max_second_byte, None] + np.arange(width)
        ] = False
    return mask


@dataclass(frozen=True)
class Words:
    """Words from a batch of non-null texts, in order, as byte ranges of ``data``. ``counts`` holds words per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        data, offsets = _to_padded_bytes(pc.ascii_lower(texts))
        return cls._runs(
            data, offsets, (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase runs of letters and digits in any script."""
        data, offsets = _to_padded_bytes(pc.utf8_lower(texts))
        return cls._runs(data, offsets, _is_letter_or_digit(data))

    @classmethod
    def _runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def _longs(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(
            self._longs(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * _GOLDEN
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_chunk_counts)
        offsets = 8 * (positions_within_groups(tail_chunk_counts) + 1)
        tail_chunks = self._longs(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(
                tail_chunks + offsets.astype(np.uint64) * _GOLDEN + hashes[word_indices]
            ),
        )
        return hashes

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Hash the first ``stem_bytes`` bytes (at most eight) of each word, independently of the full-word hashes."""
        return mix64(self._longs(self.starts, np.minimum(self.lengths, stem_bytes)))

    def hashes_apart(
        self, pad_width: int, pad_value: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes with ``pad_width`` padding values around each text, and each text's start offset."""
        text_offsets = np.cumsum(self.counts + pad_width) - self.counts
        padded = np.full(
            text_offsets[-1] + self.counts[-1] + pad_width, pad_value, np.uint64
        )
        padded[np.arange(len(self.starts)) + pad_width * (self.rows + 1)] = (
            self.hashes()
        )
        return padded, text_offsets
