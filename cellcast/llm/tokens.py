"""Encode batches of texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED = 500_000
_STEMS_PER_CALL = 256
# Splits a word into its leading Latin-1 letters and the rest, if those letters end it or precede an ASCII non-letter.
_STEM_AND_TAIL = (
    r"(?s)^(?:(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-@\[-`{-~].*)?|(?P<other>.*))$"
)
_PROBE_TEXT = " It's 12  o'clock,\n\nISN'T\tit?! Été, Straße... naïve4you ΟΔΟΣ "


def tokenizer_file(name: str) -> str:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


class Encoder:
    """Encodes whole texts with a tokenizer loaded from ``tokenizer_json``, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text, serialized as little-endian uint32 values."""
        return _encode_each(self._tokenizer, texts)


class _EncodingCache:
    """Caches token ids by distinct string. Retains the earliest strings seen, which include the frequent ones."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._known = pa.array([""])
        self._ids = pa.array([b""])

    def ids_of(self, strings: pa.Array) -> pa.Array:
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[num_cached:])]
        )
        self._known, self._ids = (
            dict_encoded.dictionary[:_REMEMBERED],
            ids[:_REMEMBERED],
        )
        return ids.take(dict_encoded.indices[num_cached:])


def _encode_stems(
    model_alone: Tokenizer, ends_word: np.ndarray, stems: pa.Array
) -> pa.Array:
    """Encode stems in space-joined batches, then split the token ids after each end-of-word token."""
    batch_offsets = [*range(0, len(stems), _STEMS_PER_CALL), len(stems)]
    joined_stems = pc.binary_join(pa.ListArray.from_arrays(batch_offsets, stems), " ")
    id_bytes = b"".join(_encode_each(model_alone, joined_stems).to_pylist())
    byte_offsets = TOKEN_ID_DTYPE.itemsize * np.flatnonzero(
        np.r_[True, ends_word[np.frombuffer(id_bytes, TOKEN_ID_DTYPE)]]
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(id_bytes)],
    )


class WordEncoder(Encoder):
    """A much faster equivalent of ``Encoder`` for byte-level BPE that lowercases, drops whitespace and marks word ends.

    Such a tokenizer encodes each run of letters independently. Texts are therefore split in Arrow, each distinct run
    is passed directly to the model once, and only the rest of a word goes through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError(
                "This tokenizer's ids depend on white space, so it can't be applied word by word"
            )
        vocabulary = self._tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        stem_tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        stem_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._stems = _EncodingCache(
            partial(_encode_stems, stem_tokenizer, is_word_end)
        )
        self._tails = _EncodingCache(partial(_encode_each, self._tokenizer))
        if self.encode(pa.array([_PROBE_TEXT])) != super().encode(
            pa.array([_PROBE_TEXT])
        ):
            raise ValueError(
                "This tokenizer doesn't split lower-cased words at white space and punctuation"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text, serialized as little-endian uint32 values."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        stems, tails, others = pc.extract_regex(
            dict_encoded.dictionary, _STEM_AND_TAIL
        ).flatten()
        stem_ids = self._stems.ids_of(pc.utf8_lower(stems))
        tail_ids = self._tails.ids_of(pc.binary_join_element_wise(tails, others, ""))
        word_ids = pc.binary_join_element_wise(stem_ids, tail_ids, b"").take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, word_ids), b"")
