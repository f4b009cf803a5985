"""Tests that sequence packing keeps every token from the tokenizer exactly once, with little padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellcast.llm import packing, queries
from cellcast.llm.tokens import Encoder, WordEncoder, tokenizer_file
from cellcast.sources.tables import read_table
from tests.llm.samples import documents, make_sentence
from tests.support import rows, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's ΟΔΟΣ, é ́ İ\xa0x y\x1cz\x85w 😀 12 <|endoftext|>again\0",
    "x" * 3000,
    make_sentence(1, 2000),
]


def encode(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(packing.first_fit(lengths, 20)) == expected


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)],
)
def test_document_tokens_round_trip_through_packed_sequences(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, *(make_sentence(seed, seed % 17) for seed in range(60))]
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, enumerate(texts)), tokenizer_file(name), 2, 64, by_word
    )
    packed_df = packing.pack_pieces(pieces_df, 64, group_size=40)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    restored_tokens = defaultdict(list)
    for doc_id, _, length, sequence_id, offset in rows(
        packed_df.select("doc_id", "start", "length", "sequence_id", "offset")
    ):
        restored_tokens[doc_id] += np.frombuffer(sequences[sequence_id].ids, "<u4")[
            offset : offset + length
        ].tolist()
    assert list(restored_tokens.values()) == encode(name, texts)
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.tokens :].tolist()
        assert padding == (
            []
            if sequence.tokens in (1, 2, 4, 8, 16, 32)
            else [7] * (64 - sequence.tokens)
        )


def test_word_encoder_matches_full_text_encoder_when_cache_is_full(monkeypatch):
    monkeypatch.setattr("cellcast.llm.tokens._REMEMBERED", 50)
    tokenizer_json = Path(tokenizer_file(queries.TOKENIZER_FILENAME)).read_text(
        encoding="utf-8"
    )
    rng = random.Random(0)
    word_encoder = WordEncoder(tokenizer_json)
    text_encoder = Encoder(tokenizer_json)
    fragments = [
        *map(chr, range(256)),
        *"İΣ😀\u0301\u0338\u2003",
        "<|endoftext|>",
        *["'s", "'LL", "the", "É", " ", "."] * 30,
    ]
    for _ in range(3):
        texts = pa.array(
            "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1000)
        )
        assert word_encoder.encode(texts) == text_encoder.encode(texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(
            Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
        )


def test_packs_longest_pieces_first_and_breaks_ties_by_id(spark):
    records = [
        (doc_id, 0, length, "stale") for doc_id, length in enumerate([3, 6, 4, 6, 1])
    ]
    packed_df = packing.pack_pieces(
        table(spark, records, "doc_id long, start long, length long, offset string"), 10
    )
    assert rows(packed_df.select("doc_id", "sequence_id", "offset")) == [
        (0, 1, 6),
        (1, 0, 0),
        (2, 0, 6),
        (3, 1, 0),
        (4, 1, 9),
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    layout_df = queries.sequence_layout(
        documents(spark, [(None, "a"), (1, "a b"), (1, "a b"), (2, None)])
    )
    assert rows(layout_df.select("doc_id", "length", "offset")) == [
        (1, 3, 0),
        (1, 3, 3),
        (2, 1, 8),
        (None, 2, 6),
    ]
    assert queries.sequence_layout(documents(spark, [])).count() == 0


def test_query_covers_all_tokens_without_gaps_regardless_of_partitioning(
    spark, data_dir
):
    docs_df = read_table(spark, data_dir, "documents")
    doc_ids, texts = zip(*rows(docs_df.select("doc_id", "text")))
    expected = dict(zip(doc_ids, encode(queries.TOKENIZER_FILENAME, texts)))
    layout = rows(queries.packed_documents(spark, data_dir))
    doc_offsets = dict.fromkeys(expected, 0)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, _ in layout:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4").tobytes()
        )
        doc_offsets[doc_id] += length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    for _, _, length, _, _, sequence_id, offset in sorted(
        layout, key=lambda piece: piece[-2:]
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 4096
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 4096 + 2
    assert rows(queries.sequence_layout(docs_df.repartition(5))) == layout
