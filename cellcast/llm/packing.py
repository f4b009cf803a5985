"""Tokenize documents and pack them into training sequences with little padding.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into groups of bounded
size, and each group is packed independently using first-fit decreasing bin packing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.hashing import uniform_below
from cellcast.llm.batches import (
    SUB_BATCH_BYTES,
    arrow_schema,
    rows_to_batches,
    split_batches,
)
from cellcast.llm.corpus import select_keyed_texts
from cellcast.llm.tokens import TOKEN_ID_DTYPE, Encoder, WordEncoder
from cellcast.workspace import checkpoint_with_count, repartition_by_keys

SEQUENCE_TOKENS = 4096
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_SEQUENCES_PER_GROUP = 1 << 32


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into pieces of at most ``max_tokens``.

    The output follows ``PIECE_SCHEMA``: ``ids`` holds little-endian uint32 token ids, and ``start`` is the piece's
    token offset in the document. A null or empty text produces only ``eos_id``. Null and duplicate document ids are
    passed through, and every row produces its own pieces.

    ``tokenizer_path`` is a ``tokenizers`` library file, read on the driver. ``by_word`` selects the faster
    ``WordEncoder``, which rejects tokenizers for which it would produce different ids.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = arrow_schema(PIECE_SCHEMA)
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = None
        for batch in split_batches(batches, "text", 8 * SUB_BATCH_BYTES):
            encoder = encoder or (WordEncoder if by_word else Encoder)(tokenizer_json)
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]).to_pylist()
            ):
                ids = np.frombuffer(encoded + eos_bytes, TOKEN_ID_DTYPE)
                for start in range(0, len(ids), max_tokens):
                    piece = ids[start : start + max_tokens]
                    yield doc_id, start, len(piece), len(ids), piece.tobytes()

    return (
        select_keyed_texts(docs)
        .drop("key")
        .mapInArrow(
            lambda batches: rows_to_batches(generate_pieces(batches), schema),
            PIECE_SCHEMA,
        )
    )


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each item to the first bin it fits in, yielding the bin index and the item's offset in that bin.

    The bins are the leaves of a tournament tree, whose internal nodes store the maximum remaining capacity in their
    subtree. Finding and updating a bin each take one traversal between root and leaf.
    """
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't fit a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        yield node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Sequences are filled contiguously from offset 0.

    Requires ``doc_id``, ``start`` and ``length``. Other columns are passed through, so drop ``ids`` to shuffle only
    the layout. Groups hold about ``group_size`` pieces, assigned by a hash of ``seed`` and the piece, so the layout
    doesn't depend on the input partitioning. Ties in length are broken by ``doc_id`` and ``start``. Sequence ids are
    unique but not consecutive. Identical rows go to the same group. Empty input produces no sequences.
    """
    checkpointed, num_pieces = checkpoint_with_count(
        pieces.drop("sequence_id", "offset")
    )
    group_id = uniform_below(
        max(ceil(num_pieces / group_size), 1), seed, "packing", "*"
    )
    grouped_pieces = checkpointed.select(
        "*",
        (group_id * _SEQUENCES_PER_GROUP).alias("sequence_id"),
        F.col("start").alias("offset"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = np.array(
            list(first_fit(group["length"].to_pylist(), capacity))
        ).T
        columns = [*group.columns[:-2], group["sequence_id"].to_numpy() + bins, offsets]
        return pa.table(columns, schema=group.schema)

    return (
        repartition_by_keys(grouped_pieces, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_group, grouped_pieces.schema)
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``tokens``, its pieces' ``doc_ids`` and ``offsets``, and concatenated ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two, which already batches efficiently.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    ids = F.rpad(
        concatenated_ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    layout_columns = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    ]
    return sequences.select("sequence_id", "tokens", *layout_columns, ids.alias("ids"))
