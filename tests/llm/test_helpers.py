"""Tests for word tokenization, batch splitting, spans, salted joins and connected components."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellcast.llm.batches import split_batches
from cellcast.llm.components import find_connected_components
from cellcast.llm.salting import salted_join, with_group_aggregates
from cellcast.llm.spans import find_matches, replace_spans
from cellcast.llm.words import Words
from tests.support import rows, table


def extract_word_bytes(words: Words) -> list[bytes]:
    return [
        words.data[start : start + length].tobytes()
        for start, length in zip(words.starts, words.lengths)
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉ😀\0\x1c\xa0 \t\n\x0b", max_size=60), min_size=1, max_size=5)
)
def test_whitespace_tokenization_matches_split_without_hash_collisions(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().lower().split() for text in texts]
    assert extract_word_bytes(words) == sum(
        expected, []
    ) and words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(extract_word_bytes(words), words.hashes())))
        == len(set(extract_word_bytes(words)))
        == len(set(words.hashes()))
    )


def test_long_word_hashes_depend_on_content_and_order():
    texts = [
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
        "y" * 9999 + "a",
        "y" * 9999 + "b",
    ]
    assert len(set(Words.between_spaces(pa.array(texts)).hashes())) == 4


def test_alphanumeric_words_ignore_case_and_punctuation():
    words = Words.alphanumeric(pa.array(["«Été»—it’s 42,\xa0OK。", ""]))
    assert [word.decode() for word in extract_word_bytes(words)] == [
        "été",
        "it",
        "s",
        "42",
        "ok",
    ]


def test_split_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch(
        [["x" * size for size in (10, 9000, 2000, 2000, 0)] + [None]], names=["text"]
    )
    assert [
        len(sub_batch)
        for sub_batch in split_batches([batch.slice(0, 0), batch], "text", 4096)
    ] == [2, 2, 2]


def test_find_matches_returns_code_point_offsets(spark):
    texts = ["", "12", "😀 1 é22 333", " ".join(map(str, range(3000)))]
    matches_df = table(spark, enumerate(texts), "id int, text string").select(
        "id", find_matches(F.col("text"), "[0-9]+", "n")
    )
    for (_, spans), text in zip(rows(matches_df), texts):
        assert [tuple(span) for span in spans] == [
            ("n", *match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]


def test_overlapping_spans_are_replaced_once(spark):
    spans = [
        {"start": start, "end": end}
        for start, end in [(7, 8), (1, 2), (1, 4), (2, 3), (3, 6)]
    ]
    df = table(
        spark,
        [("😀bcdef﻿hi", spans), ("same", [])],
        "text string, spans array<struct<start: int, end: int>>",
    )
    replaced = replace_spans(
        F.col("text"), F.col("spans"), lambda _, width: F.format_string("<%d>", width)
    )
    assert rows(df.select(replaced)) == [("same",), ("😀<3><2>﻿<1>i",)]


def test_salting_spreads_hot_key_across_partitions(spark, many_ranges):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2990, 0).otherwise(F.col("id") % 7 + 1)
    )
    grouped_df = with_group_aggregates(
        skewed_df.hint("merge"), ["key"], "id", {"first": F.min("id")}, F.count("*") > 1
    )
    assert rows(grouped_df.groupBy("key", "first").count()) == [
        (0, 0, 2990),
        (2, 2990, 2),
        (3, 2991, 2),
        (4, 2992, 2),
    ]
    assert (
        max(
            count
            for _, count in rows(grouped_df.groupBy(F.spark_partition_id()).count())
        )
        < 1500
    )
    lookup_df = table(
        spark,
        [(0, "hot"), (0, "again"), (1, "rare"), (9, "unused")],
        "key long, name string",
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id")
    assert rows(joined_df.groupBy("name").count()) == [
        ("again", 2990),
        ("hot", 2990),
        ("rare", 1),
    ]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(-5, 5)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    expected = [
        *((leaf, -5) for leaf in range(-4, 5)),
        (9, 8),
        (50, -5),
        *((node, 100) for node in range(101, 140)),
    ]
    assert (
        rows(find_connected_components(table(spark, edges, "a long, b long")))
        == expected
    )
    assert rows(find_connected_components(table(spark, [], "a long, b long"))) == []
