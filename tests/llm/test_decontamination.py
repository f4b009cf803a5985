"""Tests that spaced-seed matching finds the same overlaps as a brute-force search over all items and alignments."""

from __future__ import annotations

import random
from contextlib import nullcontext
from itertools import combinations

import pytest

from cellcast.llm import queries
from cellcast.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from cellcast.sources.tables import read_table
from tests.llm.samples import (
    documents,
    nothing_fits_a_broadcast,
    make_random_words,
    make_sentence,
    with_conflicting_columns,
)
from tests.support import rows, table

ITEM_SCHEMA = "item_id long, text string"


def overlaps(words: list[str], item: list[str]) -> bool:
    for offset in range(-len(item), len(words)):
        matches = [
            0 <= offset + i < len(words) and words[offset + i] == word
            for i, word in enumerate(item)
        ]
        if len(item) >= 8 and max(
            sum(matches[i : i + 16]) for i in range(len(item))
        ) >= min(13, len(item)):
            return True
    return False


def test_default_masks_tolerate_any_three_substitutions():
    rule = OverlapRule()
    mask_positions = [
        [i for i, bit in enumerate(mask) if bit == "1"] for mask in rule.masks
    ]
    placements = [
        {offset + i for i in mask}
        for mask in mask_positions
        for offset in range(rule.window - mask[-1])
    ]
    for substituted_positions in combinations(
        range(rule.window), rule.window - rule.matches
    ):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


@pytest.mark.parametrize("way", [nullcontext, nothing_fits_a_broadcast])
def test_find_overlaps_matches_brute_force(spark, way):
    rng = random.Random(0)
    items = [make_random_words(length, length) for length in (7, 8, 12, 13, 15, 16, 30)]
    texts = []
    for seed in range(100, 300):
        noise_rate = rng.choice([0, 0.1, 0.2, 0.3])
        passage = [
            f"other{seed}" if rng.random() < noise_rate else word
            for word in rng.choice(items)[rng.randint(0, 1) :]
        ]
        texts.append(
            make_random_words(seed, rng.randint(0, 4))
            + passage
            + make_random_words(-seed, rng.randint(0, 4))
        )
    expected = [
        (d, i)
        for d, words in enumerate(texts)
        for i, item in enumerate(items)
        if overlaps(words, item)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    with way():
        assert (
            rows(find_overlaps(docs, benchmark).select("key.doc_id", "item_id"))
            == expected
        )
    assert 40 < len(expected) < 160


def test_decontamination_handles_edge_cases(spark):
    item = make_random_words(1, 20)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, " ".join(item[2:])),
        (2, None),
        (3, ""),
        (4, "la " * 500),
    ]
    benchmark = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    records = [
        *[(1, None), (2, ""), (3, " ".join(item[:10])), (4, " ".join(item[10:]))],
        (5, "“" + ",\n".join(item).upper() + "”"),
        (6, f"{make_sentence(2, 60_000)} {' '.join(item)}"),
        *[
            (7, "la " * 2000),
            (7, "clean"),
            (None, " ".join(item[:13])),
            (None, "clean"),
        ],
    ]
    docs = documents(spark, records)
    assert rows(contamination_report(docs, benchmark)) == [
        *[(doc_id, False, 0) for doc_id in (1, 2, 3, 4)],
        *[
            (5, True, 2),
            (6, True, 2),
            (7, False, 0),
            (7, True, 1),
            (None, False, 0),
            (None, True, 1),
        ],
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and [row[0] for row in rows(clean_df)] == [
        1,
        2,
        3,
        4,
        7,
        None,
    ]
    assert drop_contaminated(docs, table(spark, [], ITEM_SCHEMA)).count() == len(
        records
    )
    assert contamination_report(documents(spark, []), benchmark).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        " ".join(text.lower().split())
        for (text,) in rows(read_table(spark, data_dir, "benchmark").select("text"))
    ]
    texts = rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    expected_ids = {
        doc_id
        for doc_id, text in texts
        if any(item in " ".join(text.lower().split()) for item in items)
    }
    flagged_ids = {
        row[0]
        for row in rows(
            queries.benchmark_contamination(spark, data_dir).filter("contaminated")
        )
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= len(expected_ids) + 1
    )
