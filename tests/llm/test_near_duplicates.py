"""Tests that near-duplicate groups match a brute-force pairwise comparison, regardless of partitioning."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cellcast.llm import queries
from cellcast.llm.corpus import select_keyed_texts
from cellcast.llm.minhash import SIGNATURE_DTYPE, MinHashConfig
from cellcast.llm.near_duplicates import (
    BlockLimits,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.samples import (
    documents,
    nothing_fits_a_broadcast,
    make_random_words,
    make_sentence,
)
from tests.support import assert_same_rows, rows, run_named_statement


def brute_force_near_duplicates(texts: list[str]) -> list[tuple]:
    tokenized_texts = [
        re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text))
        for text in texts
    ]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized_texts
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def make_near_duplicate_corpus() -> list[str]:
    """Generate a shuffled corpus for near-duplicate detection.

    Includes edited copies above and below the similarity threshold, a long chain of overlapping texts,
    and unrelated texts that share boilerplate.
    """
    rng = random.Random(0)
    base_words = make_random_words(1, 100)
    chain_words = make_random_words(2, 400)
    texts = [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 10)]
    for copy_index in range(150):
        edited_indices = set(rng.sample(range(100), rng.randint(0, 5)))
        texts.append(
            " ".join(
                f"edit{copy_index % 3}" if i in edited_indices else word
                for i, word in enumerate(base_words)
            )
        )
    texts += [
        f"{make_sentence(3, 40)} {make_sentence(1000 + seed, 3 + seed % 25)}"
        for seed in range(100)
    ]
    texts += [make_sentence(2000 + seed, 30) for seed in range(20)]
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert rows(
        near_duplicate_groups(documents(spark, enumerate(texts)))
    ) == brute_force_near_duplicates(texts)


def test_groups_match_brute_force_with_small_blocks_and_oversized_buckets(
    spark, many_ranges
):
    texts = make_near_duplicate_corpus()
    with nothing_fits_a_broadcast():
        groups_df = near_duplicate_groups(
            documents(spark, enumerate(texts)), limits=BlockLimits(documents=8, crowd=5)
        )
    assert rows(groups_df) == brute_force_near_duplicates(texts)


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    words = make_random_words(5, 8)
    long_text = make_sentence(6, 60_000)
    records = [
        *[(1, " ".join(words)), (2, " ".join(words[:7])), (3, " ".join(words[2:]))],
        *[
            (4, "Hi  THERE"),
            (5, "hi\tthere\n"),
            (6, "hi there you"),
            (7, "É"),
            (8, "é"),
        ],
        *[(9, None), (10, ""), (11, " \n"), (None, "hi there")],
        *[(12, long_text), (12, long_text), (12, "shorter"), (13, long_text + " more")],
    ]
    docs_df = documents(spark, records)
    assert [row[:3] for row in rows(near_duplicate_groups(docs_df))] == [
        *[
            (1, 4, 1),
            (2, 3, 1),
            (3, 2, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[(9, 0, 9), (10, 0, 10), (11, 0, 11), (12, 59_996, 12), (13, 59_997, 12)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df.select("doc_id"))] == [
        1,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        12,
        12,
        None,
    ]
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_minimum_match_counts_agree_with_posterior():
    config = MinHashConfig(miss_probability=1e-4)
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches: int, num_hashes: int) -> float:
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= 0.75].sum() / density.sum()

    assert list(config.least_matches) == [40, 80, 120, 160, 200, 240]
    for num_hashes, min_matches in config.least_matches.items():
        assert (
            posterior(min_matches - 1, num_hashes)
            < 1e-4
            <= posterior(min_matches, num_hashes)
        )


def test_signatures_are_unbiased_and_only_dissimilar_pairs_are_pruned(spark):
    config = MinHashConfig()
    texts = [
        " ".join(make_random_words(seed, 104)[:length])
        for seed in range(300)
        for length in (104, 79, 44)
    ]
    sketches = rows(
        config.sketch(select_keyed_texts(documents(spark, enumerate(texts)))).select(
            "key.doc_id", "signature"
        )
    )
    signatures = np.stack(
        [np.frombuffer(signature, SIGNATURE_DTYPE) for _, signature in sketches]
    )
    estimates = (signatures[0::3] == signatures[1::3]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.006)
    assert estimates.std() == pytest.approx(
        (0.75 * 0.25 / config.hashes) ** 0.5, rel=0.15
    )
    for base_index in range(0, 900, 3):
        assert config.survivors(
            signatures[base_index], signatures, base_index + np.array([1, 2])
        ).tolist() == [base_index + 1]


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.near_duplicates(spark, data_dir).toArrow(),
        run_named_statement("near_duplicates", data_dir),
    )
