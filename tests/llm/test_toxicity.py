"""Tests that the toxicity model is accurate on held-out rows and learns term interactions an additive model cannot."""

from __future__ import annotations

import random
import shutil
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.llm import queries
from cellcast.llm.factorization import FactorizationMachine
from cellcast.llm.toxicity import ToxicityModel, TrainingConfig
from cellcast.sources.tables import read_table, table_path
from tests.llm.samples import documents, make_random_words, make_sentence
from tests.support import rows, table

LABEL_SCHEMA = "doc_id long, toxic int"


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 2)))
    active_features = [0, 2, 3, 5]
    interaction_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(active_features, 2)
    )
    expected = 1 / (
        1 + np.exp(-(0.3 + model.weights[active_features].sum() + interaction_sum))
    )
    assert model.probabilities(
        np.isin(np.arange(6), active_features)[None]
    ) == pytest.approx([expected])


def test_learns_interactions_that_additive_model_misses(spark):
    # Synthetic XOR data: each word is equally likely in both classes, so only the pair determines the label.
    pair_labels = {
        ("vermin", "martians"): 1,
        ("vermin", "cellar"): 0,
        ("torch", "cellar"): 1,
        ("torch", "martians"): 0,
    }
    rng = random.Random(0)
    filler_words = make_random_words(0, 40)
    pairs = rng.choices(list(pair_labels), k=1200)
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join([*pair, *rng.sample(filler_words, 6)]))
            for doc_id, pair in enumerate(pairs)
        ],
    )
    labels_df = table(
        spark,
        [(doc_id, pair_labels[pair]) for doc_id, pair in enumerate(pairs[:900])],
        LABEL_SCHEMA,
    )

    def compute_held_out_accuracy(config: TrainingConfig) -> float:
        scored_rows = rows(
            ToxicityModel.fit(docs_df, labels_df, config).score(
                docs_df.filter("doc_id >= 900"), threshold=0.5
            )
        )
        return np.mean(
            [
                predicted == pair_labels[pairs[doc_id]]
                for doc_id, _, predicted in scored_rows
            ]
        )

    assert compute_held_out_accuracy(TrainingConfig()) > 0.99
    assert compute_held_out_accuracy(TrainingConfig(rank=0)) < 0.8


def test_learns_rare_word_interactions_in_large_vocabulary(spark):
    # Synthetic data: each paired word appears in 5% of the texts and is not predictive on its own.
    pair_labels = {
        ("vermin", "martians"): 1,
        ("vermin", "cellar"): 0,
        ("torch", "cellar"): 1,
        ("torch", "martians"): 0,
    }
    examples = [*pair_labels.items(), *[(("grumbleweed",), 1), ((), 0)] * 18] * 150
    rng = random.Random(0)
    common_words = make_random_words(1, 100)
    rare_words = make_random_words(0, 3000)
    texts = [
        " ".join([*words, *rng.sample(common_words, 15), *rng.sample(rare_words, 10)])
        for words, _ in examples
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = table(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples[:4800])],
        LABEL_SCHEMA,
    )
    scored_rows = rows(
        ToxicityModel.fit(docs_df, labels_df).score(
            docs_df.filter("doc_id >= 4800 and doc_id % 40 < 4"), 0.5
        )
    )
    assert (
        np.mean(
            [predicted == examples[doc_id][1] for doc_id, _, predicted in scored_rows]
        )
        > 0.95
    )


def test_query_is_accurate_without_leaking_held_out_labels(spark, data_dir, tmp_path):
    scored_rows = rows(queries.toxicity_scores(spark, data_dir))
    labels_df = read_table(spark, data_dir, "labels")
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, _, _ in scored_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scored_rows
    )

    held_out_condition = F.col("doc_id").isin(
        [doc_id for doc_id, is_held_out, _, _ in scored_rows if is_held_out]
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic",
        F.when(held_out_condition, 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    flipped_labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    shutil.copy(table_path(data_dir, "documents"), tmp_path)
    rescored_rows = rows(queries.toxicity_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in scored_rows]
    )

    large_data_dir = data_dir.replace("sf0.001", "sf0.1")
    evaluation_df = (
        queries.toxicity_scores(spark, large_data_dir)
        .filter("held_out")
        .join(read_table(spark, large_data_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        rows(evaluation_df.groupBy("toxic").agg(F.avg("predicted")))
    )
    # Recall is limited because the toxic terms in non-English documents are rare words that also occur in clean ones.
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_handles_edge_case_rows(spark):
    # "grumbleweed" is a placeholder for a toxic term.
    training_records = [
        (doc_id, make_sentence(doc_id) + " grumbleweed" * (doc_id % 3 == 0))
        for doc_id in range(90)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, "GRUMBLEWEED!"),
        (102, make_sentence(1, 50_000) + " grumbleweed"),
        training_records[1],
    ]
    docs_df = documents(spark, training_records + edge_cases)
    labels_df = table(
        spark,
        [
            *((doc_id, int(doc_id % 3 == 0)) for doc_id in range(90)),
            (0, 0),
            (100, None),
            (None, 1),
            (999, 1),
        ],
        LABEL_SCHEMA,
    )
    model = ToxicityModel.fit(docs_df, labels_df, TrainingConfig(max_rows=80))
    predictions = rows(
        model.score(docs_df)
        .filter("doc_id >= 100 or doc_id is null or doc_id = 1")
        .drop("score")
    )
    assert predictions == [(1, 0), (1, 0), (100, 0), (101, 0), (102, 1), (None, 1)]
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns and non_toxic_df.count() == 63


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_predicts_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs_df = documents(spark, [(1, "a b"), (2, "a c"), (3, None)])
    model = ToxicityModel.fit(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert [score for _, score, _ in rows(model.score(docs_df))] == pytest.approx(
        [expected] * 3
    )
    assert model.score(documents(spark, [])).count() == 0
