"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are the 64-bit hashes of a text's words and their stems; stems let inflected forms share features. Each term has
a weight and a vector of latent factors whose dot products model pairwise interactions. The model can therefore learn
that an insult combined with the name of a group is toxic even if each is harmless on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import require_columns
from cellcast.llm.batches import SUB_BATCH_BYTES, split_batches
from cellcast.llm.corpus import select_keyed_texts, measured_for_join
from cellcast.llm.factorization import FactorizationMachine
from cellcast.llm.words import Words
from cellcast.workspace import checkpoint, materialize_as_parquet

THRESHOLD = 0.7

_STEM_BYTES = (4, 6, 8)
_PREFILTER_BITS = 18
# About one in 2,000 terms that are independent of the label reaches this G statistic by chance.
_SIGNIFICANCE_THRESHOLD = 12
_MIN_WEIGHT_SCALE = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity model.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their ids. The vocabulary consists of
    the ``telling_terms`` terms most significantly associated with the label and the ``common_terms`` most frequent
    terms, which may matter only in interactions. All other terms are hashed into ``buckets`` buckets and share their
    bucket's weight and factors. The training matrix takes one bit per row and feature: 62 MB with the defaults.
    """

    max_rows: int = 60_000
    telling_terms: int = 3840
    common_terms: int = 256
    rank: int = 8
    epochs: int = 5
    seed: int = 0
    buckets: int = 4096


def _hash_terms(words: Words) -> list[np.ndarray]:
    return [words.hashes(), *map(words.stem_hashes, _STEM_BYTES)]


def _build_presence_matrix(
    texts: pa.Array, vocabulary: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Build boolean features per text: one per term of the sorted vocabulary, then hash buckets for other terms."""
    words = Words.alphanumeric(texts)
    shift = np.uint64(64 - _PREFILTER_BITS)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> shift] = True
    rows = words.rows
    presence = np.zeros((len(texts), len(vocabulary) + num_buckets), bool)
    for terms in _hash_terms(words):
        candidates = np.flatnonzero(prefilter[(terms >> shift).view(np.int64)])
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, terms[candidates]), len(vocabulary) - 1
        )
        in_vocab = vocabulary[vocab_indices] == terms[candidates]
        feature_indices = len(vocabulary) + (terms % np.uint64(num_buckets)).view(
            np.int64
        )
        feature_indices[candidates[in_vocab]] = vocab_indices[in_vocab]
        presence[rows, feature_indices] = True
    return presence


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, per label and sub-batch."""
    for sub_batch in split_batches(batches, "text", 8 * SUB_BATCH_BYTES):
        terms_by_label = {0: [], 1: []}
        for chunk in split_batches([sub_batch], "text"):
            words = Words.alphanumeric(chunk["text"])
            terms_by_text = np.split(
                np.stack(_hash_terms(words), axis=1), np.cumsum(words.counts)[:-1]
            )
            for label, terms in zip(chunk["toxic"].to_pylist(), terms_by_text):
                sorted_terms = np.sort(terms, axis=None)
                terms_by_label[label] += [
                    sorted_terms[:1],
                    sorted_terms[1:][sorted_terms[1:] != sorted_terms[:-1]],
                ]
        for label in filter(terms_by_label.get, terms_by_label):
            terms, counts = np.unique(
                np.concatenate(terms_by_label[label]), return_counts=True
            )
            yield pa.record_batch(
                [terms.view(np.int64), counts, label * counts],
                names=["term", "texts", "toxic"],
            )


def _g_statistic(
    doc_freq: Column, toxic_freq: Column, total_docs: int, total_toxic: int
) -> Column:
    """Compute the likelihood-ratio (G-test) statistic for independence between a term and the label."""

    def entropy(*counts: Column) -> Column:
        x_log_x = [
            F.when(count > 0, count * F.log(count)).otherwise(0.0)
            for count in (sum(counts), *counts)
        ]
        return x_log_x[0] - sum(x_log_x[1:])

    clean_freq = doc_freq - toxic_freq
    total_clean = total_docs - total_toxic
    label_entropy = entropy(F.lit(total_toxic), F.lit(total_clean))
    return 2 * (
        label_entropy
        - entropy(toxic_freq, clean_freq)
        - entropy(total_toxic - toxic_freq, total_clean - clean_freq)
    )


def _build_vocabulary(
    sample_df: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and a weight scale for each term, estimated from its counts."""
    total_docs, total_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    partial_counts_df = sample_df.mapInArrow(
        _count_terms, "term long, texts long, toxic long"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    g_statistic = _g_statistic(F.col("texts"), F.col("toxic"), total_docs, total_toxic)
    term_stats_df = checkpoint(
        counts_df.filter("texts > 1").withColumn("g", g_statistic)
    )
    significant_df = (
        term_stats_df.filter(F.col("g") >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(F.desc("g"), "term")
        .limit(config.telling_terms)
    )
    frequent_df = term_stats_df.orderBy(F.desc("texts"), "term").limit(
        config.common_terms
    )
    selected_terms = pa.concat_tables([significant_df.toArrow(), frequent_df.toArrow()])
    vocabulary, indices = np.unique(
        selected_terms["term"].to_numpy().view(np.uint64), return_index=True
    )
    doc_freq, toxic_freq, g = (
        selected_terms[name].to_numpy()[indices] for name in ("texts", "toxic", "g")
    )
    base_rate = (total_toxic + 1) / (total_docs + 2)
    log_ratio = np.log((toxic_freq + base_rate) / base_rate) - np.log(
        (doc_freq - toxic_freq + 1 - base_rate) / (1 - base_rate)
    )
    # Larger samples have more terms, and so larger G statistics by chance. Confidence rises steeply around that level.
    confidence = g**6 / (g**6 + (2 * np.log(total_docs + 2)) ** 6)
    return vocabulary, _MIN_WEIGHT_SCALE + confidence * np.square(log_ratio) / 2


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    require_columns(labels_df, ["doc_id", "toxic"])
    valid_labels_df = labels_df.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    matched_labels_df = deduped_labels_df.join(
        docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(
        F.xxhash64("doc_id", F.lit(config.seed))
    ).limit(config.max_rows)
    labelled_docs_df = select_keyed_texts(docs_df).join(
        measured_for_join(sampled_labels_df), "doc_id"
    )
    deduped_docs_df = labelled_docs_df.groupBy("key.text_hash", "text").agg(
        F.max("toxic").alias("toxic")
    )
    return materialize_as_parquet(deduped_docs_df, "labelled")


@dataclass(frozen=True)
class ToxicityModel:
    """A sorted ``vocabulary`` of term hashes and a factorization ``machine`` over those terms and the hash buckets."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents that ``labels_df`` marks as ``toxic`` (1) or non-toxic (0).

        Null labels, null ids and labels with no matching document are ignored. Texts are deduplicated and count as
        toxic if any copy is labelled toxic. Unless both classes are present, every text is scored with the smoothed
        toxic base rate, which is 0.5 when there are no examples.
        """
        sample_df = _sample_labelled_docs(docs_df, labels_df, config)
        vocabulary, scales = _build_vocabulary(sample_df, config)
        scales = np.append(scales, np.full(config.buckets, _MIN_WEIGHT_SCALE))

        def featurize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sub_batch in split_batches(batches, "text"):
                packed_features = np.packbits(
                    _build_presence_matrix(
                        sub_batch["text"], vocabulary, config.buckets
                    ),
                    axis=1,
                )
                yield sub_batch.select(["text_hash", "toxic"]).append_column(
                    "bits", [row.tobytes() for row in packed_features]
                )

        examples = (
            sample_df.mapInArrow(
                featurize_partition, "text_hash long, toxic int, bits binary"
            )
            .toArrow()
            .sort_by("text_hash")
        )
        bits = np.frombuffer(b"".join(examples["bits"].to_pylist()), np.uint8)
        packed_features = bits.reshape(len(examples), (len(scales) + 7) // 8)
        labels = examples["toxic"].to_numpy()
        machine = FactorizationMachine.fit(
            packed_features,
            labels,
            scales,
            config.rank,
            config.epochs,
            config.seed,
            config.buckets,
        )
        return cls(vocabulary, machine)

    def probability(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts are scored as having no terms."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            chunks = split_batches([pa.record_batch([texts], names=["text"])], "text")
            features = (
                _build_presence_matrix(
                    chunk["text"], self.vocabulary, self.machine.buckets
                )
                for chunk in chunks
            )
            return pa.array(
                np.concatenate(
                    [np.empty(0), *map(self.machine.probabilities, features)]
                )
            )

        return F.arrow_udf(predict_batch, "double")(F.coalesce(text, F.lit("")))

    def score(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) per row, regardless of id."""
        scored_df = select_keyed_texts(docs_df).select(
            "doc_id", self.probability(F.col("text")).alias("score")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def drop_toxic(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep only the rows that score below ``threshold``, preserving all columns."""
        return docs_df.filter(self.probability(F.col("text")) < threshold)
