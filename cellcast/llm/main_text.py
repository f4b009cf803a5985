"""Extract the main text of web pages using a graphical model over their DOM trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import compress, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import require_columns
from cellcast.functions.hashing import uniform, uniform_below
from cellcast.llm.batches import (
    arrow_schema,
    rows_to_batches,
    split_batches,
    batches_to_rows,
)
from cellcast.llm.dom import parse
from cellcast.llm.page_features import PRIOR, anonymous, build_forest, landmark_labels
from cellcast.workspace import checkpoint_with_metrics, repartition_by_keys

LABELLED_PAGE_SCHEMA = "html string, blocks array<string>, labels array<boolean>"

_SHARD_BYTES = 1 << 20


def _normalize_pages(pages: DataFrame) -> DataFrame:
    require_columns(pages, ["page_id", "url", "html"])
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
    )


def label_by_landmarks(
    pages: DataFrame, sample_pages: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate weak labels for randomly sampled pages that have a single ``article`` or ``main`` element.

    About ``sample_pages`` pages are sampled, or all if there are fewer. The output follows ``LABELLED_PAGE_SCHEMA``:
    the page's HTML, its text blocks in order, and whether each block is content. Manual labels use the same schema.
    """
    schema = arrow_schema(LABELLED_PAGE_SCHEMA)

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for page in batches_to_rows(batches, "html"):
            tree = parse(page["html"])
            if labels := landmark_labels(tree):
                yield page["html"], list(filter(None, tree.texts)), labels

    is_sampled = (
        uniform(seed, "labelled pages", "page_id", "url") * pages.count() < sample_pages
    )
    sample = _normalize_pages(pages).filter(is_sampled).select("html")
    return sample.mapInArrow(
        lambda batches: rows_to_batches(label_pages(batches), schema),
        LABELLED_PAGE_SCHEMA,
    )


def _fit_shard(pages: pa.Table, pull: float) -> pa.Table:
    trees, labels = [], []
    for html, block_labels in zip(
        pages["html"].to_pylist(), pages["labels"].to_pylist()
    ):
        tree, label_iter = parse(html), iter(block_labels)
        trees += [tree, anonymous(tree)]
        labels += 2 * [
            {True: 1, False: -1, None: 0}[next(label_iter, None)] if text else 0
            for text in tree.texts
        ]
    weights = build_forest(trees).fit(np.array(labels), PRIOR, pull).ravel()
    return pa.table(
        {
            "slot": np.arange(len(weights)),
            "weight": weights,
            "pages": np.full(len(weights), len(pages)),
        }
    )


@dataclass(frozen=True)
class ContentModel:
    """A tree-structured model for main content extraction, with one row of weights per feature."""

    weights: np.ndarray = field(default_factory=PRIOR.copy)

    @classmethod
    def fit(cls, labelled: DataFrame, pull: float = 0.001) -> ContentModel:
        """Train on a DataFrame of any size with ``html`` and ``labels`` columns.

        Each task fits the model to a random shard of about 1 MB, and the weights are averaged. Every page is
        augmented with a copy stripped of semantic tags and names, so the model also learns from layout alone.
        ``pull`` is the regularization strength towards the prior weights, which are used as is if there are no pages.
        Null pages, null labels and blocks beyond the last label are ignored, and duplicate rows are dropped.
        """
        deduplicated = labelled.select("html", "labels").dropna().distinct()
        train_df, metrics = checkpoint_with_metrics(
            deduplicated, size=F.sum(F.octet_length("html"))
        )
        if not metrics["size"]:
            return cls()
        sharded = train_df.withColumn(
            "shard",
            uniform_below(ceil(metrics["size"] / _SHARD_BYTES), 0, "shards", "html"),
        )
        shards = repartition_by_keys(sharded, "shard").groupBy("shard")
        weights = shards.applyInArrow(
            lambda pages: _fit_shard(pages, pull),
            "slot long, weight double, pages long",
        )
        mean_weights = weights.groupBy("slot").agg(
            F.round(F.sum(F.col("weight") * F.col("pages")) / F.sum("pages"), 9)
        )
        return cls(
            np.array([weight for _, weight in sorted(mean_weights.collect())]).reshape(
                PRIOR.shape
            )
        )

    def main_texts(self, pages: list[str]) -> list[str]:
        """Return each page's blocks with content probability above 0.5, space-joined. ``pages`` must be non-empty."""
        trees = list(map(parse, pages))
        content_flags = iter(
            (build_forest(trees).content_marginals(self.weights) > 0.5).tolist()
        )
        content_blocks = (
            compress(tree.texts, list(islice(content_flags, len(tree.texts))))
            for tree in trees
        )
        return [" ".join(filter(None, blocks)) for blocks in content_blocks]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, the main ``text`` and its length in code points, ``n_chars``, for each row.

        Null HTML, empty HTML and boilerplate-only pages produce empty text. Rows are processed independently, without
        a shuffle and regardless of their ids and URLs. Empty input gives empty output.
        """

        def extract_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "html"):
                texts = self.main_texts(batch["html"].to_pylist())
                yield batch.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

        extracted = _normalize_pages(pages).mapInArrow(
            extract_partition, "page_id long, url string, text string"
        )
        return extracted.withColumn("n_chars", F.length("text").cast("long"))
