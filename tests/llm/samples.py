"""Synthetic text and tables for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key doc found row _salt hash chunk chunks spans entities term document score predicted component kept anchor "
    "payload capture start length ids rank pivot seed n_items a.b"
).split()


def make_random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyzéñ", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def make_sentence(seed: int, n_words: int = 12) -> str:
    return " ".join(make_random_words(seed, n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        table(spark, records, DOCUMENT_SCHEMA).repartition(3)
    )


def nothing_fits_a_broadcast() -> AbstractContextManager:
    """Patch the broadcast threshold so that even small tables take the non-broadcast code path."""
    return mock.patch("cellcast.operators.joins.BROADCAST_LIMIT_BYTES", -1)
