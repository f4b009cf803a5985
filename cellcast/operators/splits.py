"""Chronological train/test splits, in which no training row is later than a test row."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.joins import broadcast_if_small, union_by_name
from cellcast.sources.tables import create_small_df

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

# Defaults: panels are split at a cutoff date; frame series use the first 349/433 of their frames for training.
TEST_START = date(2022, 1, 1)
TRAIN_SHARE = Fraction(349, 433)


def split_by_date(date_col: Column, test_start: date = TEST_START) -> Column:
    """Label dates ``test`` from the first day of ``test_start``'s month, and ``train`` before. Nulls stay null."""
    cutoff = test_start.replace(day=1)
    return F.when(date_col < cutoff, TRAIN).when(date_col >= cutoff, TEST)


def split_by_position(
    position: Column, count: int, train_share: Fraction = TRAIN_SHARE
) -> Column:
    """Label the first ``train_share`` of ``count`` zero-based positions ``train`` and the rest ``test``."""
    return F.when(position < math.floor(count * train_share), TRAIN).otherwise(TEST)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col("split") == split)


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both DataFrames with a ``split`` column. Filtering on one split scans only the matching input."""
    return union_by_name(
        df.withColumn("split", F.lit(split))
        for split, df in zip(SPLITS, (train_df, test_df))
    )


@dataclass(frozen=True)
class Frames:
    """The observed months in ascending order, indexed by frame number.

    Months without data have no frame, so consecutive frames may not be consecutive calendar months.
    """

    months: tuple[date, ...]
    train_share: Fraction = TRAIN_SHARE

    def __len__(self) -> int:
        return len(self.months)

    def of(self, split: str) -> range:
        """Return the range of frames in a split."""
        first_test_frame = math.floor(len(self) * self.train_share)
        return (
            range(first_test_frame)
            if split == TRAIN
            else range(first_test_frame, len(self))
        )

    def with_successor(self, split: str) -> range:
        """Return the frames whose next frame is in the same split."""
        return self.of(split)[:-1]

    def table(self, spark: SparkSession) -> DataFrame:
        """Build a lookup table of ``frame``, ``month`` and ``split``, with a broadcast hint if it is small."""
        rows = [
            (frame, self.months[frame], split)
            for split in SPLITS
            for frame in self.of(split)
        ]
        return broadcast_if_small(
            create_small_df(spark, rows, "frame int, month date, split string"),
            len(rows),
        )


def in_frames(frames: range) -> Column:
    """Return a predicate that checks whether ``frame`` is in the given range."""
    return F.col("frame").between(frames.start, frames.stop - 1)
