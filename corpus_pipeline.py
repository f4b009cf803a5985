"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory, which also contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, including any extra ones. Null and
empty texts pass every filter unless the toxicity model rejects them, and are packed as a single end-of-document token.
See each operator for its handling of null or duplicate ids. Empty input produces empty output.

Stages that send text to Python workers call ``limit_arrow_batch_size``. Their results may be evaluated lazily, so the
limit stays set on the session; ``run`` restores the original session configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import named
from cellcast.llm.batches import ARROW_BATCH_BYTES_KEY, limit_arrow_batch_size
from cellcast.llm.decontamination import drop_contaminated
from cellcast.llm.line_chunks import remove_repeated_chunks
from cellcast.llm.near_duplicates import drop_near_duplicates
from cellcast.llm.queries import sequence_layout
from cellcast.llm.toxicity import ToxicityModel
from cellcast.sources.tables import read_table
from cellcast.workspace import materialize_as_parquet


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop all documents it classifies as toxic."""
    limit_arrow_batch_size(spark)
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` and drop documents emptied by the removal."""
    # The name is longer than any input column name, so it cannot collide with one.
    removed_count_col = f"lines removed from {max(docs.columns, key=len)}"
    has_removed_lines = named(removed_count_col) > 0
    deduped_df = remove_repeated_chunks(docs, count_as=removed_count_col).filter(
        ~has_removed_lines | (F.col("text") != "")
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(has_removed_lines, text_length).otherwise(F.col("n_chars")),
        )
    return deduped_df.drop(removed_count_col)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document segment."""
    limit_arrow_batch_size(spark)
    return sequence_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    original_batch_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY, None)
    try:
        for name, stage in STAGES:
            docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    finally:
        if original_batch_limit is None:
            spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    return docs
