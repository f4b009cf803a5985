"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import packing, personal_data, secret_scan, warc
from cellcast.llm.decontamination import contamination_report
from cellcast.llm.line_chunks import remove_repeated_chunks
from cellcast.llm.main_text import ContentModel, label_by_landmarks
from cellcast.llm.near_duplicates import near_duplicate_groups
from cellcast.llm.pivot_search import PivotIndex, quantize
from cellcast.llm.spans import Detector, format_spans
from cellcast.llm.tokens import tokenizer_file
from cellcast.llm.toxicity import ToxicityModel
from cellcast.sources.tables import read_table
from cellcast.workspace import scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, read them back and resolve revisit records."""
    archive_dir = warc.write_archives(
        read_table(spark, data_dir, "pages"), scratch_path(spark, "crawl"), "archives"
    )
    records_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find the top 20 others by inner product, after quantizing to steps of 1/64."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.filter(F.col("vec_id") % 20 == 0), k=20, skip_own_id=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity. One third are flagged ``held_out`` and their labels excluded from training."""
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored_df = ToxicityModel.fit(docs_df, labels_df.filter(~is_held_out)).score(
        docs_df
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def sequence_layout(docs_df: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces_df = packing.tokenize_into_pieces(
        docs_df, tokenizer_file(TOKENIZER_FILENAME), END_OF_DOCUMENT_ID, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def _span_report(spans_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Report each document's regex match counts by kind, a digest of those matches, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    kinds = [detector.kind for detector in detectors]
    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain personal data or terms that reveal it."""
    return _span_report(
        personal_data.sanitise(read_table(spark, data_dir, "documents")),
        personal_data.DETECTORS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain credentials."""
    return _span_report(
        secret_scan.scan_secrets(read_table(spark, data_dir, "documents")),
        secret_scan.DETECTORS,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from the pages' markup."""
    pages_df = read_table(spark, data_dir, "pages")
    return ContentModel.fit(label_by_landmarks(pages_df)).extract(pages_df)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any line chunks that already appear earlier in the corpus."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
