"""Detect credentials in documents, using regexes for known formats and a lexer for assignments to sensitive names."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.llm.assignments import find_assigned_secrets
from cellcast.llm.batches import arrow_schema, rows_to_batches, batches_to_rows
from cellcast.llm.corpus import select_keyed_texts
from cellcast.llm.spans import Detector, detect_spans

LITERAL_KIND = "literal"
SCAN_RESULT_SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int, name: string, score: double>>"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
# Every assignment the lexer recognizes contains one of these substrings.
_ASSIGNMENT_MARKERS = ("=", ":", "</", "#define", '",', "',")


def _has_min_value_length(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _ASSIGNMENT, 2)) >= 6


DETECTORS = (
    Detector("assign", _ASSIGNMENT, _has_min_value_length, clues=["=", ":"]),
    Detector("access", "AKIA[A-Z0-9]{16,}+", clues=["AKIA"]),
    Detector("hex", "[0-9a-f]{24,}+"),
)


def _collect_secret_spans(
    regex_matches: list[dict], code: str | None, threshold: float
) -> list[tuple]:
    """Merge regex matches with the literals they don't already cover, sorted by start with matches first on ties."""
    spans = sorted(
        (
            (span["kind"], span["start"], span["end"], None, 1.0)
            for span in regex_matches
        ),
        key=lambda span: span[1],
    )
    starts = [span[1] for span in spans]
    max_ends = [0, *accumulate((span[2] for span in spans), max)]
    for literal in find_assigned_secrets(code, threshold) if code else []:
        if max_ends[bisect_right(starts, literal.start)] < literal.end:
            spans.append((LITERAL_KIND, *literal))
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(
    docs_df: DataFrame,
    threshold: float = 0.5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` that contain secrets, ordered by start and then by detector.

    Offsets are in code points, with exclusive ends. Lexer spans have the kind ``literal``, the ``name`` the literal is
    assigned to and a ``score`` of at least ``threshold``; regex matches score 1. Null and empty texts have no spans.
    Rows are scanned independently, regardless of id and without a shuffle; empty input gives an empty result. Only
    texts that may contain an assignment are passed to Python.
    """
    text = F.col("text")
    schema = arrow_schema(SCAN_RESULT_SCHEMA)
    code = F.when(
        F.array_contains(F.array(*map(text.contains, _ASSIGNMENT_MARKERS)), True), text
    )
    regex_matches = F.transform(
        detect_spans(text, detectors), lambda span: span.dropFields("value")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = batches_to_rows(batches, "code")
        return rows_to_batches(
            (
                (
                    row["doc_id"],
                    _collect_secret_spans(row["matched"], row["code"], threshold),
                )
                for row in rows
            ),
            schema,
        )

    return (
        select_keyed_texts(docs_df)
        .select("doc_id", regex_matches.alias("matched"), code.alias("code"))
        .mapInArrow(scan_partition, SCAN_RESULT_SCHEMA)
    )
