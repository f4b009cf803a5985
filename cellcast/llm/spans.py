"""Find and replace text spans using only Spark's built-in functions.

Offsets are zero-based and counted in code points, with exclusive ends. No operation is quadratic in the text length
or the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it freely, including in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    strides = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return bind(
        numbers,
        lambda values: F.aggregate(
            F.filter(strides, lambda s: s < F.size(values)), values, scan_step
        ),
    )


def find_matches(text: Column, regex: str, kind: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``kind``, ``start``, ``end`` and ``value``."""

    def to_spans(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, regex), 1, F.size(values))
        ).otherwise(values)
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            prefix_scan(offset_deltas, lambda x, prev: x + prev),
            lambda value, end: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(regex), 0), to_spans)


@dataclass(frozen=True)
class Detector:
    """Detects one kind of span: matches of a Java ``regex`` whose value passes ``check``.

    ``clues`` is an optional substring prefilter. Every match must contain one, since texts without any are skipped.
    """

    kind: str
    regex: str
    check: Callable[[Column], Column] | None = None
    clues: Sequence[str] = ()

    def spans(self, text: Column) -> Column:
        """Return the matches in ``text`` that pass validation, ordered by start."""
        if self.clues:
            passes_prefilter = F.array_contains(
                F.array(*map(text.contains, self.clues)), True
            )
            text = F.when(passes_prefilter, text).otherwise("")
        matches = find_matches(text, self.regex, self.kind)
        return (
            F.filter(matches, lambda span: self.check(span["value"]))
            if self.check
            else matches
        )


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, ordered by detector and then by start."""
    return F.concat(*(detector.spans(text) for detector in detectors))


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that slices ``text`` by start and end offset.

    Slices are read from a fixed-width UTF-32 copy, because ``substring`` on a string scans from the beginning.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_bytes, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), byte_slice), "UTF-32")

        return body(slice_text)

    return bind(F.encode(text, "UTF-32"), apply_body)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace spans in ``text``. Spans may overlap and need not be sorted.

    ``replacement`` receives a span and the number of its code points not already replaced by an earlier span. Spans
    fully contained in another span are skipped.
    """

    def rebuild_text(
        sorted_spans: Column,
        max_ends: Column,
        slice_text: Callable[[Column, Column], Column],
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            length = span["end"] - F.greatest(span["start"], prev_end)
            return F.when(
                length > 0,
                F.concat(
                    slice_text(prev_end, span["start"]), replacement(span, length)
                ),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return bind(
            running_max_ends,
            lambda max_ends: with_text_slicer(
                text,
                lambda slice_text: rebuild_text(sorted_spans, max_ends, slice_text),
            ),
        )

    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], (-span["end"]).alias("longest"), span.alias("span")
        ),
    )
    return F.when(
        F.size(spans) > 0, bind(F.sort_array(keyed_spans)["span"], replace_sorted_spans)
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
