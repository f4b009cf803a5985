"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash over consecutive line hashes marks some windows of lines as boundaries. A chunk spans from one
boundary window to the next, inclusive, or to the start or end of the document. Each chunk therefore depends only on
its own lines, so a passage is split the same way regardless of the surrounding text. Because a passage may contain
fewer than two boundaries, the shortest paragraph-length runs of lines are also treated as chunks. Chunks are matched
by hash and compared byte for byte before removal.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.columns import quoted
from cellcast.llm.corpus import join_findings, select_keyed_texts, measured_for_join
from cellcast.llm.salting import with_group_aggregates
from cellcast.llm.spans import bind, prefix_scan
from cellcast.workspace import materialize_as_parquet

_BYTES_PER_RANGE = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting texts into chunks.

    On average, one in ``spacing`` windows of ``window`` lines is a boundary. Chunks smaller than ``min_bytes``, such
    as runs of closing braces, are too generic to count as duplicates. The shortest runs of more than
    ``paragraph_words`` words that start or end at each line are also chunks. They cover every passage of that length
    from its first non-blank line to its last; set ``paragraph_words`` to ``None`` to disable them.
    """

    window: int = 2
    spacing: int = 2
    min_bytes: int = 40
    paragraph_words: int | None = 50

    def __post_init__(self) -> None:
        if not 2 <= self.window <= 64 or self.spacing < 1:
            raise ValueError(
                "The window must span 2 to 64 lines, and the spacing must be positive"
            )

    def _rolling_hash(self, line_hashes: Column, end: Column) -> Column:
        """Compute the cyclic polynomial hash (buzhash) of the window of lines before ``end``."""

        def rotate_hash(lag: int) -> Column:
            line_hash = F.get(line_hashes, end - 1 - lag)
            return F.shiftleft(line_hash, lag).bitwiseOR(
                F.shiftrightunsigned(line_hash, 64 - lag)
            )

        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_hash(lag)),
            range(1, self.window),
            rotate_hash(0),
        )

    def ranges(self, lines: Column) -> Column:
        """Return the chunk ranges of an array of lines, as structs of ``first`` (0-based) and ``end`` (exclusive)."""

        def find_boundaries(hashes: Column) -> Column:
            def is_chunk_end(end: Column) -> Column:
                is_boundary = (
                    F.pmod(self._rolling_hash(hashes, end), F.lit(self.spacing)) == 0
                )
                return (end >= self.window) & (is_boundary | (end == F.size(hashes)))

            return F.filter(F.sequence(F.lit(1), F.size(hashes)), is_chunk_end)

        def build_ranges(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, i: _range(
                    F.coalesce(F.get(ends, i - 1) - self.window, F.lit(0)), end
                ),
            )

        chunks = bind(
            bind(F.transform(lines, lambda line: F.xxhash64(line)), find_boundaries),
            build_ranges,
        )
        if self.paragraph_words is None:
            return chunks
        word_counts = F.transform(
            lines, lambda line: F.regexp_count(line, F.lit(r"\S++"))
        )
        return bind(
            word_counts,
            lambda counts: _deduplicate_ranges(
                F.concat(chunks, _paragraph_ranges(counts, self.paragraph_words))
            ),
        )


def _range(first: Column, end: Column) -> Column:
    return F.struct(first.alias("first"), end.alias("end"))


def _deduplicate_ranges(ranges: Column) -> Column:
    """Deduplicate ranges by sorting, because ``array_distinct`` takes quadratic time on structs."""
    return bind(
        F.sort_array(ranges),
        lambda sorted_ranges: F.filter(
            sorted_ranges,
            lambda chunk, i: ~chunk.eqNullSafe(F.get(sorted_ranges, i - 1)),
        ),
    )


def _bisect_right(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of a non-empty ascending array that are at most ``limit``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_values, next_count - 1) <= limit, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.ceil(F.log2(F.size(sorted_values))).cast("int"), F.lit(0)),
        F.lit(0),
        advance,
    )


def _paragraph_ranges(word_counts: Column, words: int) -> Column:
    """Return the shortest ranges of more than ``words`` words that start or end at each line.

    Consecutive blank lines are treated as one, since the work would otherwise be quadratic in their number.
    """

    def build_ranges(prefix_sums: Column) -> Column:
        def build_range_pair(prefix_sum: Column, i: Column) -> Column:
            forward = _range(i, _bisect_right(prefix_sums, prefix_sum + words))
            backward = _range(_bisect_right(prefix_sums, prefix_sum - words - 1) - 1, i)
            between_blanks = (
                F.get(word_counts, i - 1) + F.get(word_counts, i)
            ).eqNullSafe(0)
            return F.when(~between_blanks, F.array(forward, backward))

        ranges = F.flatten(
            F.filter(
                F.transform(prefix_sums, build_range_pair),
                lambda pair: pair.isNotNull(),
            )
        )
        return F.filter(
            ranges,
            lambda chunk: (chunk["first"] >= 0) & (chunk["end"] <= F.size(word_counts)),
        )

    return bind(
        prefix_scan(F.concat(F.array(F.lit(0)), word_counts), lambda x, acc: x + acc),
        build_ranges,
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return F.array_join(
        F.slice(lines, chunk["first"] + 1, chunk["end"] - chunk["first"]), "\n"
    )


def _hashed_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    def hash_if_long_enough(content: Column) -> Column:
        return F.when(
            F.octet_length(content) >= chunking.min_bytes, F.xxhash64(content)
        )

    def hash_chunks(lines: Column) -> Column:
        return F.transform(
            chunking.ranges(lines),
            lambda chunk: F.struct(
                chunk.alias("chunk"),
                bind(_chunk_text(lines, chunk), hash_if_long_enough).alias("hash"),
            ),
        )

    return texts.select(
        "key", F.inline(bind(_split_lines("text"), hash_chunks))
    ).filter(F.isnotnull("hash"))


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    chunks_by_doc = chunks.groupBy("key").agg(F.collect_set("chunk").alias("chunks"))
    return measured_for_join(chunks_by_doc, F.size("chunks") * _BYTES_PER_RANGE)


def find_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the document ``key`` and ``chunk`` line range for every occurrence of a chunk except the first.

    Occurrences are ordered by ``doc_id`` (nulls first), then by line number.
    """
    texts = select_keyed_texts(docs)
    chunk_hashes = materialize_as_parquet(
        _hashed_chunks(texts, chunking), "line-chunks"
    )
    candidates = _group_chunks_by_document(
        with_group_aggregates(chunk_hashes, ["hash"], "key", {}, F.count("*") > 1)
    )

    def with_content(lines: Column) -> Column:
        return F.transform(
            "chunks",
            lambda chunk: F.struct(
                chunk.alias("chunk"), _chunk_text(lines, chunk).alias("bytes")
            ),
        )

    # Grouping by content verifies byte equality. Partial aggregation shuffles one row per distinct chunk per task.
    contents = texts.join(candidates, "key").select(
        "key", F.inline(bind(_split_lines("text"), with_content))
    )
    first_seen = contents.groupBy(F.xxhash64("bytes"), "bytes").agg(
        F.min(F.struct("key", "chunk")).alias("place")
    )
    occurrences = candidates.select("key", F.explode("chunks").alias("chunk"))
    return occurrences.join(first_seen.select("place.*"), ["key", "chunk"], "left_anti")


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    count_as: str = "removed_lines",
) -> DataFrame:
    """Remove the lines found by ``find_repeated_chunks`` from ``text`` and write their count to column ``count_as``.

    An existing ``count_as`` column is overwritten; all rows and other columns are preserved. An earlier occurrence of
    each removed line is always retained. Null and empty texts are unchanged, a text with all lines removed becomes
    empty, and empty input gives empty output. Rows with the same id and text are treated as one document: they get
    the same result and don't count as duplicates of each other.
    """
    line_numbers = F.transform(
        "found.chunks", lambda chunk: F.sequence(chunk["first"], chunk["end"] - 1)
    )
    removed_indices = F.array_distinct(F.flatten(line_numbers))

    def drop_repeated_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
        )

    is_unchanged = F.isnull("found.chunks")
    text = F.when(is_unchanged, F.col("doc.text")).otherwise(
        bind(_split_lines("doc.text"), drop_repeated_lines)
    )
    columns = {name: F.col(f"doc.{quoted(name)}") for name in docs.columns}
    columns |= {
        "text": text,
        count_as: F.when(is_unchanged, 0)
        .otherwise(F.size(removed_indices))
        .cast("long"),
    }
    joined = join_findings(
        docs, _group_chunks_by_document(find_repeated_chunks(docs, chunking)), "left"
    )
    return joined.select(*(column.alias(name) for name, column in columns.items()))
