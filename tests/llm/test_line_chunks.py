"""Tests that chunk deduplication removes repeats at any offset and keeps first occurrences and all other lines."""

from __future__ import annotations

import random
from itertools import islice, product
from unittest import mock

import xxhash
from pyspark.sql import functions as F

from cellcast.llm import line_chunks, queries
from cellcast.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from cellcast.llm.spans import bind
from cellcast.sources.tables import read_table
from tests.llm.samples import documents, nothing_fits_a_broadcast, make_sentence
from tests.support import rows

SPARK_HASH_SEED = 42


def reference_chunk_spans(
    lines: list[str], config: ChunkingConfig
) -> list[tuple[int, int]]:
    """Compute chunk spans with an incremental rolling hash over a sliding window of lines."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 64 - bits) % 2**64

    hashes = [xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in lines]
    rolling_hash = 0
    ends = []
    for end, incoming_hash in enumerate(hashes, 1):
        outgoing_hash = hashes[end - 1 - config.window] if end > config.window else 0
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ incoming_hash
            ^ rotate_left(outgoing_hash, config.window)
        )
        if end >= config.window and (
            rolling_hash % config.spacing == 0 or end == len(lines)
        ):
            ends.append(end)
    chunks = list(zip([0, *(end - config.window for end in ends)], ends))
    word_threshold = config.paragraph_words
    return list(
        {
            *chunks,
            *(
                reference_paragraph_spans(lines, word_threshold)
                if word_threshold
                else []
            ),
        }
    )


def reference_paragraph_spans(
    lines: list[str], word_threshold: int
) -> list[tuple[int, int]]:
    """Return the shortest spans of more than `word_threshold` words that start or end at each line boundary.

    Boundaries between two blank lines are skipped.
    """
    word_counts = [len(line.encode().split()) for line in lines]
    spans = []
    for boundary in range(len(lines) + 1):
        if (
            boundary in (0, len(lines))
            or word_counts[boundary - 1]
            or word_counts[boundary]
        ):
            spans += islice(
                (
                    (boundary, end)
                    for end in range(boundary, len(lines) + 1)
                    if sum(word_counts[boundary:end]) > word_threshold
                ),
                1,
            )
            spans += islice(
                (
                    (start, boundary)
                    for start in range(boundary, -1, -1)
                    if sum(word_counts[start:boundary]) > word_threshold
                ),
                1,
            )
    return spans


def deduplicate_sequentially(
    records: list[tuple[int, str]], config: ChunkingConfig = ChunkingConfig()
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in records:
        lines, removed_indices = text.split("\n"), set()
        for start, end in sorted(reference_chunk_spans(lines, config)):
            content = "\n".join(lines[start:end])
            if content in seen and len(content.encode()) >= config.min_bytes:
                removed_indices.update(range(start, end))
            seen.add(content)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def run_chunk_deduplication(
    docs_df, config: ChunkingConfig = ChunkingConfig()
) -> list[tuple]:
    return rows(
        remove_repeated_chunks(docs_df, config).select(
            "doc_id", "text", "removed_lines"
        )
    )


def make_overlapping_documents() -> list[tuple[int, str]]:
    rng = random.Random(0)
    passages = [
        [
            make_sentence(rng.random(), rng.choice([0, 1, 8, 51]))
            for _ in range(rng.randint(1, 12))
        ]
        for _ in range(60)
    ]
    return [
        (doc_id, "\n".join(sum(rng.choices(passages, k=3), []))) for doc_id in range(80)
    ]


def test_matches_sequential_reference(spark):
    records = make_overlapping_documents()
    wide_config = ChunkingConfig(window=3, spacing=4, min_bytes=0, paragraph_words=None)
    assert run_chunk_deduplication(
        documents(spark, records)
    ) == deduplicate_sequentially(records)
    with nothing_fits_a_broadcast():
        assert run_chunk_deduplication(
            documents(spark, records), wide_config
        ) == deduplicate_sequentially(records, wide_config)


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    records = make_overlapping_documents()
    original_hashed_chunks = line_chunks._hashed_chunks
    with mock.patch.object(
        line_chunks,
        "_hashed_chunks",
        lambda *args: original_hashed_chunks(*args).withColumn("hash", F.lit(0)),
    ):
        assert run_chunk_deduplication(
            documents(spark, records)
        ) == deduplicate_sequentially(records)


def test_detects_duplicate_passage_at_any_offset(spark):
    passage = [make_sentence(seed) for seed in range(30)]
    unique_lines = {
        offset: [make_sentence(1000 * offset + i) for i in range(offset + 1)]
        for offset in range(1, 9)
    }
    records = [
        (offset, "\n".join([*lines[:-1], *passage, lines[-1]]))
        for offset, lines in unique_lines.items()
    ]
    first_row, *other_rows = run_chunk_deduplication(documents(spark, records))
    assert first_row == (*records[0], 0)
    for offset, text, removed_count in other_rows:
        assert (
            removed_count >= 24
            and [line for line in text.split("\n") if line not in passage]
            == unique_lines[offset]
        )


def test_fully_removes_duplicate_passage_over_fifty_words_at_any_offset(spark):
    word_count_cases = [[60 // num_lines] * num_lines for num_lines in range(2, 7)]
    word_count_cases += [
        [51, 2],
        [2, 51],
        [1, 1, 49, 1, 1],
        [51, 0, 0, 0, 51],
        [1] * 51,
    ]
    records, expected = [], []
    for (case_index, word_counts), offset in product(
        enumerate(word_count_cases), range(9)
    ):
        doc_id = len(records)
        passage = [
            make_sentence(100 * case_index + i, num_words)
            for i, num_words in enumerate(word_counts)
        ]
        unique_lines = [make_sentence(10_000 + 100 * doc_id + i) for i in range(8)]
        records.append(
            (
                doc_id,
                "\n".join([*unique_lines[:offset], *passage, *unique_lines[offset:]]),
            )
        )
        expected.append(
            (doc_id, "\n".join(unique_lines), len(passage))
            if offset
            else (*records[-1], 0)
        )
    assert run_chunk_deduplication(documents(spark, records)) == expected


def test_paragraph_ranges_skip_boundaries_between_blank_lines(spark):
    word_counts = F.concat(
        F.array(F.lit(51)), F.array_repeat(F.lit(0), 20_000), F.array(F.lit(51))
    )
    spans = (
        spark.range(1)
        .select(
            bind(word_counts, lambda counts: line_chunks._paragraph_ranges(counts, 50))
        )
        .first()[0]
    )
    assert set(map(tuple, spans)) == {
        (0, 1),
        (0, 20_001),
        (1, 20_002),
        (20_001, 20_002),
    }


def test_handles_edge_case_rows(spark):
    two_lines = f"{make_sentence(1)}\r\n{make_sentence(2)}"
    many_lines = "\n".join(make_sentence(seed, 6) for seed in range(20_000))
    records = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, two_lines),
        (4, two_lines),
        (5, two_lines),
    ]
    records += [
        (None, many_lines),
        (6, many_lines),
        (7, make_sentence(3)),
        (8, make_sentence(3)),
    ]
    docs_df = documents(spark, records).withColumn("removed_lines", F.lit("stale"))
    result_df = remove_repeated_chunks(docs_df)
    assert result_df.columns == docs_df.columns
    assert rows(result_df.select("key", "chunks").distinct()) == [
        ("own key", "own chunks")
    ]
    assert rows(result_df.select("doc_id", "text", "removed_lines")) == [
        *[
            (1, None, 0),
            (2, "", 0),
            (3, "\n\n", 0),
            (4, two_lines, 0),
            (4, two_lines, 0),
            (5, "", 2),
        ],
        *[
            (6, "", 20_000),
            (7, make_sentence(3), 0),
            (8, make_sentence(3), 0),
            (None, many_lines, 0),
        ],
    ]
    assert run_chunk_deduplication(documents(spark, [])) == []


def test_query_matches_sequential_reference_and_preserves_distinct_lines(
    spark, data_dir
):
    records = rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    result = rows(queries.deduplicated_lines(spark, data_dir))
    assert result == deduplicate_sequentially(records) and any(
        removed_count for _, _, removed_count in result
    )
    assert {line for _, text in records for line in text.split("\n")} <= {
        line for row in result for line in row[1].split("\n")
    }
