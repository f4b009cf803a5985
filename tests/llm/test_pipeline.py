"""Tests that the packed sequences reflect each stage's filtering and that clean documents pass through unchanged."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cellcast.sources.tables import table_path
from cellcast.workspace import materialize_as_parquet
from tests.llm.samples import make_sentence, with_conflicting_columns
from tests.support import rows, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LICENCE = "\n".join(make_sentence(seed) for seed in range(500, 520))

# Synthetic documents; "grumbleweed" is a placeholder for a toxic term.
TEXTS = {
    **{
        doc_id: make_sentence(doc_id, 30) + " grumbleweed" * (doc_id % 3 == 0)
        for doc_id in range(60)
    },
    100: f"{make_sentence(100, 30)} grumbleweed",
    101: f"{make_sentence(101)}\n{LICENCE}",
    102: f"{make_sentence(102, 45)}\n{LICENCE}",
    103: f"{make_sentence(101)}\n{LICENCE}",
    104: f"{make_sentence(1, 30)} more",
    105: f"{make_sentence(105)} {make_sentence(900, 20)}",
    106: None,
    107: "",
    108: make_sentence(108, 30_000),
    None: make_sentence(109),
}


def write_data_folder(spark, output_dir, with_rows: bool) -> str:
    records = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in TEXTS.items()
    ]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, [*records, records[2]], DOCUMENT_SCHEMA)
        ),
        "labels": table(
            spark,
            [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(60)],
            "doc_id long, toxic int",
        ),
        "benchmark": table(
            spark, [(1, make_sentence(900, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        (df if with_rows else df.limit(0)).write.parquet(
            table_path(str(output_dir), name)
        )
    return str(output_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    input_dir = write_data_folder(spark, tmp_path, with_rows=True)
    docs_df, dropped_ids = spark.read.parquet(table_path(input_dir, "documents")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_as_parquet(stage(spark, docs_df, input_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name], docs_df = [
            doc_id
            for (doc_id,) in rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ], output_df
    assert dropped_ids == {
        "toxicity": [*range(0, 60, 3), 100],
        "line_dedup": [103],
        "near_dedup": [104],
        "decontamination": [105],
    }
    changed_rows = [row for row in docs_df.collect() if row.text != TEXTS[row.doc_id]]
    assert [(row.doc_id, row.n_chars, row["row"]) for row in changed_rows] == [
        (102, len(changed_rows[0].text), "own row")
    ]
    assert (
        changed_rows[0].text.startswith(make_sentence(102, 45))
        and changed_rows[0].text.count("\n") < 6
    )


@pytest.mark.parametrize("with_rows", [True, False])
def test_run_packs_retained_documents(spark, tmp_path, with_rows):
    pieces_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, with_rows)
    )
    expected_ids = [
        *sorted([2, *(doc_id for doc_id in range(60) if doc_id % 3)]),
        101,
        102,
        106,
        107,
        108,
        None,
    ]
    assert [
        doc_id for (doc_id,) in rows(pieces_df.filter("start = 0").select("doc_id"))
    ] == expected_ids * with_rows
