"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

REPEATED_PASSAGE = generate_text(999, 51)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 300) for doc_id in range(100, 170)}
DIRTY_DOCS = {
    200: generate_text(200, 300).replace(" ", "### "),
    201: CLEAN_DOCS[100],
    202: apply_random_edits(CLEAN_DOCS[101], 0, 2),
    203: f"{generate_text(203, 200)} ({REPEATED_PASSAGE}) {generate_text(303, 50)}",
    204: f"{generate_text(204, 200)} [{REPEATED_PASSAGE}]",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Run the pipeline on a test corpus and return the data directory, with stage outputs under ``out``."""
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark, [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), *EDGE_CASE_ROWS]
    )
    with_conflicting_columns(docs_df).write.parquet(f"{path}/documents.parquet")
    corpus_pipeline.run(spark, str(path), f"{path}/out")
    return path


def after(spark, data_dir: Path, stage: str) -> list:
    (path,) = (data_dir / "out").glob(f"{stage}-*")
    return spark.read.parquet(str(path)).collect()


def test_cleaning_stages_apply_and_preserve_clean_documents(spark, folder):
    filtered, deduplicated, without_repeats = (
        {row.doc_id: row.text for row in after(spark, folder, name)}
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert (
        DIRTY_DOCS.keys() - filtered.keys() == {200}
        and not {1, 2, 3, 4, 5, 12} & filtered.keys()
    )
    assert filtered.keys() - deduplicated.keys() == {201, 202, 2**63 - 1}
    assert without_repeats == {
        doc_id: text.replace(REPEATED_PASSAGE, "")
        for doc_id, text in deduplicated.items()
    }
    assert CLEAN_DOCS.items() <= without_repeats.items()


def test_intermediate_stages_return_document_schema(spark, folder):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            tuple(after(spark, folder, name)[0].asDict())
            == corpus_pipeline.DOCUMENT_COLUMNS
        )
    assert all(
        row.n_chars == len(row.text) for row in after(spark, folder, "source_mixing")
    )


def test_every_row_from_source_mixing_is_packed(spark, folder):
    expected = Counter()
    for row in after(spark, folder, "source_mixing"):
        ids = brute.id_bytes(row.text, corpus_pipeline.EOS_TOKEN_ID)
        expected.update(
            (row.doc_id, ids[pos : pos + 4 * 2048])
            for pos in range(0, len(ids), 4 * 2048)
        )
    assert (
        Counter((row.doc_id, row.ids) for row in after(spark, folder, "packing"))
        == expected
    )


def test_rerun_skips_completed_stages(spark, folder):
    outputs_before = sorted((folder / "out").iterdir())
    assert corpus_pipeline.run(spark, str(folder), f"{folder}/out").count() == len(
        after(spark, folder, "packing")
    )
    assert sorted((folder / "out").iterdir()) == outputs_before


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, odd_docs, stage):
    rows = stage(spark, odd_docs, "").collect()
    assert rows and {row.doc_id for row in rows} <= {row[0] for row in EDGE_CASE_ROWS}


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
