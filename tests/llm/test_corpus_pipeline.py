"""Tests that each pipeline stage handles the synthetic documents targeting it and leaves the rest unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace import storage
from millrace.llm.tables import TABLE_SCHEMAS
from tests.llm.support import generate_text
from tests.support.builders import add_parquet_file, make_df
from tests.support.compare import assert_same_rows

ITEM = generate_text(100, 15)
PASSAGE = generate_text(101, 55)


@pytest.fixture
def folder(tmp_path) -> str:
    add_parquet_file(
        tmp_path / "benchmark.parquet",
        [(1, ITEM), (None, None)],
        TABLE_SCHEMAS["benchmark"],
    )
    add_parquet_file(tmp_path / "documents.parquet", [], TABLE_SCHEMAS["documents"])
    return str(tmp_path)


def test_each_stage_changes_only_its_target_documents(spark, folder):
    texts = [generate_text(seed, 200) for seed in range(6)]
    valid_rows = [
        (0, texts[0]),
        (1, f"{texts[1]} {PASSAGE} end"),
        (None, texts[2]),
        (2, generate_text(9, 40_000)),
    ]
    dirty_by_stage = [
        [(10, None), (11, ""), (12, "1 2 3")],
        [(0, texts[0]), (20, texts[0]), (21, f"{texts[0]} and more")],
        [(30, f"{texts[3]} {PASSAGE} {texts[4]}")],
        [(40, f"{ITEM} {texts[5]}"), (41, ITEM)],
    ]
    cleaned_by_stage = [[], [], [(30, f"{texts[3]} {texts[4]}")], [(40, texts[5])]]

    def make_docs_after(n_stages: int):
        rows = [
            (doc_id, text, "w", None, len(text or ""))
            for doc_id, text in sum(
                cleaned_by_stage[:n_stages] + dirty_by_stage[n_stages:], valid_rows
            )
        ]
        conflicting_cols = dict.fromkeys(
            ["score", "row", "component_id", "removed", "n_hit", "length"], F.lit("own")
        )
        return make_df(spark, rows, TABLE_SCHEMAS["documents"]).withColumns(
            conflicting_cols
        )

    docs_df = make_docs_after(0)
    for n_stages, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs_df = storage.stage(stage(spark, docs_df, folder))
        assert docs_df.dtypes == make_docs_after(n_stages).dtypes
        assert_same_rows(docs_df, make_docs_after(n_stages))
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"), docs_df.select("doc_id")
    )


def test_short_duplicate_line_is_kept_only_in_earliest_document(spark, folder):
    def make_docs(*texts: str):
        return make_df(
            spark,
            [(*row, "w", None, len(row[1])) for row in enumerate(texts)],
            TABLE_SCHEMAS["documents"],
        )

    line = generate_text(1, 3)
    deduplicated_df = corpus_pipeline.cut_repeated_text(
        spark, make_docs(f"one\n{line}", f"two\n{line}", line), folder
    )
    assert_same_rows(deduplicated_df, make_docs(f"one\n{line}", "two"))


def test_empty_corpus_yields_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0
