"""Test that compaction scans its input once and still reconciles row counts."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation

from millrace.plans.invoices.flattening import (
    compact_lines,
    compute_daily_line_totals,
    read_compacted_lines,
)
from tests.support.builders import NOON_MILLIS
from tests.support.compare import assert_same_rows
from tests.support.metrics import collect_job_metrics

# Synthetic line item shared by the tests.
LINE_ITEM = {
    "InvoiceNumber": "1",
    "CreatedTime": NOON_MILLIS,
    "StoreID": "north",
    "City": "Twin",
    "TotalValue": 2.5,
}


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


def write_json_files(directory: Path, *files: list[dict]) -> str:
    directory.mkdir()
    for index, records in enumerate(files):
        (directory / f"{index}.json").write_text(
            "".join(json.dumps(record) + "\n" for record in records)
        )
    return str(directory)


def test_scans_input_once_and_counts_output_rows_from_parquet_footers(
    spark, tmp_path, table
):
    source = write_json_files(tmp_path / "lines", [LINE_ITEM] * 300, [LINE_ITEM] * 200)
    metrics = collect_job_metrics(
        spark, lambda: compact_lines(spark, source, table, rows_per_file=100)
    )
    compacted_df = read_compacted_lines(spark, table)
    assert compacted_df.count() == 500
    assert metrics["rows_read"] == 500 + len(compacted_df.inputFiles())


def test_preserves_null_and_duplicate_lines(spark, tmp_path, table):
    lines = [
        LINE_ITEM,
        LINE_ITEM,
        LINE_ITEM | {"InvoiceNumber": None, "City": None},
        LINE_ITEM | {"StoreID": None},
        {},
        {},
    ]
    compact_lines(
        spark,
        write_json_files(
            tmp_path / "lines",
            lines,
            [LINE_ITEM | {"CreatedTime": None, "StoreID": ""}],
        ),
        table,
    )
    expected = [
        (date(2025, 3, 15), "north", 3, 1, 2, 7.5),
        (date(2025, 3, 15), None, 1, 1, 1, 2.5),
        (None, "", 1, 1, 1, 2.5),
        (None, None, 2, 0, 0, 0.0),
    ]
    assert_same_rows(
        compute_daily_line_totals(read_compacted_lines(spark, table)), expected
    )


@pytest.mark.parametrize("files", [[], [[]]], ids=["no files", "an empty file"])
def test_empty_input_leaves_table_unchanged(spark, tmp_path, table, files):
    empty_source = write_json_files(tmp_path / "nothing", *files)
    compact_lines(spark, empty_source, table)
    assert read_compacted_lines(spark, table).count() == 0
    compact_lines(spark, write_json_files(tmp_path / "lines", [LINE_ITEM]), table)
    compact_lines(spark, empty_source, table)
    assert read_compacted_lines(spark, table).count() == 1


def test_overcount_from_stage_retry_is_not_treated_as_data_loss(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(Observation, "get", {"rows": 2})
    compact_lines(spark, write_json_files(tmp_path / "lines", [LINE_ITEM]), table)
    assert read_compacted_lines(spark, table).count() == 1


def test_uses_session_config_without_modifying_it(spark, tmp_path, table, setting):
    setting("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    compact_lines(spark, write_json_files(tmp_path / "lines", [LINE_ITEM]), table)
    (file,) = read_compacted_lines(spark, table).inputFiles()
    assert file.endswith(".gz.parquet")
    assert spark.conf.getAll == original_conf


def test_session_supports_ml_inference_after_compaction(spark, tmp_path, table):
    compact_lines(spark, write_json_files(tmp_path / "lines", [LINE_ITEM]), table)
    labelled_df = spark.range(4, numPartitions=1).selectExpr("id", "id % 2 AS label")
    training_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        labelled_df
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )
