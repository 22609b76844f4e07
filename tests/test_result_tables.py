"""Tests that result tables apply each batch exactly once despite replays and interrupted writes."""

import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from millrace.plans.invoices.tables import (
    read_normalised_invoices,
    start_invoice_fan_out,
)
from millrace.streaming.heavy_hitters import HeavyHitters
from millrace.streaming.listed_tables import PartitionedTable, SnapshotTable
from millrace.streaming.runs import DRAIN
from millrace.streaming.tables import AppendTable, MergeTable, UpdateTable
from tests.support.builders import add_parquet_file, make_df, invoice, item, messages
from tests.support.compare import assert_same_rows, collect_rows

ROW_SCHEMA = "key string, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_table_without_batches_is_empty(spark, tmp_path):
    empty_df = UpdateTable(spark, str(tmp_path / "nothing"), ROW_SCHEMA, ["key"]).read()
    assert (empty_df.columns, empty_df.count()) == (["key", "amount"], 0)


def test_merge_table_ignores_replays_and_compacts_old_batches(spark, tmp_path):
    for batch_id in (0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9):
        table = MergeTable(spark, str(tmp_path), ROW_SCHEMA, add_up)
        table.write(
            make_df(spark, [("a", 1), ("a", 1), ("b", batch_id)], ROW_SCHEMA), batch_id
        )
    assert_same_rows(table.read(), [("a", 20), ("b", 45)])
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_update_table_upserts_by_key(spark, tmp_path):
    table = UpdateTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.write(make_df(spark, [("a", 5), ("b", 5), (None, 5)], ROW_SCHEMA))
    table.write(make_df(spark, [("a", 1), (None, None)], ROW_SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 5), (None, None)])


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ROW_SCHEMA)
    table.write(make_df(spark, [("old", 1)], ROW_SCHEMA))
    add_parquet_file(tmp_path, [("half", 1)], ROW_SCHEMA)
    with pytest.raises(SparkRuntimeException):
        table.write(
            spark.range(1)
            .select(F.raise_error("lost").cast("string"), "id")
            .toDF("key", "amount")
        )
    assert_same_rows(table.read(), [("old", 1)])
    table.write(make_df(spark, [("new", 2)], ROW_SCHEMA))
    assert_same_rows(table.read(), [("new", 2)])


def test_partition_overwrite_aborts_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    table = PartitionedTable(spark, str(tmp_path), ROW_SCHEMA)
    table.write(make_df(spark, [("old", 1)], ROW_SCHEMA))
    monkeypatch.setattr(type(table.read()), "hint", lambda rows, *_: rows.limit(1))
    with pytest.raises(RuntimeError, match="2 rows were given but 1 written"):
        table.write(make_df(spark, [("new", 1), ("lost", 1)], ROW_SCHEMA))
    assert_same_rows(table.read(), [("old", 1)])


def test_snapshot_cleanup_removes_stale_files_from_current_run_only(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), ROW_SCHEMA).write(
        make_df(spark, [("earlier run", 0)], ROW_SCHEMA)
    )
    previous_run_files = set(tmp_path.rglob("*"))
    table = SnapshotTable(spark, str(tmp_path), ROW_SCHEMA)
    file_counts = []
    for amount in range(6):
        table.write(make_df(spark, [("this run", amount)], ROW_SCHEMA))
        file_counts.append(len(list(tmp_path.rglob("*"))))
        assert_same_rows(spark.read.parquet(str(tmp_path)), [("this run", amount)])
    assert previous_run_files <= set(tmp_path.rglob("*"))
    assert len(set(file_counts[1:])) == 1
    assert_same_rows(table.read(), [("this run", 5)])


def test_heavy_hitters_meet_error_bounds_with_bounded_state(spark, tmp_path):
    rng, exact_weights = random.Random(4), Counter()
    sketch = HeavyHitters(spark, str(tmp_path), "key string", counters=40)
    for batch_id in range(4):
        rows = [(f"rare{rng.randrange(5000)}", rng.randint(1, 9)) for _ in range(500)]
        rows += [("steady", 1)] * 250 + [(f"burst{batch_id}", 900)]
        for key, weight in rows:
            exact_weights[key] += weight
        sketch.write(make_df(spark, rows, "key string, weight bigint"))
        assert sketch.read().count() <= 41
    reported = collect_rows(sketch.heaviest(0.05))
    assert {key for key, _, _ in reported} == {
        key
        for key, weight in exact_weights.items()
        if weight >= 0.05 * exact_weights.total()
    }
    for key, estimate, total in reported:
        assert total == exact_weights.total()
        assert 0 < exact_weights[key] - estimate <= total / 41
    with pytest.raises(ValueError, match="too few"):
        sketch.heaviest(0.01)


def test_heavy_hitters_exclude_single_occurrences_in_short_stream(spark, tmp_path):
    sketch = HeavyHitters(spark, str(tmp_path), "key string")
    sketch.write(
        make_df(spark, [("common", 2099), ("once", 1)], "key string, weight bigint")
    )
    assert_same_rows(sketch.heaviest(0.001), [("common", 2099, 2100)])


def test_fan_out_stays_consistent_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    payload = invoice(
        "1", DeliveryAddress={"City": "Twin"}, InvoiceLineItems=[item(), item()]
    )
    output_path = str(tmp_path / "output")
    original_write = AppendTable.write

    def process_new_message():
        source = add_parquet_file(tmp_path / "topic", messages([payload], "invoices"))
        start_invoice_fan_out(
            spark, source, output_path, str(tmp_path / "checkpoint"), trigger=DRAIN
        ).awaitTermination()

    def fail_on_header_write(table, rows, batch_id):
        if table.path.endswith("headers"):
            raise OSError("storage went away")
        original_write(table, rows, batch_id)

    process_new_message()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage went away"
    ):
        patch.setattr(AppendTable, "write", fail_on_header_write)
        process_new_message()
    assert [df.count() for df in read_normalised_invoices(spark, output_path)] == [
        1,
        2,
        1,
    ]
    process_new_message()
    assert [df.count() for df in read_normalised_invoices(spark, output_path)] == [
        3,
        6,
        3,
    ]
