"""Tests that streaming results are unaffected by arrival order, micro-batch boundaries, restarts and crashes."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from millrace.plans.duckdb_sql import load_sql
from millrace.plans.invoices import tables
from millrace.plans.network import address_plan
from millrace.plans.sales import closed_hours
from millrace.plans.topics import dead_letters, following, health
from millrace.sources.files import get_table_path
from millrace.streaming.sinks import read_published
from tests.support.compare import assert_same_rows, run_sql
from tests.support.crashes import run_with_crash


class Job(NamedTuple):
    table: str
    start: Callable
    read: Callable
    into: str = "output"
    options: dict = {}


def read_parquet(spark, output_path):
    return spark.read.parquet(output_path)


def read_structs(spark, output_path):
    return spark.read.parquet(output_path).select(
        F.isnotnull("value").alias("has_value"), "value.*"
    )


def published(**read_options):
    return lambda spark, output_path: read_published(spark, output_path, **read_options)


INVOICES = "invoice_messages"
FLOWS = "flow_messages"
RECORDS = "flow_records"
PERSONS = "person_messages"
TOLERANT_OPTIONS = {"tolerant": True}


@pytest.fixture(autouse=True)
def tables_fold_early(monkeypatch):
    """Make result tables compact their first two batches, so three batches are enough to exercise compaction."""
    monkeypatch.setattr("millrace.streaming.tables.FOLD_SPANS", (2,))


def assert_output_matches_expected(output_df, query_name: str, data_dir: str) -> None:
    expected = run_sql(load_sql(query_name), data_dir)
    assert_same_rows(output_df.select(*expected.column_names), expected)


def test_message_counts_recover_after_crash(spark, data_dir, tmp_path):
    incremental_source, *static_sources = (
        get_table_path(data_dir, table) for table in health.MESSAGE_TABLES
    )

    def start_query(source, **options):
        return health.start_message_counts(spark, [source, *static_sources], **options)

    output_path = run_with_crash(start_query, incremental_source, tmp_path)
    assert_output_matches_expected(
        health.read_message_counts(spark, output_path), "topic_message_counts", data_dir
    )


def test_dead_letters_recover_after_crash(spark, data_dir, tmp_path):
    def start_query(source, **options):
        return dead_letters.start_dead_letters(
            spark, source, get_table_path(data_dir, PERSONS), **options
        )

    output_path = run_with_crash(start_query, get_table_path(data_dir, FLOWS), tmp_path)
    assert_output_matches_expected(
        dead_letters.read_dead_letters(spark, output_path),
        "avro_dead_letters",
        data_dir,
    )


def test_range_tagging_recovers_after_crash(spark, data_dir, tmp_path):
    def start_query(source, **options):
        return address_plan.start_range_tagging(
            spark, source, get_table_path(data_dir, "ip_ranges"), **options
        )

    output_path = run_with_crash(start_query, get_table_path(data_dir, FLOWS), tmp_path)
    assert_output_matches_expected(
        spark.read.parquet(output_path), "flow_range_tagging", data_dir
    )


def test_closed_hours_are_independent_of_batch_boundaries(spark, data_dir, tmp_path):
    start_query = partial(closed_hours.start_hour_closing, spark)
    output_path = run_with_crash(
        start_query, get_table_path(data_dir, INVOICES), tmp_path, in_offset_order=True
    )
    assert_output_matches_expected(
        closed_hours.read_closed_hours(spark, output_path),
        "store_revenue_closed_hours",
        data_dir,
    )
