"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from millrace.operators.avro_payloads import split_encodable
from millrace.plans.flows.conversations import to_partial_sessions
from millrace.plans.flows.records import FLOW_AVRO_SCHEMA
from millrace.plans.flows.traffic import aggregate_protocol_windows, top_talkers
from millrace.plans.invoices.flattening import flatten_invoices
from millrace.plans.sales.stores import best_sellers
from millrace.plans.topics.consumers import list_topics
from millrace.plans.topics.health import offset_gaps
from millrace.sources.files import read_table, get_table_path
from millrace.sources.topics import get_offset_ranges, read_ranges


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    setting("spark.sql.maxMetadataStringLength", 2000)

    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def test_flattening_parses_each_payload_once_and_never_shuffles(
    spark, data_dir, plan_of
):
    plan = plan_of(flatten_invoices(read_table(spark, data_dir, "invoice_messages")))
    assert len(re.findall(r"cast\(msg_value#\d+ as string\)", plan)) == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_avro_decoding_evaluates_python_udf_once(spark, data_dir, plan_of):
    assert (
        plan_of(
            aggregate_protocol_windows(read_table(spark, data_dir, "flow_messages"))
        ).count("ArrowEvalPython")
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    assert "EqualTo(topic,order)" in plan_of(
        list_topics(spark, get_table_path(data_dir, "text_messages"), ["order"])
    )
    plan = plan_of(to_partial_sessions(read_table(spark, data_dir, "flow_records")))
    assert (
        "ReadSchema: struct<ip_src:string,ip_dst:string,timestamp_start:string,packets:bigint,bytes:bigint>"
        in plan
    )


def test_unencodable_row_filter_is_pushed_down(spark, data_dir, plan_of):
    _, unencodable_df = split_encodable(
        read_table(spark, data_dir, "flow_records"), FLOW_AVRO_SCHEMA
    )
    assert re.search(
        r"PushedFilters: \[Or\(.*IsNull\(writer_id\)", plan_of(unencodable_df)
    )


@pytest.mark.parametrize(
    ("ranking", "table"),
    [(top_talkers, "flow_records"), (best_sellers, "invoice_messages")],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, data_dir, plan_of, ranking, table
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(ranking(read_table(spark, data_dir, table))),
    )


@pytest.mark.parametrize(("job", "table"), [(offset_gaps, "text_messages")])
def test_blocked_windows_scan_input_once(spark, data_dir, plan_of, job, table):
    assert plan_of(job(read_table(spark, data_dir, table))).count("FileScan") == 1


def test_resume_offsets_are_pushed_down_to_scan(spark, data_dir, plan_of):
    source = get_table_path(data_dir, "text_messages")
    offset_range = get_offset_ranges(spark, source, "order")[0]
    last_message_df = read_ranges(
        spark, source, [offset_range._replace(first_offset=offset_range.end_offset - 1)]
    )
    assert f"GreaterThanOrEqual(msg_offset,{offset_range.end_offset - 1})" in plan_of(
        last_message_df
    )
    assert last_message_df.count() == 1
