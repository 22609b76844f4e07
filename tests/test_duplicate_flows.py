"""Test that flow deduplication is exact, uses a single shuffle and avoids task skew."""

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators.hot_keys import has_hot_key
from millrace.plans.flows import exporters
from tests.support.builders import flow, make_df, add_row_numbers
from tests.support.compare import assert_same_rows
from tests.support.metrics import collect_job_metrics


def distinct_flows(count: int) -> list[dict]:
    return [flow(port_src=port) for port in range(count)]


def test_each_record_is_shuffled_once(spark):
    records_df = make_df(
        spark, add_row_numbers(distinct_flows(2000), "record_id"), schemas.FLOW_RECORDS
    ).coalesce(2)
    assert (
        collect_job_metrics(
            spark, lambda: exporters.merge_duplicate_flows(records_df).collect()
        )["rows_shuffled"]
        < 2100
    )


def test_hot_flow_key_does_not_cause_task_skew(spark, many_partitions):
    records = add_row_numbers(distinct_flows(2000) + [flow()] * 2000, "record_id")
    merged_df = exporters.merge_duplicate_flows(
        make_df(spark, records + records[2000:], schemas.FLOW_RECORDS)
    )
    assert collect_job_metrics(spark, merged_df.collect)["rows_shuffled"] < 2200
    assert_same_rows(
        merged_df.where("records > 1"), [(2001, "203.0.113.1", 6000, 2000, 1)]
    )
    assert merged_df.count() == 2001


@pytest.mark.parametrize("hot_key", [-1, None])
def test_detects_hot_key_with_few_false_positives(spark, many_partitions, hot_key):
    df = spark.range(5000).withColumn(
        "key", F.when(F.col("id") < 1000, hot_key).otherwise(F.col("id"))
    )
    is_hot = has_hot_key(df, ["key"])
    assert df.where(is_hot).where("id < 1000").count() == 1000
    assert df.where(~is_hot).count() > 3800


def test_detects_hot_keys_in_one_pass(spark):
    assert (
        collect_job_metrics(spark, lambda: has_hot_key(spark.range(5000), ["id"]))[
            "rows_read"
        ]
        == 5000
    )


@pytest.mark.parametrize("is_hot", ["true", "false", "port_src IS NULL"])
def test_edge_cases_and_duplicates_merge_identically_for_hot_and_cold_keys(
    spark, monkeypatch, many_partitions, is_hot
):
    monkeypatch.setattr(exporters, "has_hot_key", lambda *_: F.expr(is_hot))
    # Synthetic records, some intentionally incomplete or malformed.
    records = [
        (1, flow(peer_ip_src="edge", bytes=None)),
        (2, flow(peer_ip_src="core", ip_proto="TCP")),
        (2, flow(peer_ip_src="core", ip_proto="TCP")),
        (200, flow(peer_ip_src="core", timestamp_start="2025-03-15 12:00:00")),
        (-3, flow(peer_ip_src=None, bytes=1)),
        (4, flow(peer_ip_src="edge", port_src=None)),
        (4, flow(peer_ip_src="edge", port_src=None, bytes=7000)),
        (5, flow(peer_ip_src=None, port_src=None, bytes=None)),
        (6, flow(peer_ip_src="edge", timestamp_start="")),
        (7, flow(peer_ip_src="edge", timestamp_start="")),
        (8, {}),
        (None, flow(1, peer_ip_src="edge")),
    ]
    records_df = make_df(
        spark,
        [{"record_id": record_id} | record for record_id, record in records],
        schemas.FLOW_RECORDS,
    )
    expected = [
        (2, "core", 6000, 4, 2),
        (4, "edge", 7000, 1, 1),
        (5, None, None, 1, 0),
        (6, "edge", 6000, 1, 1),
        (7, "edge", 6000, 1, 1),
        (8, None, None, 1, 0),
        (None, "edge", 6000, None, 1),
    ]
    assert_same_rows(exporters.merge_duplicate_flows(records_df), expected)


def test_empty_input_returns_no_flows(spark):
    assert_same_rows(
        exporters.merge_duplicate_flows(make_df(spark, [], schemas.FLOW_RECORDS)), []
    )
