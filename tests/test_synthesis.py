"""Tests that synthetic flows are reproducible and sampled uniformly from their allowed values."""

import datetime
import ipaddress
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators.lookups import BROADCAST_LIMIT_SETTING
from millrace.plans.duckdb_sql import load_sql
from millrace.plans.flows import synthesis
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows, run_sql

CIDRS = [
    "192.0.2.0/28",
    "192.0.2.0/30",
    "192.0.2.0/30",
    "198.51.100.8/30",
    "198.51.100.2/31",
    "203.0.113.9/32",
]


@pytest.fixture
def ranges(spark):
    return make_df(
        spark, enumerate([*CIDRS, "203.0.113.1/24", None]), schemas.IP_RANGES
    )


def create_timestamped_df(spark, num_rows: int, num_partitions: int = 2):
    return spark.range(num_rows, numPartitions=num_partitions).withColumn(
        "time", F.timestamp_seconds("id")
    )


def assert_uniform_distribution(samples, choices) -> None:
    """Assert Pearson's chi-squared is under five standard deviations above its mean for uniform sampling."""
    observed = Counter(samples)
    weights = Counter(choices)
    assert observed.keys() == weights.keys()
    expected = {
        choice: weight * observed.total() / weights.total()
        for choice, weight in weights.items()
    }
    chi_squared = sum(
        (observed[choice] - count) ** 2 / count for choice, count in expected.items()
    )
    assert chi_squared < len(weights) + 5 * (2 * len(weights)) ** 0.5


def test_fields_are_sampled_uniformly_and_independently(spark, ranges):
    flows = (
        synthesis.synthesize_flows(
            create_timestamped_df(spark, 30_000), "id", "time", ranges
        )
        .toArrow()
        .to_pydict()
    )
    hosts = [str(host) for cidr in CIDRS for host in ipaddress.ip_network(cidr).hosts()]
    for field, choices in (
        synthesis.RANDOM_FIELD_CHOICES | dict.fromkeys(synthesis.ADDRESS_FIELDS, hosts)
    ).items():
        assert_uniform_distribution(flows[field], choices)
    for src_field, dst_field, choices in (
        ("ip_src", "ip_dst", hosts),
        ("port_src", "port_dst", synthesis.PORTS),
    ):
        assert_uniform_distribution(
            zip(flows[src_field], flows[dst_field]),
            [(a, b) for a in choices for b in choices],
        )
    assert min(flows["timestamp_start"]) == "1969-12-31 23:59:59.000000"


def test_sampling_depends_on_seed_but_not_partitioning(spark, ranges, setting):
    def generate_flows(seed: int, num_partitions: int) -> list[tuple]:
        input_df = create_timestamped_df(spark, 50, num_partitions)
        return sorted(
            collect_rows(
                synthesis.synthesize_flows(
                    input_df, "id", "time", ranges.repartition(num_partitions), seed
                )
            )
        )

    baseline = generate_flows(42, 1)
    assert baseline != generate_flows(43, 1)
    setting(BROADCAST_LIMIT_SETTING, 0)
    assert baseline == generate_flows(42, 3)


def test_generates_one_flow_per_event_with_offset_timestamps_and_cidr_hosts(
    spark, data_dir
):
    def format_timestamp(
        timestamp: datetime.datetime | None, offset_seconds: int
    ) -> str | None:
        return timestamp and (
            timestamp + datetime.timedelta(seconds=offset_seconds)
        ).isoformat(" ", "microseconds")

    flows = synthesis.flow_record_synthesis(spark, data_dir).toArrow()
    events = collect_rows(run_sql("SELECT event_id, ts FROM events", data_dir))
    expected = [
        (
            event_id,
            "purge",
            10,
            1,
            format_timestamp(ts, -1),
            format_timestamp(ts, 0),
            format_timestamp(ts, 1),
        )
        for event_id, ts in events
    ]
    non_random_columns = [
        "event_id",
        "event_type",
        "export_proto_version",
        "flows",
        *synthesis.TIMESTAMP_OFFSET_SECONDS,
    ]
    assert_same_rows(flows.select(non_random_columns), expected)
    hosts = set(run_sql(load_sql("cidr_expand_hosts"), data_dir)["ip"].to_pylist())
    assert all(
        set(flows[field].to_pylist()) <= hosts for field in synthesis.ADDRESS_FIELDS
    )


def test_synthetic_flows_round_trip_through_publish_and_decode(spark, sample_dir):
    decoded_df = synthesis.synthetic_flow_feed(spark, str(sample_dir))
    assert_same_rows(
        decoded_df,
        synthesis.flow_record_synthesis(spark, str(sample_dir)).drop("event_id"),
    )
