"""Tests that IP range utilization is exact and that its cost is bounded by the number of hosts and ranges."""

import pytest

from millrace import schemas
from millrace.operators.lookups import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_BYTES
from millrace.plans.network.address_plan import utilization
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows
from tests.support.metrics import collect_job_metrics

RECORD_SCHEMA = "record_id bigint, ip_src string, bytes bigint"


def test_large_address_plan_joins_at_most_one_aggregate_per_range(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    cidrs = [f"192.0.2.0/{prefix}" for prefix in range(24, 33)]
    records_df = make_df(
        spark, [(host, f"192.0.2.{host}", 1) for host in range(256)], RECORD_SCHEMA
    )
    utilization_df = utilization(
        make_df(spark, enumerate(cidrs), schemas.IP_RANGES), records_df
    )
    assert collect_job_metrics(spark, utilization_df.collect)[
        "rows_shuffled"
    ] == 2 * len(cidrs)
    assert_same_rows(
        utilization_df.select("range_id", "utilization"),
        [(range_id, 1.0) for range_id in range(len(cidrs))],
    )


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 0])
def test_utilization_handles_malformed_duplicate_and_missing_rows(
    spark, setting, broadcast_bytes
):
    setting(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    # Synthetic CIDR ranges and source IPs, some deliberately malformed.
    cidrs = [
        "192.0.2.0/30",
        "192.0.2.0/30",
        "192.0.2.2/31",
        "198.51.100.0/30",
        "0.0.0.0/0",
        "192.0.2.1/30",
        "",
        None,
    ]
    ranges_df = make_df(spark, enumerate(cidrs), schemas.IP_RANGES)
    valid_ip_rows = [
        (1, "192.0.2.1", 5),
        (1, "192.0.2.1", 5),
        (2, "192.0.2.1", 5),
        (3, "192.0.2.2", None),
        (4, "192.0.2.3", 7),
    ]
    records_df = make_df(
        spark,
        [*valid_ip_rows, (5, None, 9), (6, "", 9), (7, "192.0.2.01", 9)],
        RECORD_SCHEMA,
    )
    total_ipv4_hosts = 2**32 - 2
    expected = [
        (0, 2, 2, 10, 1.0),
        (1, 2, 2, 10, 1.0),
        (2, 2, 2, 7, 1.0),
        (3, 2, 0, 0, 0.0),
    ]
    expected.append((4, total_ipv4_hosts, 3, 17, 3 / total_ipv4_hosts))
    assert_same_rows(utilization(ranges_df, records_df), expected)
    assert_same_rows(utilization(ranges_df.union(ranges_df), records_df), expected * 2)
    assert_same_rows(
        utilization(ranges_df, records_df.limit(0)),
        [(*row[:2], 0, 0, 0.0) for row in expected],
    )
    assert_same_rows(utilization(ranges_df.limit(0), records_df), [])
