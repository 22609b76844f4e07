"""Test that approximate aggregates stay within their documented error bounds, including after crash recovery."""

import bisect
from functools import partial

from millrace.plans.duckdb_sql import load_sql, with_dependencies
from millrace.plans.flows import estimates
from millrace.plans.lines import word_counts
from millrace.plans.sales import customers
from millrace.sources.files import get_table_path
from tests.support.compare import collect_rows, run_sql
from tests.support.crashes import run_with_crash


def run_reference_query(sql: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(with_dependencies(sql), data_dir))


def index_by_key(rows, key_length: int) -> dict:
    return {row[:key_length]: row[key_length:] for row in collect_rows(rows)}


def assert_distinct_counts(estimated: dict, exact: dict) -> None:
    """Assert that each key's leading count is exact and the distinct counts after it are within tolerance."""
    assert estimated.keys() == exact.keys()
    for key, (count, *distinct_counts) in exact.items():
        assert estimated[key][0] == count
        assert all(
            abs(estimate - expected) <= max(2, 0.05 * expected)
            for estimate, expected in zip(estimated[key][1:], distinct_counts)
        )


def assert_heavy_hitters(estimated: dict, exact: dict) -> None:
    total = sum(weight for (weight,) in exact.values())
    heavy_hitters = {key for key, (weight,) in exact.items() if weight >= total / 1000}
    assert heavy_hitters and heavy_hitters <= estimated.keys()
    for key, (estimate, reported_total) in estimated.items():
        assert reported_total == total
        assert exact[key][0] >= total / 2000
        assert abs(estimate - exact[key][0]) <= total / 10_000


def test_frequent_words(spark, data_dir, tmp_path):
    exact = index_by_key(
        run_reference_query(load_sql("running_word_count"), data_dir), 1
    )
    assert_heavy_hitters(
        index_by_key(word_counts.frequent_words_approx(spark, data_dir), 1), exact
    )
    start_query = partial(word_counts.start_frequent_words, spark)
    output = run_with_crash(
        start_query, get_table_path(data_dir, "text_lines"), tmp_path
    )
    assert_heavy_hitters(
        index_by_key(word_counts.read_frequent_words(spark, output), 1), exact
    )


def test_heavy_pairs(spark, sample_dir):
    sql = "SELECT ip_src, ip_dst, sum(bytes)::BIGINT FROM flow_records WHERE bytes > 0 GROUP BY ALL"
    exact = index_by_key(
        [row for row in run_reference_query(sql, sample_dir) if None not in row], 2
    )
    assert_heavy_hitters(
        index_by_key(estimates.heavy_pairs_approx(spark, str(sample_dir)), 2), exact
    )


def test_distinct_sources(spark, data_dir, tmp_path):
    sql = """-- uses: timed_flows
        SELECT date_trunc('hour', ended), count(*), count(DISTINCT ip_src), count(DISTINCT (ip_src, ip_dst))
        FROM timed_flows WHERE ip_src || ip_dst || ended IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(run_reference_query(sql, data_dir), 1)
    assert_distinct_counts(
        index_by_key(estimates.distinct_sources_approx(spark, data_dir), 1), exact
    )
    start_query = partial(estimates.start_distinct_sources, spark)
    output = run_with_crash(
        start_query, get_table_path(data_dir, "flow_records"), tmp_path
    )
    assert_distinct_counts(
        index_by_key(estimates.read_distinct_sources(spark, output), 1), exact
    )


def test_weekly_customers(spark, data_dir, tmp_path):
    sql = """-- uses: topic_invoices
        SELECT date_trunc('week', sale_date)::DATE AS monday, StoreID,
               count(DISTINCT (StoreID, sale_date)), count(DISTINCT CustomerCardNo)
        FROM topic_invoices WHERE StoreID || CreatedTime || CustomerCardNo IS NOT NULL
        GROUP BY monday, ROLLUP (StoreID)"""
    exact = index_by_key(run_reference_query(sql, data_dir), 2)
    assert_distinct_counts(
        index_by_key(customers.store_customers_approx(spark, data_dir), 2), exact
    )
    for _ in range(2):
        customers.write_customer_sketches(
            spark, get_table_path(data_dir, "invoice_messages"), str(tmp_path)
        )
    assert_distinct_counts(
        index_by_key(customers.read_weekly_customers(spark, str(tmp_path)), 2), exact
    )


def test_size_quantiles(spark, data_dir):
    sql = """-- uses: timed_flows
        SELECT peer_ip_src, protocol, list(bytes ORDER BY bytes)
        FROM timed_flows WHERE peer_ip_src || protocol || bytes IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(run_reference_query(sql, data_dir), 2)
    estimated = index_by_key(estimates.flow_size_quantiles_approx(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (sizes,) in exact.items():
        record_count, *quantiles, max_size = estimated[key]
        assert (record_count, max_size) == (len(sizes), sizes[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect.bisect_left(sizes, value) + 1,
                bisect.bisect_right(sizes, value) + 1,
            )
            assert any(
                abs(rank - probability * record_count) <= 0.002 * record_count + 1
                for rank in ranks
            )
