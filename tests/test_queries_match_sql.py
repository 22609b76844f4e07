"""Tests that every query with an exact result returns the same rows as its reference SQL in DuckDB."""

import pytest

from millrace.cli import load_commands
from millrace.operators.lookups import BROADCAST_LIMIT_SETTING
from millrace.plans.duckdb_sql import load_sql, statement_names
from tests.support.compare import assert_matches_sql

QUERIES = {
    query.__name__: query
    for query in load_commands().values()
    if query.__name__ in statement_names()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)


@pytest.mark.parametrize(
    "name", ["topic_resume_from_offsets", "site_traffic_matrix", "flow_range_tagging"]
)
def test_query_matches_sql_with_broadcast_disabled(spark, data_dir, setting, name):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)
