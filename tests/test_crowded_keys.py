"""Test that jobs that split hot keys into buckets give exact results when most rows fall on bucket boundaries."""

from functools import partial

import pytest

from millrace import schemas
from millrace.plans.duckdb_sql import load_sql
from millrace.plans.flows import conversations, exporters, threats
from millrace.plans.persons import changes
from millrace.plans.sales import breakdowns, card_activity, customers
from millrace.sources.files import get_table_path
from tests.support.builders import add_parquet_file
from tests.support.compare import assert_matches_sql
from tests.support.crashes import run_with_crash
from tests.support.crowded_rows import generate_colliding_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("crowded")
    rows_by_table = generate_colliding_rows(seed=1)
    for name, schema in schemas.TABLES.items():
        add_parquet_file(
            directory / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(directory)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "query",
    [
        changes.person_name_history,
        breakdowns.payment_mix_cube,
        customers.customer_rfm_scores,
        exporters.flow_exporter_dedupe,
        exporters.exporter_sequence_gaps,
        exporters.exporter_billing_percentile,
        conversations.flow_sessions,
        threats.syn_flood_alerts,
    ],
)
def test_query_matches_sql(spark, crowded_dir, query):
    assert_matches_sql(query(spark, crowded_dir), load_sql(query.__name__), crowded_dir)


def test_velocity_alerts_across_batches(spark, crowded_dir, tmp_path):
    start_query = partial(card_activity.start_velocity_alerts, spark)
    output = run_with_crash(
        start_query, get_table_path(crowded_dir, "invoice_messages"), tmp_path
    )
    assert_matches_sql(
        card_activity.read_velocity_alerts(spark, output),
        load_sql("card_velocity_alerts"),
        crowded_dir,
    )


def test_reply_matches_across_batches(spark, crowded_dir, tmp_path):
    start_query = partial(conversations.start_reply_matching, spark)
    output = run_with_crash(
        start_query, get_table_path(crowded_dir, "flow_records"), tmp_path
    )
    assert_matches_sql(
        conversations.read_reply_matches(spark, output),
        load_sql("flow_reply_match"),
        crowded_dir,
    )
