"""Tests that models beat their naive baselines on held-out data, and that held-out data does not leak into training."""

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.plans.duckdb_sql import with_dependencies
from millrace.plans.flows import models
from millrace.plans.network import host_profiles
from millrace.plans.sales import forecasts, propensity, recommendations
from millrace.sources.files import read_table
from tests.support.builders import (
    NOON_MILLIS,
    flow,
    encode_flow_datum,
    make_df,
    invoice,
    item,
    make_message_df,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql

DAY_MILLIS = 86_400_000
TODAY = NOON_MILLIS // DAY_MILLIS


def run_reference_query(statement: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(with_dependencies(statement), data_dir))


@pytest.fixture(scope="module")
def last_week(data_dir) -> list[datetime.date]:
    ((last_date,),) = run_reference_query(
        "SELECT timezone('UTC', max(msg_time))::DATE FROM invoice_messages", data_dir
    )
    return [
        last_date - datetime.timedelta(days=days_ago) for days_ago in range(6, -1, -1)
    ]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 5:
        min_sq_distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(60):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_host_clusters_are_compact_and_deterministic(spark, data_dir):
    clustered = host_profiles.host_behaviour_clusters(spark, data_dir).toArrow()
    features_sql = """
        SELECT ip_src, ln(1 + count(*)), ln(1 + count(DISTINCT ip_dst)), ln(1 + count(DISTINCT port_dst)),
               ln(1 + avg(greatest(bytes, 0)))
        FROM flow_records WHERE ip_src IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        clustered.drop_columns("cluster"), run_reference_query(features_sql, data_dir)
    )

    points = np.column_stack(
        [clustered[name].to_numpy() for name in host_profiles.FEATURE_COLUMNS]
    )
    labels = clustered["cluster"].to_numpy()
    distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(5)])
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 1.3 * min(
        k_means_cost(points, seed) for seed in range(20)
    )
    assert_same_rows(
        host_profiles.cluster_hosts(
            read_table(spark, data_dir, "flow_records").repartition(3)
        ),
        clustered,
    )


@pytest.mark.parametrize("spread", [300, 90, 0])
def test_host_clusters_are_compact_with_low_variance_features(spark, spread):
    flows = [
        flow(ip_src=str(host), bytes=1000 + host * spread // 600) for host in range(600)
    ]
    clustered = host_profiles.cluster_hosts(
        make_df(spark, flows, schemas.FLOW)
    ).toPandas()
    cost = (
        (clustered.log_bytes - clustered.groupby("cluster").log_bytes.transform("mean"))
        ** 2
    ).sum()
    quintiles = np.sort(clustered.log_bytes).reshape(5, -1)
    assert cost <= 1.3 * quintiles.var(axis=1).sum() * 120 + 1e-12


def test_service_classifier_beats_majority_class_baseline(spark, data_dir):
    predictions = models.flow_service_classifier(spark, data_dir).toArrow()
    labels_sql = """
        SELECT DISTINCT record_id, port_dst, record_id % 5 = 0 FROM flow_records WHERE port_dst BETWEEN 1 AND 1023"""
    assert_same_rows(
        predictions.drop_columns("predicted_port"),
        run_reference_query(labels_sql, data_dir),
    )
    train_port_counts = Counter(
        port for _, port, held_out, _ in collect_rows(predictions) if not held_out
    )
    test_predictions = [
        (port, predicted)
        for _, port, held_out, predicted in collect_rows(predictions)
        if held_out
    ]
    assert set(predictions["predicted_port"].to_pylist()) <= train_port_counts.keys()
    baseline_errors = sum(
        port != train_port_counts.most_common(1)[0][0] for port, _ in test_predictions
    )
    assert (
        sum(port != predicted for port, predicted in test_predictions)
        <= 0.6 * baseline_errors
    )

    port = F.col("port_dst")
    is_held_out = (F.col("record_id") % 5 == 0) & F.col("port_dst").between(1, 1023)
    records_df = read_table(spark, data_dir, "flow_records")
    relabelled_df = records_df.withColumn(
        "port_dst", F.when(is_held_out, 7).otherwise(port)
    )
    assert_same_rows(
        models.classify_services(relabelled_df).drop("port_dst"),
        predictions.drop_columns("port_dst"),
    )


def test_anomalous_flows_score_above_99th_percentile(spark, sample_dir):
    baseline_scores = (
        models.flow_anomaly_scores(spark, str(sample_dir)).toArrow()["score"].to_numpy()
    )
    assert (
        len(baseline_scores)
        == run_reference_query(
            "-- uses: topic_flows\nSELECT count(ip_src) FROM topic_flows", sample_dir
        )[0][0]
    )
    assert np.isfinite(baseline_scores).all() and baseline_scores.min() >= 0

    dns_tunnel_payload = encode_flow_datum(
        ip_proto="udp", port_dst=53, tcp_flags=0, packets=90_000, bytes=120_000_000
    )
    all_flags_payload = encode_flow_datum(
        tcp_flags=255, packets=70_000, bytes=2_800_000
    )
    baseline = models.fit_traffic_baseline(
        read_table(spark, str(sample_dir), "flow_records")
    )
    scored_df = models.score_anomalies(
        make_message_df(
            spark, [dns_tunnel_payload, all_flags_payload, encode_flow_datum()]
        ),
        baseline,
    )
    *anomalous_scores, normal_score = (
        row.score for row in scored_df.orderBy("msg_offset").collect()
    )
    assert min(anomalous_scores) > np.quantile(baseline_scores, 0.99) > normal_score


def test_prime_propensity_ranks_held_out_members_higher(spark, data_dir):
    scored_cards = propensity.prime_propensity(spark, data_dir).toArrow()
    labels_sql = """-- uses: current_invoices
        SELECT CustomerCardNo, count(*) FILTER (CustomerType = 'PRIME') > 0, CustomerCardNo[-1] IN ('0', '5')
        FROM current_invoices WHERE CustomerCardNo IS NOT NULL GROUP BY CustomerCardNo"""
    assert_same_rows(
        scored_cards.drop_columns("score"), run_reference_query(labels_sql, data_dir)
    )
    is_prime, held_out, scores = (
        scored_cards[name].to_numpy() for name in ("is_prime", "held_out", "score")
    )
    assert ((scores >= 0) & (scores <= 1)).all()
    assert (
        scores[held_out & is_prime][:, None] > scores[held_out & ~is_prime]
    ).mean() >= 0.7

    held_out_prime_pattern = r'"PRIME"(?=,\s*"CustomerCardNo":\s*"\d*[05]")'
    relabelled_payload = F.regexp_replace(
        F.col("msg_value").cast("string"), held_out_prime_pattern, '"NONPRIME"'
    ).cast("binary")
    messages_df = read_table(spark, data_dir, "invoice_messages").withColumn(
        "msg_value", relabelled_payload
    )
    rescored_cards = propensity.score_prime_propensity(messages_df).toArrow()
    assert rescored_cards["is_prime"].to_numpy().sum() < is_prime.sum()
    assert_same_rows(
        rescored_cards.drop_columns("is_prime"), scored_cards.drop_columns("is_prime")
    )


def test_propensity_with_single_class_predicts_that_class(spark):
    messages_df = make_message_df(
        spark,
        [invoice(card, CustomerCardNo=card, CustomerType="PRIME") for card in "015"],
    )
    assert {
        row.score for row in propensity.score_prime_propensity(messages_df).collect()
    } == {1.0}


def test_recommendations_beat_popularity_baseline(spark, data_dir, last_week):
    purchases_sql = "-- uses: current_lines\nSELECT CustomerCardNo, ItemCode, sale_date FROM current_lines"
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommended = defaultdict(dict)
    for card, code, date in (
        row for row in run_reference_query(purchases_sql, data_dir) if None not in row
    ):
        if date <= last_week[-1]:
            (train_items if date < last_week[0] else test_items)[card].add(code)
    for card, rank, code in collect_rows(
        recommendations.item_recommendations(spark, data_dir)
    ):
        recommended[card][rank] = code

    buyer_counts = Counter(code for codes in train_items.values() for code in codes)
    popular_items = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    assert recommended.keys() == train_items.keys()
    hits = baseline_hits = 0
    for card, items_by_rank in recommended.items():
        assert sorted(items_by_rank) == [1, 2, 3, 4, 5]
        assert (
            len(set(items_by_rank.values()) & (buyer_counts.keys() - train_items[card]))
            == 5
        )
        hits += not test_items[card].isdisjoint(items_by_rank.values())
        baseline_hits += not test_items[card].isdisjoint(
            [code for code in popular_items if code not in train_items[card]][:5]
        )
    assert hits >= 1.2 * baseline_hits > 0


def test_recommendations_include_unpurchased_items_from_all_shards(spark):
    baskets = [
        ("all", "ABCDE", 0),
        ("most", "ABCD", 0),
        ("one", "E", 0),
        ("one", "AZ", 1),
        ("newcomer", "A", 1),
    ]
    invoices = [
        invoice(
            str(n),
            CustomerCardNo=card,
            CreatedTime=day * DAY_MILLIS,
            InvoiceLineItems=[*map(item, codes)],
        )
        for n, (card, codes, day) in enumerate(baskets)
    ]
    recommended_df = recommendations.recommend_items(
        make_message_df(spark, invoices), before_day=1, items_per_shard=2
    )
    assert_same_rows(
        recommended_df.drop("rank"),
        [("most", "E"), *(("one", code) for code in "ABCD")],
    )


def test_forecast_covers_every_known_store_and_day(spark, data_dir, last_week):
    daily_counts_sql = "-- uses: current_invoices\nSELECT StoreID, sale_date, count(*) FROM current_invoices GROUP BY ALL"
    daily_counts = Counter(
        {
            row[:2]: row[2]
            for row in run_reference_query(daily_counts_sql, data_dir)
            if None not in row
        }
    )
    stores = {store for store, date in daily_counts if date < last_week[0]}
    week = datetime.timedelta(days=7)
    rows = collect_rows(forecasts.store_demand_forecast(spark, data_dir))
    expected = [
        (store, date, daily_counts[store, date], daily_counts[store, date - week])
        for store in stores
        for date in last_week
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= forecast < math.inf for *_, forecast in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    # Evaluate without the edge-case rows: they all fall on one day in one store, creating an unpredictable spike.
    rows = collect_rows(forecasts.store_demand_forecast(spark, str(sample_dir)))
    baseline_error = sum(
        (previous_week - actual) ** 2 for *_, actual, previous_week, _ in rows
    )
    assert (
        sum((forecast - actual) ** 2 for *_, actual, _, forecast in rows)
        <= 0.85 * baseline_error
    )


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    weekly_pattern = [1, 1, 1, 1, 1, 3, 2]
    day_offsets = [
        day for day in range(-14, 0) for _ in range(weekly_pattern[day % 7])
    ] + [2] * 50
    invoices = [
        invoice(str(n), CreatedTime=(TODAY + day) * DAY_MILLIS)
        for n, day in enumerate(day_offsets)
    ]
    forecast_rows = (
        forecasts.forecast_demand(make_message_df(spark, invoices), TODAY)
        .orderBy("sale_date")
        .collect()
    )
    assert [row.forecast for row in forecast_rows] == pytest.approx(weekly_pattern)


def test_forecast_trains_on_full_invoice_history(spark):
    def compute_total_forecast(day_offsets):
        invoices = [
            invoice(str(n), CreatedTime=(TODAY + day) * DAY_MILLIS)
            for n, day in enumerate(day_offsets)
        ]
        return sum(
            row.forecast
            for row in forecasts.forecast_demand(
                make_message_df(spark, invoices), TODAY
            ).collect()
        )

    assert compute_total_forecast([*range(-55, -35)] * 10) == pytest.approx(70)
    assert 7.01 < compute_total_forecast([*range(-7, 0), *[-400] * 20]) < 8
