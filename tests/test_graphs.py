"""Tests for graph algorithms, with per-task limits low enough to force hub splitting and multi-step contraction."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace import storage
from millrace.operators.graphs import (
    connected_components,
    label_components,
    page_rank,
    shortest_hops,
    traversal,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

EDGE_SCHEMA = "src string, dst string"
STAR_EDGES = [("hub", f"leaf{n}") for n in range(60)]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain_edges = [(f"link{n + 1:03d}", f"link{n:03d}") for n in range(200)]
    edges_df = make_df(
        spark, chain_edges + STAR_EDGES + STAR_EDGES + [("loner", "loner")], EDGE_SCHEMA
    )
    expected = [(f"link{n:03d}", "link000", 201) for n in range(201)]
    expected += [
        ("hub", "hub", 61),
        *((leaf, "hub", 61) for _, leaf in STAR_EDGES),
        ("loner", "loner", 1),
    ]
    assert_same_rows(label_components(connected_components(edges_df)), expected)


def test_traversal_splits_hub_edges_across_tasks(spark):
    with traversal(
        make_df(spark, STAR_EDGES, EDGE_SCHEMA), edges_per_task=5
    ) as expand_frontier:
        rows = (
            expand_frontier(make_df(spark, [("hub",)], "node string"))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.dst for row in rows) == sorted(leaf for _, leaf in STAR_EDGES)
    assert len({row.task for row in rows}) > 1


@pytest.mark.parametrize(("edges_per_core", "tasks_per_core"), [(15, 1), (50, 3)])
def test_traversal_adds_partitions_only_when_edge_limit_is_exceeded(
    spark, setting, edges_per_core, tasks_per_core
):
    num_cores = spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", 10 * num_cores)
    edges_df = spark.range(num_cores * edges_per_core).selectExpr(
        "id AS src", "id + 1 AS dst"
    )
    with traversal(edges_df, edges_per_task=20) as expand_frontier:
        reached_df = expand_frontier(edges_df.selectExpr("src AS node"))
        assert reached_df.rdd.getNumPartitions() == num_cores * tasks_per_core
        assert_same_rows(reached_df, zip(range(1, num_cores * edges_per_core + 1)))


def test_page_rank_does_not_broadcast_nodes_or_scores(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return original_stage(df)

    original_stage = storage.stage
    monkeypatch.setattr(storage, "stage", explain_and_stage)
    page_rank(make_df(spark, STAR_EDGES, EDGE_SCHEMA), iterations=1).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_page_rank_matches_power_iteration(spark):
    rng = random.Random(3)
    nodes = ["hub", *(leaf for _, leaf in STAR_EDGES)]
    edges = STAR_EDGES + [
        (rng.choice(nodes[:30]), rng.choice(nodes)) for _ in range(90)
    ]
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst in edges:
        adjacency[nodes.index(src), nodes.index(dst)] = 1
    out_degrees = adjacency.sum(axis=1)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(6):
        contributions = (scores / np.maximum(out_degrees, 1)) @ adjacency
        scores = 0.15 / len(nodes) + 0.85 * (
            contributions + scores[out_degrees == 0].sum() / len(nodes)
        )
    expected = zip(
        nodes, map(int, out_degrees), map(int, adjacency.sum(axis=0)), scores.tolist()
    )
    assert_same_rows(
        page_rank(make_df(spark, edges, EDGE_SCHEMA), iterations=6, edges_per_task=20),
        expected,
    )


def test_shortest_hops_traverses_hub_and_breaks_ties_by_smallest_origin(spark):
    ring_edges = [(f"ring{n}", f"ring{(n + 1) % 8}") for n in range(8)]
    edges_df = make_df(
        spark,
        [
            ("b", "hub"),
            ("a", "hub"),
            ("unreached", "a"),
            ("leaf7", "ring0"),
            *STAR_EDGES,
            *ring_edges,
        ],
        EDGE_SCHEMA,
    )
    origins_df = make_df(spark, zip(["b", "a", "a", "alone"]), "node string")
    expected = [("a", 0, "a"), ("b", 0, "b"), ("alone", 0, "alone"), ("hub", 1, "a")]
    expected += [
        *((leaf, 2, "a") for _, leaf in STAR_EDGES),
        *((f"ring{n}", 3 + n, "a") for n in range(8)),
    ]
    assert_same_rows(shortest_hops(edges_df, origins_df, edges_per_task=20), expected)


def test_shortest_hops_handles_long_chain(spark):
    def make_chain_edges(*nodes):
        return list(zip(nodes, nodes[1:]))

    branches = {origin: [f"{origin}{n}" for n in range(1, 30)] for origin in "ba"}
    tail = [f"tail{n}" for n in range(2000)]
    edges = (
        make_chain_edges("b", *branches["b"], *tail, "a5")
        + make_chain_edges("a", *branches["a"], tail[0])
        + [("unreached", tail[9])]
    )
    expected = [
        (node, hops, origin)
        for origin, branch in branches.items()
        for hops, node in enumerate([origin, *branch])
    ]
    expected += [(node, hops, "a") for hops, node in enumerate(tail, 30)]
    origins_df = make_df(spark, zip("ab"), "node string")
    assert_same_rows(
        shortest_hops(
            make_df(spark, edges, EDGE_SCHEMA), origins_df, edges_per_task=2030
        ),
        expected,
    )
