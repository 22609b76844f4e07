"""Graph algorithms on a DataFrame of edges, whose ``src`` and ``dst`` are strings or numbers.

Lineage is truncated by staging to shared storage, so losing an executor recomputes at most a few steps.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import storage
from millrace.session import changed_settings, get_shuffle_partitions

Step = Callable[[DataFrame], DataFrame]

# Target number of edges per task, and so the out-degree above which a node is salted as a hub.
EDGES_PER_TASK = 500_000
MAX_HUBS = 10_000
STEPS_PER_STAGE = 10

# Traversal steps have the same plan and are already balanced, so they need no AQE and can reuse generated code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}
_POOL = -1


@contextmanager
def traversal(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> Iterator[Step]:
    """Partition the edges by source and cache them, so that each traversal step shuffles only the node values.

    Yields a step function that maps rows with a ``node`` column to one row per outgoing edge, containing ``dst`` and
    the other columns of both sides. The edges of a hub (a node with high out-degree) are salted across as many tasks
    as needed, and its row is replicated to each. The hub threshold grows with the graph so that at most `MAX_HUBS`
    hubs are broadcast.
    """
    spark = edges.sparkSession
    edges, edge_count = storage.stage_with_count(edges)
    hub_threshold, join_keys, hub_count = (
        max(edges_per_task, edge_count // MAX_HUBS),
        ["src"],
        0,
    )
    if edge_count > hub_threshold:
        salt_counts = edges.groupBy("src").agg(
            F.ceil(F.count("*") / hub_threshold).alias("_parts")
        )
        hubs, hub_count = storage.stage_with_count(salt_counts.where("_parts > 1"))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hubs), "src", "left")
            .fillna({"_parts": 1})
            .withColumn("_part", salt)
            .drop("_parts")
        )

    if hub_count:
        edges, join_keys = with_salt(edges, F.pmod(F.xxhash64("dst"), "_parts")), [
            "src",
            "_part",
        ]

    def propagate(nodes: DataFrame) -> DataFrame:
        src_nodes = nodes.withColumnRenamed("node", "src")
        if hub_count:
            src_nodes = with_salt(
                src_nodes, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
            )
        return edges.join(src_nodes.hint("merge"), join_keys).drop(*join_keys)

    # Every task, however small, reports metrics for every step since the last staging. To limit that overhead, add
    # another wave of tasks only when the earlier waves are full.
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = 1 + edge_count // (num_cores * edges_per_task)
    num_partitions = min(
        get_shuffle_partitions(spark),
        num_waves * num_cores,
        1 + 10 * edge_count // edges_per_task,
    )
    with changed_settings(
        spark, _LOOP_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        edges = edges.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
        try:
            yield propagate
        finally:
            edges.unpersist()


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each ``node`` with its ``out_degree``, ``in_degree`` and PageRank ``score``. Edges are deduplicated.

    In every iteration all nodes receive the same base score, which depends on the total score of the dangling nodes
    (those without outgoing edges). To avoid a separate pass for that sum, a virtual pool node holds the next base
    score: it has an edge to every node, and every edge into a dangling node has a scaled-down copy into the pool.
    Each iteration is then one join and one aggregation.
    """
    edges = storage.stage(edges.select("src", "dst").distinct())
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("incoming", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.expr("sum(1 - incoming) AS out_degree"), F.expr("sum(incoming) AS in_degree")
    )
    # Numeric IDs are cheaper than names to sort and shuffle in each iteration; staging keeps them stable.
    nodes, metrics = storage.stage_with_metrics(
        degrees.withColumn("node", F.monotonically_increasing_id()),
        nodes=F.count("*"),
        dead_ends=F.expr("count_if(out_degree = 0)"),
    )
    uniform_score = 1 / max(metrics["nodes"], 1)
    pool_id = F.lit(_POOL)
    node_id = F.col("node")
    single_row = edges.sparkSession.range(1, numPartitions=1)
    is_dangling = F.col("out_degree") == 0
    # Force a sort-merge join: Spark estimates size from the compressed files and would broadcast all nodes or scores.
    shuffled_nodes = nodes.hint("merge")

    direct_edges = storage.stage(
        edges.join(shuffled_nodes, F.col("src") == F.col("name"))
        .select(
            node_id.alias("src"),
            F.col("dst").alias("name"),
            (damping / F.col("out_degree")).alias("weight"),
        )
        .join(shuffled_nodes, "name")
        .select("src", node_id.alias("dst"), "weight", is_dangling.alias("has_twin"))
        .union(nodes.select(pool_id, node_id, F.lit(1.0), is_dangling))
    )
    edges_to_pool = (
        direct_edges.where("has_twin")
        .groupBy("src")
        .agg(pool_id, F.sum("weight") * damping * uniform_score)
    )
    weighted_edges = (
        direct_edges.drop("has_twin")
        .union(edges_to_pool)
        .union(single_row.select(pool_id, pool_id, F.lit(0.0)))
    )

    teleport_score = (1 - damping) * uniform_score
    initial_base = (
        teleport_score + damping * uniform_score * metrics["dead_ends"] * uniform_score
    )
    scores = nodes.select(node_id, F.lit(uniform_score).alias("score")).union(
        single_row.select(pool_id, F.lit(initial_base))
    )
    new_score = F.sum(F.col("score") * F.col("weight")) + F.when(
        F.col("dst") == pool_id, teleport_score
    ).otherwise(0.0)
    with traversal(weighted_edges, edges_per_task) as propagate:
        for iteration in range(1, iterations + 1):
            scores = (
                propagate(scores).groupBy("dst").agg(new_score).toDF("node", "score")
            )
            if iteration % STEPS_PER_STAGE == 0 or iteration == iterations:
                scores = storage.stage(scores)
    return shuffled_nodes.join(scores, "node").select(
        F.col("name").alias("node"), "out_degree", "in_degree", "score"
    )


def shortest_hops(
    edges: DataFrame, origins: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` reachable from a ``node`` of ``origins``, with its minimum ``hops`` and nearest ``origin``.

    Ties go to the smallest origin. Each step propagates only from the frontier, the nodes whose result just improved.
    If the search has not converged after its first stage, the graph has long paths, so chains are compressed before
    it continues.
    """
    origins = origins.select("node").distinct()
    weighted_edges = (
        edges.select("src", "dst", F.lit(1).cast("long").alias("cost"))
        .where("src != dst")
        .distinct()
    )
    weighted_edges = weighted_edges.join(origins.toDF("dst"), "dst", "left_anti")
    visited = origins.selectExpr(
        "node", "0L AS hops", "node AS origin", "true AS fresh"
    )
    visited, frontier_size = _search(
        weighted_edges, visited, edges_per_task, stages=range(1)
    )
    if frontier_size:
        frontier = visited.withColumn("fresh", F.lit(True))
        visited, _ = _search(
            _compress_chains(weighted_edges),
            frontier,
            edges_per_task,
            stages=itertools.count(),
        )
    return visited.select("node", F.col("hops").cast("int"), "origin")


def _search(
    edges: DataFrame, visited: DataFrame, edges_per_task: int, stages: Iterable
) -> tuple[DataFrame, int]:
    """Relax edges for the given stages or until convergence. Return the visited nodes and the frontier size."""
    # A zero-cost self-loop on each node lets a single join both retain existing distances and propagate them.
    nodes = edges.select("dst").union(visited.select("node")).distinct()
    is_hop = F.col("cost") > 0
    candidate = F.struct(
        (F.col("hops") + F.col("cost")).alias("hops"), "origin", is_hop.alias("fresh")
    )
    with traversal(
        edges.unionByName(nodes.selectExpr("dst AS src", "dst", "0L AS cost")),
        edges_per_task,
    ) as propagate:
        for _ in stages:
            for _ in range(STEPS_PER_STAGE):
                shortest = (
                    propagate(visited)
                    .where(F.col("fresh") | ~is_hop)
                    .groupBy("dst")
                    .agg(F.min(candidate).alias("best"))
                )
                visited = shortest.select(F.col("dst").alias("node"), "best.*")
            visited, metrics = storage.stage_with_metrics(
                visited, fresh=F.count_if("fresh")
            )
            if not metrics["fresh"]:
                break
    return visited, metrics["fresh"]


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Use pointer jumping to move each edge's source back past nodes with in-degree 1. Distances are preserved."""
    edges, edge_count = storage.stage_with_count(edges)
    # Each iteration halves every chain. The bound ensures termination on cyclic chains, which no search can reach.
    for _ in range(edge_count.bit_length()):
        incoming = edges.groupBy("dst").agg(
            F.min("src"), F.min("cost"), F.count("*").alias("ways")
        )
        sole_predecessors = storage.stage(
            incoming.where("ways = 1").drop("ways").toDF("src", "before", "extra")
        )
        compressed = edges.join(sole_predecessors, "src", "left").selectExpr(
            "coalesce(before, src) AS src",
            "dst",
            "cost + coalesce(extra, 0) AS cost",
            "extra IS NOT NULL AS moved",
        )
        edges, metrics = storage.stage_with_metrics(
            compressed, moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            break
    return edges.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``root`` that identifies its connected component, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each
    step draws a new random ranking. Every node finds its lowest-ranked neighbour and that neighbour's lowest-ranked
    neighbour, and merges into the lower of the two. A star contracts in one step, and even a chain takes only
    O(log n) steps.
    """
    src, dst = F.col("src"), F.col("dst")

    def to_undirected(df: DataFrame) -> DataFrame:
        return df.select(
            F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")
        ).distinct()

    def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        joined = df.join(mapping.toDF(column, "_into"), column, "left")
        return joined.withColumn(column, F.coalesce("_into", column)).select(
            *df.columns
        )

    def random_rank(node: Column | str, step: int) -> Column:
        return F.named_struct(
            F.lit("rank"), F.xxhash64(F.lit(step), node), F.lit("node"), node
        )

    with storage.scratch(edges.sparkSession) as stage:
        edges, mappings = stage(to_undirected(edges)), []
        stage = storage.make_sized_stage(2 * edges.count(), stage)
        while not mappings or not edges.isEmpty():
            step = len(mappings)
            symmetric_edges = edges.selectExpr(
                "stack(2, src, dst, dst, src) AS (src, dst)"
            )
            min_neighbour = F.min(
                F.struct(src == dst, random_rank(dst, step).alias("other"))
            )["other"]["node"]
            one_hop = stage(
                symmetric_edges.groupBy(src.alias("node")).agg(
                    min_neighbour.alias("near")
                )
            )
            two_hop = one_hop.join(one_hop.toDF("near", "far"), "near")
            root = F.least(random_rank("near", step), random_rank("far", step))[
                "node"
            ].alias("root")
            mappings.append(stage(two_hop.select("node", root)))
            edges = stage(
                to_undirected(
                    relabel(
                        relabel(edges, "src", mappings[-1]), "dst", mappings[-1]
                    ).where(src != dst)
                )
            )
        return storage.stage(
            functools.reduce(
                lambda roots, mapping: relabel(mapping, "root", roots),
                reversed(mappings),
            )
        )


def label_components(components: DataFrame) -> DataFrame:
    """Given ``node`` and ``root`` rows, label each node with its component's minimum node (``least``) and ``size``."""
    component_stats = components.groupBy("root").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    # Stage the aggregate: AQE splits a skewed join partition only if the other side isn't the aggregation itself.
    return components.join(storage.stage(component_stats), "root").select(
        "node", "least", "size"
    )
