"""Graph analytics on host-to-host traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.commands import command
from millrace.operators.graphs import (
    connected_components,
    label_components,
    page_rank,
    shortest_hops,
)
from millrace.sources.files import read_table

SSH_PORT, TELNET_PORT = 22, 23


def _build_edges(records: DataFrame) -> DataFrame:
    """Build edges from flows that have both addresses. Addresses are compared as strings, so IPv6 is supported."""
    edges = records.select(
        F.col("ip_src").alias("src"), F.col("ip_dst").alias("dst"), "port_dst"
    )
    return edges.where("src != '' AND dst != ''")


def find_network_segments(records: DataFrame) -> DataFrame:
    """Label each host with the minimum address and the host count of its connected component."""
    return label_components(connected_components(_build_edges(records))).toDF(
        "ip", "component", "hosts"
    )


@command
def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into connected components of the traffic graph, to find isolated network segments."""
    return find_network_segments(read_table(spark, data_dir, "flow_records"))


def compute_centrality(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each host's degrees and PageRank, excluding self-loops."""
    return page_rank(
        _build_edges(records).where("src != dst"), iterations
    ).withColumnRenamed("node", "ip")


@command
def host_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each host's PageRank centrality in the traffic graph."""
    return compute_centrality(read_table(spark, data_dir, "flow_records"), iterations)


def find_exposed_hosts(
    records: DataFrame, entry_port: int = TELNET_PORT, hop_port: int = SSH_PORT
) -> DataFrame:
    """Find the hosts reachable over ``hop_port`` from hosts that receive traffic on ``entry_port``."""
    edges = _build_edges(records)
    port = F.col("port_dst")
    entry_nodes = edges.where(port == entry_port).select(F.col("dst").alias("node"))
    return shortest_hops(edges.where(port == hop_port), entry_nodes).toDF(
        "ip", "hops", "entry_ip"
    )


@command
def host_exposure_hops(
    spark: SparkSession,
    data_dir: str,
    entry_port: int = TELNET_PORT,
    hop_port: int = SSH_PORT,
) -> DataFrame:
    """Find the hosts an intruder could reach over SSH from hosts that accept telnet, with their hop counts."""
    return find_exposed_hosts(
        read_table(spark, data_dir, "flow_records"), entry_port, hop_port
    )
