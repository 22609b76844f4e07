"""IP address plan jobs: host expansion, range hierarchy, and traffic by range and site."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions import ipv4
from millrace.functions.numbers import coalesce_zero, total
from millrace.operators.address_plans import (
    RangeIndex,
    expand_hosts,
    invalid_ranges,
    prefix_lengths,
    parse_valid_ranges,
)
from millrace.operators.lookups import Lookup
from millrace.operators.nested import with_evaluated
from millrace.plans.flows.records import (
    FLOW_TOPIC,
    HOST_PAIR_COLUMNS,
    decoded_flows,
    deduplicate_records,
)
from millrace.sources.files import read_files, read_table, get_table_path
from millrace.sources.topics import POSITION_COLUMNS, stream_topic
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_files

log = logging.getLogger(__name__)

# Maps (source zone, destination zone) to the flow direction.
DIRECTIONS = {
    ("internal", "external"): "outbound",
    ("external", "internal"): "inbound",
    ("internal", "internal"): "internal",
    ("external", "external"): "transit",
}
TAGGED_FLOW_SCHEMA = """
    msg_partition bigint, msg_offset bigint, src_range_id bigint, src_zone string, dst_range_id bigint, dst_zone string,
    direction string"""


def report_invalid_ranges(ranges: DataFrame, report_dir: str) -> None:
    """Append all invalid ranges to a Parquet directory, and log a warning if there are any."""
    invalid_df = invalid_ranges(ranges)
    invalid_df.write.mode("append").parquet(report_dir)
    if count := invalid_df.count():
        log.warning(
            "%d invalid ranges give no hosts; they are listed in %s", count, report_dir
        )


@command
def cidr_expand_hosts(
    spark: SparkSession, data_dir: str, invalid_report: str | None = None
) -> DataFrame:
    """Expand each valid CIDR range into its usable hosts.

    Invalid ranges are written to `invalid_report`, which defaults to a new work directory.
    """
    ranges = read_table(spark, data_dir, "ip_ranges")
    report_invalid_ranges(
        ranges, invalid_report or storage.create_work_folder(spark, "invalid-ranges")
    )
    return expand_hosts(ranges).select("range_id", "net_zone", "host_index", "ip")


def compute_range_hierarchy(ranges: DataFrame) -> DataFrame:
    """Return each valid range's parent, depth, earlier duplicate, and whether an enclosing range has a different zone.

    To avoid pairwise comparisons, identical ranges are aggregated first, and ancestors are found by truncating each
    range to shorter prefixes and joining on the resulting network.
    """
    valid_ranges = parse_valid_ranges(ranges.select("range_id", "cidr", "net_zone"))
    range_keys = ["network", "prefix"]
    zone = F.col("net_zone")
    distinct_ranges = storage.stage(
        valid_ranges.groupBy(*range_keys).agg(
            F.min("range_id").alias("first_id"),
            F.min(zone).alias("low_zone"),
            F.max(zone).alias("high_zone"),
        )
    )
    outer_prefix = F.col("outer_prefix")
    is_ancestor = outer_prefix < F.col("prefix")
    hierarchy = (
        distinct_ranges.select(
            *range_keys,
            F.explode(prefix_lengths(distinct_ranges)).alias("outer_prefix"),
        )
        .where(outer_prefix <= F.col("prefix"))
        .withColumn(
            "outer_network", ipv4.network_address(F.col("network"), outer_prefix)
        )
        .join(
            distinct_ranges.withColumnsRenamed(
                {name: f"outer_{name}" for name in range_keys}
            ),
            ["outer_network", "outer_prefix"],
        )
        .groupBy(*range_keys)
        .agg(
            F.max_by("first_id", F.when(is_ancestor, outer_prefix)).alias("parent_id"),
            F.count_if(is_ancestor).cast("int").alias("depth"),
            F.max_by("first_id", outer_prefix).alias("first_id"),
            F.min("low_zone").alias("low_zone"),
            F.max("high_zone").alias("high_zone"),
        )
    )
    return valid_ranges.join(storage.stage(hierarchy), range_keys).select(
        "range_id",
        "parent_id",
        "depth",
        F.nullif("first_id", "range_id").alias("duplicate_of"),
        (zone.isNotNull() & (F.col("low_zone") != F.col("high_zone"))).alias(
            "zone_conflict"
        ),
    )


@command
def range_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the address plan for nested ranges, duplicates and zone conflicts."""
    return compute_range_hierarchy(read_table(spark, data_dir, "ip_ranges"))


def utilization(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Compute active hosts, bytes sent and utilization per valid range. A host counts in every range it is usable in.

    Traffic is aggregated per host, then per network at each prefix length in the address plan. Only networks that
    match a range are kept, so the lookup table never has more rows than the address plan.
    """
    valid_ranges = parse_valid_ranges(ranges.select("range_id", "cidr"))
    bytes_by_source = (
        deduplicate_records(records, "ip_src", "bytes")
        .groupBy("ip_src")
        .agg(total("bytes").alias("bytes"))
    )
    address = F.col("address")
    network = F.col("network")
    prefix = F.col("prefix")
    is_usable = (address - network - ipv4.reserved_per_end(prefix)).between(
        0, ipv4.usable_hosts(prefix) - 1
    )
    hosts = (
        with_evaluated(bytes_by_source, "address", ipv4.parse_address(F.col("ip_src")))
        .withColumn("prefix", F.explode(prefix_lengths(valid_ranges)))
        .withColumn("network", ipv4.network_address(address, prefix))
        .where(is_usable)
    )
    # Flag the networks that match a range in the same aggregation, to avoid the sorts of a semi join.
    activity = (
        hosts.unionByName(
            valid_ranges.select(network, prefix, F.lit(True).alias("is_range")),
            allowMissingColumns=True,
        )
        .groupBy(network, prefix)
        .agg(
            F.count(address).alias("hosts"),
            F.sum("bytes").alias("bytes"),
            F.bool_or("is_range").alias("is_range"),
        )
        .where("is_range AND hosts > 0")
        .drop("is_range")
    )
    range_usage = (
        Lookup.of(activity)
        .attach(valid_ranges, ["network", "prefix"])
        .select(
            "range_id",
            ipv4.usable_hosts(prefix).alias("usable_hosts"),
            coalesce_zero("hosts").alias("active_hosts"),
            coalesce_zero("bytes").alias("bytes_sent"),
        )
    )
    return range_usage.withColumn(
        "utilization", F.col("active_hosts") / F.col("usable_hosts")
    )


@command
def range_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable hosts that send traffic in each range, to find idle and heavily used ranges."""
    return utilization(
        read_table(spark, data_dir, "ip_ranges"),
        read_table(spark, data_dir, "flow_records"),
    )


def compute_site_traffic_matrix(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate traffic per site pair. Sites are resolved by longest prefix match, and are null if no range matches."""
    index = RangeIndex(ranges, "site")
    flows = deduplicate_records(records, *HOST_PAIR_COLUMNS, "packets", "bytes")
    for endpoint in ("src", "dst"):
        flows = index.match(flows, f"ip_{endpoint}", endpoint, ["record_id"])
    return flows.groupBy(
        F.col("src.site").alias("src_site"), F.col("dst.site").alias("dst_site")
    ).agg(
        F.count("*").alias("records"),
        total("packets").alias("packets"),
        total("bytes").alias("bytes"),
    )


@command
def site_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic between each pair of sites in the address plan."""
    return compute_site_traffic_matrix(
        read_table(spark, data_dir, "ip_ranges"),
        read_table(spark, data_dir, "flow_records"),
    )


def tag_flows(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Tag each decodable flow with its ``direction`` and the most specific range and zone of each endpoint."""
    index = RangeIndex(ranges, "net_zone")
    flows = decoded_flows(messages, *HOST_PAIR_COLUMNS).select(
        *POSITION_COLUMNS, *HOST_PAIR_COLUMNS
    )
    tags = {}
    for endpoint in ("src", "dst"):
        flows = index.match(flows, f"ip_{endpoint}", endpoint, list(POSITION_COLUMNS))
        tags |= {
            f"{endpoint}_range_id": F.col(f"{endpoint}.range_id"),
            f"{endpoint}_zone": F.col(f"{endpoint}.net_zone"),
        }
    direction_cases = (
        F.when(
            (F.col("src_zone") == src_zone) & (F.col("dst_zone") == dst_zone), direction
        )
        for (src_zone, dst_zone), direction in DIRECTIONS.items()
    )
    return flows.withColumns(tags).select(
        *POSITION_COLUMNS,
        *tags,
        F.coalesce(*direction_cases, F.lit("unknown")).alias("direction"),
    )


@command
def start_range_tagging(
    spark: SparkSession,
    source: str,
    ranges: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = FLOW_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append each streamed flow's ranges, zones and direction to a Parquet table.

    `ranges` is the path of the address plan's Parquet table. It is indexed only when the job starts or restarts.
    """
    messages = stream_topic(spark, source, topic, batch_size=batch_size)
    tagged_flows = tag_flows(messages, read_files(spark, ranges, schemas.IP_RANGES))
    return write_to_files(
        tagged_flows, output, Run("range_tagging", checkpoint, trigger)
    )


@command
def flow_range_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each flow in the topic with its direction and the most specific range of each endpoint."""
    input_paths = (
        get_table_path(data_dir, table) for table in ("flow_messages", "ip_ranges")
    )
    return read_files(
        spark,
        drain(start_range_tagging, spark, *input_paths, topic=None),
        TAGGED_FLOW_SCHEMA,
    )
