"""Threat detection on flow records: port scans, SYN floods and beaconing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import storage
from millrace.commands import command
from millrace.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    sliding_window_starts,
    time_bucket_index,
    time_bucket_start,
)
from millrace.operators.windows import previous_row, apply_blocked_window
from millrace.plans.flows.records import (
    HOST_PAIR_COLUMNS,
    is_half_open,
    protocol,
    stream_spool,
    with_parsed_timestamps,
)
from millrace.sources.files import read_table, get_table_path
from millrace.streaming.distinct import deduplicate_stream
from millrace.streaming.horizons import with_horizon
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_table, write_to_tables
from millrace.streaming.tables import AppendTable, MergeTable, UpdateTable

SCAN_WINDOW, SCAN_STEP = 10 * MINUTE, 5 * MINUTE
MIN_SCAN_TARGETS = 20
PORT_SCAN_SCHEMA = (
    "ip_src string, window_start timestamp, targets bigint, hosts bigint, ports bigint"
)

MIN_FLOOD_HALF_OPEN_FLOWS = 20
FLOOD_KEY_COLUMNS = ["ip_dst", "window_start"]
TCP_FLOW_SCHEMA = "ip_dst string, window_start timestamp, record_id bigint, half_open boolean, source string"
HALF_OPEN_COUNT_SCHEMA = "ip_dst string, window_start timestamp, at_most bigint"

MIN_BEACON_CONNECTIONS = 10
MAX_BEACON_JITTER = 0.2


def find_port_scans(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Find sources that probe at least 20 distinct (address, port) targets in a sliding ten-minute window.

    Streaming queries don't support distinct counts, so each probe is expanded into three rows (host and port, host
    only, and port only), which are deduplicated and then counted.
    """
    probes = records.dropna(subset=[*HOST_PAIR_COLUMNS, "port_dst"]).where(
        is_half_open() & (protocol() == "tcp")
    )
    host = F.col("ip_dst")
    port = F.col("port_dst")
    null = F.lit(None)
    stacked_keys = F.stack(F.lit(3), host, port, host, null, null, port)
    expanded = (
        with_parsed_timestamps(probes, "start")
        .withColumn(
            "window_start",
            F.explode(sliding_window_starts("start", SCAN_WINDOW, SCAN_STEP)),
        )
        .select("ip_src", "window_start", stacked_keys.alias("ip_dst", "port_dst"))
    )
    deduplicated = deduplicate_stream(with_horizon(expanded, "window_start", horizon))
    counts = deduplicated.groupBy("ip_src", "window_start").agg(
        F.count_if(host.isNotNull() & port.isNotNull()).alias("targets"),
        F.count_if(port.isNull()).alias("hosts"),
        F.count_if(host.isNull()).alias("ports"),
    )
    return counts.where(F.col("targets") >= MIN_SCAN_TARGETS)


def _get_port_scan_table(spark: SparkSession, output: str) -> UpdateTable:
    return UpdateTable(spark, output, PORT_SCAN_SCHEMA, ["ip_src", "window_start"])


@command
def start_port_scan_alerts(
    spark: SparkSession,
    spool: str,
    output: str,
    checkpoint: str,
    *,
    horizon: str | None = None,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Write an alert in the micro-batch in which a source reaches 20 targets, and update it as the scan continues."""
    alerts = find_port_scans(stream_spool(spark, spool, batch_size), horizon)
    return write_to_table(
        alerts,
        _get_port_scan_table(spark, output),
        Run("port_scan_alerts", checkpoint, trigger),
        "update",
    )


@command
def read_port_scan_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the port scans detected so far."""
    return _get_port_scan_table(spark, output).read()


@command
def port_scan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that probe many addresses or ports within ten minutes."""
    return read_port_scan_alerts(
        spark,
        drain(start_port_scan_alerts, spark, get_table_path(data_dir, "flow_records")),
    )


def extract_tcp_flows(records: DataFrame) -> DataFrame:
    """Return each TCP flow's destination, minute and ``half_open`` flag, plus the ``source`` of half-open flows."""
    tcp_flows = with_parsed_timestamps(
        records.dropna(subset=["ip_dst", "tcp_flags"]).where(protocol() == "tcp"),
        "start",
    )
    return tcp_flows.select(
        "ip_dst",
        time_bucket_start("start", MINUTE).alias("window_start"),
        "record_id",
        is_half_open().alias("half_open"),
        F.when(is_half_open(), F.col("ip_src")).alias("source"),
    )


def find_syn_floods(flows: DataFrame) -> DataFrame:
    """Find destinations and minutes where at least 20, and at least 80%, of `extract_tcp_flows` rows are half-open."""
    counts = (
        flows.distinct()
        .groupBy(*FLOOD_KEY_COLUMNS)
        .agg(
            F.count("*").alias("tcp_records"),
            F.count_if("half_open").alias("half_open"),
            F.count_distinct("source").alias("sources"),
        )
    )
    half_open_count = F.col("half_open")
    return counts.where(
        (half_open_count >= MIN_FLOOD_HALF_OPEN_FLOWS)
        & (5 * half_open_count >= 4 * F.col("tcp_records"))
    )


def _get_flood_tables(
    spark: SparkSession, output: str
) -> tuple[AppendTable, MergeTable]:
    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*FLOOD_KEY_COLUMNS).agg(F.sum("at_most").alias("at_most"))

    counts_table = MergeTable(
        spark, f"{output}/tallies", HALF_OPEN_COUNT_SCHEMA, merge_counts
    )
    return AppendTable(spark, f"{output}/flows", TCP_FLOW_SCHEMA), counts_table


@command
def start_syn_flood_alerts(
    spark: SparkSession,
    spool: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Start a stream that stores the data needed to detect SYN floods per destination and minute.

    The query is stateless. It appends a narrow row per TCP flow and counts half-open flows per destination and
    minute, including duplicates. Exact counts are computed only where this upper bound reaches 20, and at read time,
    because late flows can show that a suspected flood was a false positive.
    """
    flows_table, counts_table = _get_flood_tables(spark, output)
    routes = [
        (flows_table, lambda batch: batch.sortWithinPartitions("window_start")),
        (
            counts_table,
            lambda batch: batch.where("half_open").withColumn("at_most", F.lit(1)),
        ),
    ]
    run_config = Run("syn_flood_alerts", checkpoint, trigger)
    return write_to_tables(
        extract_tcp_flows(stream_spool(spark, spool, batch_size)), routes, run_config
    )


@command
def read_syn_flood_alerts(
    spark: SparkSession, output: str, since: str | None = None
) -> DataFrame:
    """Read the SYN floods detected so far. If `since` is given, earlier rows are skipped without being scanned."""
    time_filter = (
        F.col("window_start") >= F.lit(since).cast("timestamp")
        if since
        else F.lit(True)
    )
    flows, counts = (
        table.read().where(time_filter) for table in _get_flood_tables(spark, output)
    )
    candidates = storage.stage(
        counts.where(F.col("at_most") >= MIN_FLOOD_HALF_OPEN_FLOWS)
    )
    return find_syn_floods(flows.join(candidates, FLOOD_KEY_COLUMNS, "left_semi"))


@command
def syn_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destinations whose incoming TCP flows in a minute are mostly half-open."""
    return read_syn_flood_alerts(
        spark,
        drain(start_syn_flood_alerts, spark, get_table_path(data_dir, "flow_records")),
    )


def find_beacons(records: DataFrame) -> DataFrame:
    """Find hosts that connect to the same address and port at least ten times, with at most 20% interval jitter."""
    group_keys = [*HOST_PAIR_COLUMNS, "port_dst"]
    connections = with_parsed_timestamps(
        records.select(*group_keys, "timestamp_start").dropna(), "start"
    )
    candidates = storage.stage(
        connections.groupBy(*group_keys)
        .count()
        .where(F.col("count") >= MIN_BEACON_CONNECTIONS)
    )
    connections = connections.join(candidates, group_keys, "left_semi").distinct()
    with_previous = apply_blocked_window(
        connections,
        group_keys,
        ["start"],
        time_bucket_index("start", HOUR),
        before=previous_row("start"),
    )
    interval = micros_between("before.start", "start") / SECOND
    interval_stats = with_previous.groupBy(*group_keys).agg(
        F.count("*").alias("calls"),
        F.avg(interval).alias("mean_seconds"),
        F.stddev_pop(interval).alias("spread_seconds"),
        F.min("start").alias("first_call"),
        F.max("start").alias("last_call"),
    )
    is_periodic = F.col("spread_seconds") <= MAX_BEACON_JITTER * F.col("mean_seconds")
    return interval_stats.where(
        (F.col("calls") >= MIN_BEACON_CONNECTIONS) & is_periodic
    )


@command
def flow_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that connect to the same address and port at regular intervals, a sign of malware beaconing."""
    return find_beacons(read_table(spark, data_dir, "flow_records"))
