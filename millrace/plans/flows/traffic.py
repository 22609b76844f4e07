"""Exact traffic totals: per protocol, per address and for the top talkers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.functions.numbers import total
from millrace.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    sliding_window_starts,
    time_bucket_start,
)
from millrace.operators.ranking import top
from millrace.plans.flows.records import (
    FLOW_TOPIC,
    HOST_PAIR_COLUMNS,
    decoded_flows,
    deduplicate_records,
    protocol,
    with_parsed_timestamps,
)
from millrace.sources.files import read_table, get_table_path
from millrace.sources.topics import stream_topic
from millrace.streaming.horizons import with_horizon
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_table
from millrace.streaming.tables import MergeTable, UpdateTable

WINDOW_LENGTH = 10 * MINUTE
WINDOW_STEP = 5 * MINUTE
TRAFFIC_WINDOW_SCHEMA = """
    window_start timestamp, ip_proto string, records bigint, flows bigint, packets bigint, bytes bigint,
    bits_per_second double"""
HOST_INVENTORY_SCHEMA = """
    ip string, first_seen timestamp, last_seen timestamp,
    records_out bigint, bytes_out bigint, records_in bigint, bytes_in bigint"""


def aggregate_protocol_windows(
    messages: DataFrame, horizon: str | None = None
) -> DataFrame:
    """Aggregate traffic per protocol by flow end time, in ten-minute windows that slide every five minutes."""
    counters = ("flows", "packets", "bytes")
    flows = with_parsed_timestamps(
        decoded_flows(messages, "ip_proto", "timestamp_end", *counters), "end"
    )
    windowed = flows.withColumn(
        "window_start",
        F.explode(sliding_window_starts("end", WINDOW_LENGTH, WINDOW_STEP)),
    )
    return (
        with_horizon(windowed, "window_start", horizon)
        .groupBy("window_start", protocol())
        .agg(
            F.count("*").alias("records"),
            *(F.sum(name).alias(name) for name in counters),
        )
        .withColumn("bits_per_second", F.col("bytes") * 8.0 / (WINDOW_LENGTH // SECOND))
    )


def _get_traffic_window_table(spark: SparkSession, output: str) -> UpdateTable:
    return UpdateTable(
        spark, output, TRAFFIC_WINDOW_SCHEMA, ["window_start", "ip_proto"]
    )


@command
def start_traffic_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = FLOW_TOPIC,
    horizon: str | None = None,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Maintain sliding-window traffic totals per protocol. Late flows update the windows they belong to."""
    windows = aggregate_protocol_windows(
        stream_topic(spark, source, topic, batch_size=batch_size), horizon
    )
    return write_to_table(
        windows,
        _get_traffic_window_table(spark, output),
        Run("traffic_windows", checkpoint, trigger),
        "update",
    )


@command
def read_traffic_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the current traffic totals."""
    return _get_traffic_window_table(spark, output).read()


@command
def flow_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per protocol over sliding ten-minute windows."""
    output = drain(
        start_traffic_windows,
        spark,
        get_table_path(data_dir, "flow_messages"),
        topic=None,
    )
    return read_traffic_windows(spark, output)


def extract_host_observations(messages: DataFrame) -> DataFrame:
    """Explode each flow into two `HOST_INVENTORY_SCHEMA` rows, one for its source and one for its destination."""
    endpoints = decoded_flows(messages, *HOST_PAIR_COLUMNS, "bytes").select(
        "msg_time",
        "bytes",
        F.posexplode(F.array(*HOST_PAIR_COLUMNS)).alias("incoming", "ip"),
    )
    return endpoints.where(F.col("ip") != "").selectExpr(
        "ip",
        "msg_time AS first_seen",
        "msg_time AS last_seen",
        "1 - incoming AS records_out",
        "(1 - incoming) * bytes AS bytes_out",
        "incoming AS records_in",
        "incoming * bytes AS bytes_in",
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(
            F.sum(name).alias(name)
            for name in ("records_out", "bytes_out", "records_in", "bytes_in")
        ),
    )


def _get_inventory_table(spark: SparkSession, output: str) -> MergeTable:
    return MergeTable(spark, output, HOST_INVENTORY_SCHEMA, merge_sightings)


@command
def start_host_inventory(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = FLOW_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of flows into the host inventory. Replaying a batch is idempotent."""
    observations = extract_host_observations(
        stream_topic(spark, source, topic, batch_size=batch_size)
    )
    return write_to_table(
        observations,
        _get_inventory_table(spark, output),
        Run("host_inventory", checkpoint, trigger),
    )


@command
def read_host_inventory(spark: SparkSession, output: str) -> DataFrame:
    """Read the host inventory."""
    return _get_inventory_table(spark, output).read()


@command
def host_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address in the flow stream with its first and last seen times and inbound and outbound traffic."""
    output = drain(
        start_host_inventory,
        spark,
        get_table_path(data_dir, "flow_messages"),
        topic=None,
    )
    return read_host_inventory(spark, output)


def top_talkers(records: DataFrame, per_hour: int = 10) -> DataFrame:
    """Return the sources that sent the most bytes in each hour, with their ``share`` of the hourly total."""
    flows = deduplicate_records(
        with_parsed_timestamps(records.dropna(subset="ip_src"), "end"),
        *HOST_PAIR_COLUMNS,
        "end",
        "bytes",
    )
    pair_totals = flows.groupBy(
        time_bucket_start("end", HOUR).alias("hour_start"), *HOST_PAIR_COLUMNS
    ).agg(total("bytes").alias("bytes"), F.count("*").alias("records"))
    # The hourly total is the row with a null ip_src. Rank it first so that the top-N filter retains it.
    source_totals = pair_totals.groupingSets(
        [["hour_start", "ip_src"], ["hour_start"]], "hour_start", "ip_src"
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.sum("records").alias("records"),
        F.count("ip_dst").alias("destinations"),
    )
    top_sources = top(
        source_totals,
        ["hour_start"],
        [F.isnotnull("ip_src"), F.desc("bytes"), "ip_src"],
        per_hour + 1,
    )
    hour_total = F.first("bytes").over(Window.partitionBy("hour_start").orderBy("rank"))
    return top_sources.select(
        "hour_start",
        (F.col("rank") - 1).alias("rank"),
        "ip_src",
        "bytes",
        "records",
        "destinations",
        F.try_divide("bytes", hour_total).alias("share"),
    ).where(F.isnotnull("ip_src"))


@command
def flow_top_talkers(
    spark: SparkSession, data_dir: str, per_hour: int = 10
) -> DataFrame:
    """Return the source addresses that sent the most bytes in each hour."""
    return top_talkers(read_table(spark, data_dir, "flow_records"), per_hour)
