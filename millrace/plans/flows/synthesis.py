"""Deterministic synthetic flow records for populating a topic without a live network."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions import ipv4
from millrace.functions.times import format_flow_time, to_utc_ntz
from millrace.operators.address_plans import parse_valid_ranges
from millrace.operators.lookups import Lookup
from millrace.operators.ranking import number_rows
from millrace.plans.flows.records import (
    EXPORTER_COLUMN,
    FLOW_AVRO_SCHEMA,
    FLOW_TOPIC,
    HOST_PAIR_COLUMNS,
)
from millrace.plans.flows.transport import read_decoded_flows, start_flow_decoding
from millrace.sources.files import read_files, read_table, get_table_path
from millrace.streaming.avro_publishing import publish_avro
from millrace.streaming.runs import drain

# Candidate values for the randomly sampled fields, followed by the constant fields.
PORTS = [20, 21, 22, 23, 53, 80, 194, 443, 989, 990, 8080]
RANDOM_FIELD_CHOICES = {
    "port_src": PORTS,
    "port_dst": PORTS,
    "export_proto_seqno": PORTS,
    "ip_proto": ["tcp", "udp", "icmp"],
    "tcp_flags": range(0, 256),
    "packets": range(1, 101),
    "bytes": range(1, 1001),
}
FIXED_FIELD_VALUES = {
    "event_type": "purge",
    "export_proto_version": 10,
    "flows": 1,
    "writer_id": "synthesizer",
}
ADDRESS_FIELDS = (EXPORTER_COLUMN, *HOST_PAIR_COLUMNS)
TIMESTAMP_OFFSET_SECONDS = {
    "timestamp_start": -1,
    "timestamp_end": 0,
    "timestamp_arrival": 1,
}


class HostPool:
    """Indexes the usable hosts of all valid ranges without materializing them. A host counts once per range.

    Ranges with the same prefix length have the same size. A host index therefore maps to a prefix length with a few
    comparisons, and to a range and offset with a division, so the lookup needs only one equi-join.
    """

    def __init__(self, ranges: DataFrame):
        indexed_ranges = number_rows(
            parse_valid_ranges(ranges.select("range_id", "cidr")),
            ["prefix"],
            "range_id",
            "_range_no",
        )
        first_host = (F.col("network") + ipv4.reserved_per_end(F.col("prefix"))).alias(
            "_first"
        )
        self._ranges = Lookup.of(
            indexed_ranges.select(
                F.col("prefix").alias("_prefix"), "_range_no", first_host
            )
        )
        prefix_totals = self._ranges.table.groupBy("_prefix").agg(
            F.sum(ipv4.usable_hosts(F.col("_prefix")))
        )
        host_counts = dict(prefix_totals.collect())
        # The cumulative sums give the first host index for each prefix length, followed by the total host count.
        *self._starts, self._hosts = itertools.accumulate(
            (host_counts.get(prefix, 0) for prefix in range(ipv4.ADDRESS_BITS + 1)),
            initial=0,
        )

    def draw(
        self,
        df: DataFrame,
        random_value: Column,
        output_column: str,
        salt_columns: list[str],
    ) -> DataFrame:
        """Add the numeric address of a host sampled uniformly using a random long, or null if the pool is empty."""
        host_index = F.col("_number")
        prefix = F.col("_prefix")
        start_indexes = F.lit(np.array(self._starts, np.int64))
        prefix_by_start = {start: length for length, start in enumerate(self._starts)}
        when_clauses = " ".join(
            f"WHEN _number >= {start} THEN {length}"
            for start, length in reversed(prefix_by_start.items())
        )
        offset = host_index - F.get(start_indexes, prefix)
        range_size = ipv4.usable_hosts(prefix)
        with_join_keys = (
            df.withColumn("_number", F.pmod(random_value, F.lit(max(self._hosts, 1))))
            .withColumn("_prefix", F.expr(f"CASE {when_clauses} END"))
            .withColumns(
                {
                    "_range_no": F.call_function("div", offset, range_size),
                    "_host": offset % range_size,
                }
            )
        )
        joined = self._ranges.attach(
            with_join_keys, ["_prefix", "_range_no"], salt_columns
        )
        return joined.select(
            *df.columns, (F.col("_first") + F.col("_host")).alias(output_column)
        )


def synthesize_flows(
    df: DataFrame, key: str, clock: str, ranges: DataFrame, seed: int = 42
) -> DataFrame:
    """Return the ``key`` and a synthetic flow for each row of a batch or stream, ending at its ``clock`` timestamp.

    Random values are hashes of the seed, key and field name, so they are independent of partitioning and retries.
    """
    timestamp_ntz = (
        F.col(clock)
        if df.schema[clock].dataType == TimestampNTZType()
        else to_utc_ntz(F.col(clock))
    )
    flows = df.select(F.col(key).alias("_key"), timestamp_ntz.alias("_clock"))

    def hash_field(field: str) -> Column:
        return F.xxhash64(F.lit(seed).cast("long"), "_key", F.lit(field))

    def sample_field(field: str, choices: list | range) -> Column:
        index = F.pmod(hash_field(field), F.lit(len(choices))).cast("int")
        return (
            index + choices.start
            if isinstance(choices, range)
            else F.get(F.lit(choices), index)
        )

    pool = HostPool(ranges)
    for field in ADDRESS_FIELDS:
        flows = pool.draw(flows, hash_field(field), field, ["_key"])
    flows = flows.withColumns(
        {
            field: sample_field(field, choices)
            for field, choices in RANDOM_FIELD_CHOICES.items()
        }
        | {field: ipv4.format_address(F.col(field)) for field in ADDRESS_FIELDS}
        | {field: F.lit(value) for field, value in FIXED_FIELD_VALUES.items()}
        | {
            field: format_flow_time(
                F.col("_clock") + F.expr(f"INTERVAL {seconds} SECOND")
            )
            for field, seconds in TIMESTAMP_OFFSET_SECONDS.items()
        }
    )
    return flows.select(
        F.col("_key").alias(key),
        *(F.col(field.name).cast(field.dataType) for field in schemas.FLOW),
    )


@command
def publish_synthetic_flows(
    spark: SparkSession,
    table: str,
    key: str,
    clock: str,
    ranges: str,
    destination: str,
    *,
    topic: str = FLOW_TOPIC,
    client_id: str | None = None,
    quarantine: str | None = None,
    seed: int = 42,
) -> None:
    """Publish a synthetic Avro flow for each row of any Parquet table that has a key and a timestamp column.

    A null timestamp fails the job unless a quarantine path is given, in which case the flow is written there.
    """
    flows = synthesize_flows(
        spark.read.parquet(table),
        key,
        clock,
        read_files(spark, ranges, schemas.IP_RANGES),
        seed,
    )
    publish_avro(
        flows,
        FLOW_AVRO_SCHEMA,
        topic,
        destination,
        client_id=client_id,
        quarantine=quarantine,
    )


@command
def flow_record_synthesis(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate a deterministic flow record for each event, with addresses sampled from the address plan."""
    events = spark.read.parquet(get_table_path(data_dir, "events"))
    return synthesize_flows(
        events, "event_id", "ts", read_table(spark, data_dir, "ip_ranges"), seed
    )


@command
def synthetic_flow_feed(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a synthetic flow for each timestamped event after an encode, publish and decode round trip."""
    work_dir = storage.create_work_folder(spark, "synthetic-flows")
    events = get_table_path(data_dir, "events")
    ranges = get_table_path(data_dir, "ip_ranges")
    topic = f"{work_dir}/topic"
    quarantine = f"{work_dir}/quarantine"
    publish_synthetic_flows(
        spark, events, "event_id", "ts", ranges, topic, quarantine=quarantine, seed=seed
    )
    return read_decoded_flows(
        spark, drain(start_flow_decoding, spark, f"published:{topic}")
    )
