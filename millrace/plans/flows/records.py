"""Helpers shared by all flow jobs for reading flow records from tables and Avro payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.avro_schema import build_avro_schema
from millrace.functions.text import ascii_lower
from millrace.functions.times import parse_flow_time
from millrace.operators.avro_payloads import with_avro_fields
from millrace.operators.nested import with_evaluated
from millrace.sources.files import stream_files

FLOW_TOPIC = "netflow"
FLOW_AVRO_SCHEMA = build_avro_schema("Flow", schemas.FLOW, nullable=False)
EXPORTER_COLUMN = "peer_ip_src"
HOST_PAIR_COLUMNS = ("ip_src", "ip_dst")

# Bits of the TCP flags field.
SYN, ACK = 2, 16


def decoded_flows(messages: DataFrame, *fields: str) -> DataFrame:
    """Add the given flow fields (all by default) as columns, dropping messages whose payload fails to decode."""
    fields = fields or schemas.FLOW.names
    # All flow fields are required, so a null in any one of them means that decoding failed.
    return with_avro_fields(messages, FLOW_AVRO_SCHEMA, fields).where(
        F.isnotnull(fields[0])
    )


def stream_spool(spark: SparkSession, spool: str, batch_size: int | None) -> DataFrame:
    """Stream flow records from the collectors' Parquet spool directory."""
    return stream_files(spark, spool, schemas.FLOW_RECORDS, batch_size=batch_size)


def deduplicate_records(records: DataFrame, *fields: str) -> DataFrame:
    """Return one row per ``record_id`` with the given fields. Assumes rows that share an ID are exact duplicates."""
    return records.select("record_id", *fields).distinct()


def with_parsed_timestamps(flows: DataFrame, *names: str) -> DataFrame:
    """Replace ``timestamp_start``, ``_end`` or ``_arrival`` with a parsed ``start``, ``end`` or ``arrival`` column.

    Rows are dropped if any of the requested timestamps is invalid.
    """
    for name in names:
        raw_column = f"timestamp_{name}"
        flows = (
            with_evaluated(flows, name, parse_flow_time(F.col(raw_column)))
            .where(F.isnotnull(name))
            .drop(raw_column)
        )
    return flows


def protocol() -> Column:
    """Normalize ``ip_proto`` to lowercase, since casing varies between exporters."""
    return ascii_lower("ip_proto").alias("ip_proto")


def is_half_open() -> Column:
    """Return whether a TCP flow has SYN set without ACK."""
    return F.col("tcp_flags").bitwiseAND(SYN | ACK) == SYN
