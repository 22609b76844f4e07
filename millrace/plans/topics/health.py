"""Load, skew and offset gap metrics for topic partitions."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.functions.numbers import total
from millrace.operators.windows import previous_row, apply_blocked_window
from millrace.sources.files import read_table, get_table_path
from millrace.sources.topics import (
    OFFSET_BLOCK_BITS,
    TOPIC_PARTITION_COLUMNS,
    stream_topic,
)
from millrace.streaming.listed_tables import SnapshotTable
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_table

MESSAGE_TABLES = (
    "invoice_messages",
    "flow_messages",
    "person_messages",
    "text_messages",
)
PARTITION_COUNT_SCHEMA = """
    topic string, msg_partition bigint, messages bigint, null_payloads bigint, payload_bytes bigint,
    first_offset bigint, last_offset bigint"""


def count_messages(messages: DataFrame) -> DataFrame:
    """Aggregate message counts, payload bytes and the offset range for each partition."""
    return messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("msg_value").isNull()).alias("null_payloads"),
        total(F.octet_length("msg_value")).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


@command
def start_message_counts(
    spark: SparkSession,
    sources: Sequence[str],
    output: str,
    checkpoint: str,
    *,
    topics: Sequence[str] = (),
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Maintain a snapshot of running message counts and sizes for every partition of several topics."""
    streams = (
        stream_topic(spark, source, topics, batch_size=batch_size) for source in sources
    )
    counts_df = count_messages(functools.reduce(DataFrame.unionByName, streams))
    run_config = Run("message_counts", checkpoint, trigger)
    return write_to_table(
        counts_df,
        SnapshotTable(spark, output, PARTITION_COUNT_SCHEMA),
        run_config,
        "complete",
    )


@command
def read_message_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts per partition."""
    return SnapshotTable(spark, output, PARTITION_COUNT_SCHEMA).read()


@command
def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and sizes for every partition of every topic."""
    sources = [get_table_path(data_dir, table) for table in MESSAGE_TABLES]
    return read_message_counts(spark, drain(start_message_counts, spark, sources))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the messages before and after each gap."""
    offset = F.col("msg_offset")
    previous = F.col("before")
    lagged_df = apply_blocked_window(
        messages.select(*TOPIC_PARTITION_COLUMNS, offset, "msg_time"),
        TOPIC_PARTITION_COLUMNS,
        ["msg_offset"],
        F.shiftright(offset, OFFSET_BLOCK_BITS),
        before=previous_row("msg_offset", "msg_time"),
    )
    return lagged_df.where(offset - previous["msg_offset"] > 1).select(
        *TOPIC_PARTITION_COLUMNS,
        (previous["msg_offset"] + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous["msg_offset"] - 1).alias("missing"),
        previous["msg_time"].alias("time_before"),
        F.col("msg_time").alias("time_after"),
    )


@command
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset gaps in the text topics, which jobs that tolerate data loss skip silently."""
    return offset_gaps(read_table(spark, data_dir, "text_messages"))
