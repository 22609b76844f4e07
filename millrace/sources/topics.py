"""Read topics as DataFrames with the `schemas.MESSAGES` schema.

A source is one of:

* ``kafka://host:port``: live Kafka brokers (see `millrace.sources.brokers`);
* a Parquet file or directory containing a copy of one or more topics;
* ``published:FOLDER``: a directory that a publishing job wrote to instead of Kafka.

Kafka sources require at least one topic. File sources are read in full if no topic is given.
"""

import functools
import math
import operator
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.sources.brokers import (
    OffsetRange,
    build_consumer_options,
    fetch_offset_ranges,
    is_kafka_address,
    build_range_options,
)
from millrace.sources.files import read_files, stream_files

Topics = str | Sequence[str] | None

# A message's unique key within its topic, and the sort order that determines which message is the latest.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
SEND_ORDER = ("msg_time", *POSITION_COLUMNS)
TOPIC_PARTITION_COLUMNS = ("topic", "msg_partition")
# Offsets are unique within a partition, so dropping their low bits splits it into blocks of bounded size.
OFFSET_BLOCK_BITS = 16

BATCH_MESSAGES_PER_CORE = 2_000_000
# Maximum number of predicates in a scan filter. Beyond this, partitions with similar offsets share a predicate.
MAX_FILTER_TERMS = 32

_PUBLISHED_PREFIX = "published:"


def read_topic(spark: SparkSession, source: str, topics: Topics = None) -> DataFrame:
    """Read all messages currently in the source as a batch."""
    if is_kafka_address(source):
        return from_kafka(
            spark.read.format("kafka")
            .options(**build_consumer_options(source, _to_topic_list(topics)))
            .load()
        )
    if source.startswith(_PUBLISHED_PREFIX):
        return _filter_topics(
            _from_published(
                read_files(
                    spark, source.removeprefix(_PUBLISHED_PREFIX), schemas.OUTGOING
                )
            ),
            topics,
        )
    return _filter_topics(read_files(spark, source, schemas.MESSAGES), topics)


def compute_offset_bounds(messages: DataFrame) -> DataFrame:
    """Compute the first offset and the exclusive end offset of each partition."""
    return messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def get_offset_ranges(
    spark: SparkSession, source: str, topics: Topics = None
) -> list[OffsetRange]:
    """Return the current offset range of each partition in the source, without reading payloads."""
    if is_kafka_address(source):
        return fetch_offset_ranges(spark, source, _to_topic_list(topics))
    return [
        OffsetRange(*row)
        for row in compute_offset_bounds(read_topic(spark, source, topics)).collect()
    ]


def read_ranges(
    spark: SparkSession, source: str, ranges: Sequence[OffsetRange]
) -> DataFrame:
    """Read one offset range per partition. Kafka reads fetch only these ranges; file scans skip earlier offsets."""
    ranges = sorted(
        (r for r in ranges if r.first_offset < r.end_offset),
        key=lambda r: r.first_offset,
    )
    if not ranges:
        return spark.createDataFrame([], schemas.MESSAGES)
    if is_kafka_address(source):
        return from_kafka(
            spark.read.format("kafka")
            .options(**build_range_options(source, ranges))
            .load()
        )
    offset = F.col("msg_offset")
    group_size = math.ceil(len(ranges) / MAX_FILTER_TERMS)
    predicates = (
        F.col("msg_partition").isin([r.msg_partition for r in group])
        & (offset >= group[0].first_offset)
        for group in (
            ranges[start : start + group_size]
            for start in range(0, len(ranges), group_size)
        )
    )
    bounds_df = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist([r._asdict() for r in ranges]))
    )
    candidates_df = (
        read_topic(spark, source)
        .where(functools.reduce(operator.or_, predicates))
        .join(bounds_df, list(TOPIC_PARTITION_COLUMNS))
    )
    return candidates_df.where(
        "first_offset <= msg_offset AND msg_offset < end_offset"
    ).select(*schemas.MESSAGES.names)


def stream_topic(
    spark: SparkSession,
    source: str,
    topics: Topics = None,
    *,
    batch_size: int | None = None,
    tolerate_loss: bool = False,
) -> DataFrame:
    """Stream the source from its earliest message. ``batch_size`` counts messages for Kafka and files otherwise."""
    if is_kafka_address(source):
        batch_size = (
            batch_size
            or BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        options = build_consumer_options(
            source,
            _to_topic_list(topics),
            batch_size=batch_size,
            tolerate_loss=tolerate_loss,
        )
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    if source.startswith(_PUBLISHED_PREFIX):
        published_df = stream_files(
            spark,
            source.removeprefix(_PUBLISHED_PREFIX),
            schemas.OUTGOING,
            batch_size=batch_size,
        )
        return _filter_topics(_from_published(published_df), topics)
    return _filter_topics(
        stream_files(spark, source, schemas.MESSAGES, batch_size=batch_size), topics
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to `schemas.MESSAGES`."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
    )


def _from_published(published_df: DataFrame) -> DataFrame:
    """Convert published rows to messages, treating each file as a partition and its row indexes as offsets."""
    return from_kafka(
        published_df.select(
            "*",
            F.xxhash64("_metadata.file_name").alias("partition"),
            F.col("_metadata.row_index").alias("offset"),
            F.col("_metadata.file_modification_time").alias("timestamp"),
        )
    )


def _to_topic_list(topics: Topics) -> list[str]:
    return [topics] if isinstance(topics, str) else list(topics or ())


def _filter_topics(messages: DataFrame, topics: Topics) -> DataFrame:
    return (
        messages.where(F.col("topic").isin(_to_topic_list(topics)))
        if topics
        else messages
    )
