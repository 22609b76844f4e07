"""Kafka addresses and client settings.

An address has the form ``kafka://host:9092,other:9092``. A query string adds or overrides options of Spark's
Kafka connector, as in ``kafka://host:9093?kafka.security.protocol=SSL&minPartitions=512``.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from contextlib import closing
from typing import NamedTuple
from urllib.parse import parse_qsl

from pyspark.sql import SparkSession

_SCHEME = "kafka://"

# Tune the producer for throughput: large compressed batches, a short linger and leader-only acks.
PRODUCER_SETTINGS = {
    "kafka.batch.size": "262144",
    "kafka.linger.ms": "10",
    "kafka.acks": "1",
    "kafka.compression.type": "snappy",
}


class OffsetRange(NamedTuple):
    """A partition's offsets from ``first_offset`` (inclusive) to ``end_offset`` (exclusive)."""

    topic: str
    msg_partition: int
    first_offset: int
    end_offset: int


def is_kafka_address(address: str) -> bool:
    return address.startswith(_SCHEME)


def _parse_address_options(address: str) -> dict[str, str]:
    servers, _, query = address.removeprefix(_SCHEME).partition("?")
    return {"kafka.bootstrap.servers": servers.rstrip("/"), **dict(parse_qsl(query))}


def build_consumer_options(
    address: str,
    topics: Sequence[str],
    *,
    batch_size: int | None = None,
    tolerate_loss: bool = False
) -> dict[str, str]:
    """Build options to subscribe from the earliest offset, failing on data loss unless ``tolerate_loss`` is set."""
    if not topics:
        raise ValueError("reading from brokers needs at least one topic")
    options = {
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false" if tolerate_loss else "true",
    }
    if batch_size:
        options["maxOffsetsPerTrigger"] = str(batch_size)
    return options | _parse_address_options(address)


def build_range_options(address: str, ranges: Sequence[OffsetRange]) -> dict[str, str]:
    """Build options to read only the given partitions and offset ranges."""
    start_offsets = defaultdict(dict)
    end_offsets = defaultdict(dict)
    for topic, partition, start, end in ranges:
        start_offsets[topic][partition], end_offsets[topic][partition] = start, end
    partitions = {
        topic: list(partition_offsets)
        for topic, partition_offsets in start_offsets.items()
    }
    options = {
        "assign": partitions,
        "startingOffsets": start_offsets,
        "endingOffsets": end_offsets,
    }
    return {
        name: json.dumps(value) for name, value in options.items()
    } | _parse_address_options(address)


def fetch_offset_ranges(
    spark: SparkSession, address: str, topics: Sequence[str]
) -> list[OffsetRange]:
    """Fetch each partition's current offset range from the brokers, using the connector's JVM Kafka client."""
    jvm = spark._jvm
    options = build_consumer_options(address, topics)
    settings = {
        name.removeprefix("kafka."): value
        for name, value in options.items()
        if name.startswith("kafka.")
    }
    kafka = jvm.org.apache.kafka
    deserializer = kafka.common.serialization.ByteArrayDeserializer()
    with closing(
        kafka.clients.consumer.KafkaConsumer(settings, deserializer, deserializer)
    ) as consumer:
        partition_keys = [
            (topic, info.partition())
            for topic in topics
            for info in consumer.partitionsFor(topic)
        ]
        partitions = [kafka.common.TopicPartition(*key) for key in partition_keys]
        start_offsets = consumer.beginningOffsets(partitions)
        end_offsets = consumer.endOffsets(partitions)
        return [
            OffsetRange(*key, start_offsets[partition], end_offsets[partition])
            for key, partition in zip(partition_keys, partitions)
        ]


def build_producer_options(
    address: str, client_id: str | None = None
) -> dict[str, str]:
    client_options = {"kafka.client.id": client_id} if client_id else {}
    return PRODUCER_SETTINGS | client_options | _parse_address_options(address)
