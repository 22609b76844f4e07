"""Tail or relay a topic as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.operators.words import decode_text
from millrace.sources.brokers import is_kafka_address
from millrace.sources.files import read_files, get_table_path
from millrace.sources.topics import stream_topic
from millrace.streaming.console import ALL_ROWS
from millrace.streaming.runs import ASAP, CONTINUOUS, Run, drain
from millrace.streaming.sinks import (
    as_messages,
    read_published,
    write_to_console_or_files,
    write_to_topic,
)

ORDER_TOPIC = "order"


def tail_text(messages: DataFrame) -> DataFrame:
    """Decode each payload as text into a single ``value`` column."""
    return decode_text(messages).select("value")


@command
def start_topic_tail(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    *,
    topic: str | None = ORDER_TOPIC,
    output: str | None = None,
    rows: int = ALL_ROWS,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Stream a topic's payloads as text to the console or an output directory.

    This job is meant for inspecting traffic, so it does not fail on missing offsets.
    """
    messages = stream_topic(
        spark, source, topic, batch_size=batch_size, tolerate_loss=True
    )
    return write_to_console_or_files(
        tail_text(messages), output, Run("topic_tail", checkpoint, trigger), rows
    )


@command
def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payload in the order topic as text."""
    return read_files(
        spark,
        drain(start_topic_tail, spark, get_table_path(data_dir, "text_messages")),
        "value string",
    )


def relay_text(messages: DataFrame, topic: str) -> DataFrame:
    """Build outgoing messages for ``topic``, preserving keys and sanitising payloads to valid UTF-8.

    This is a plain projection, as continuous mode requires.
    """
    return as_messages(decode_text(messages), topic, "value", "msg_key")


def get_lowest_latency_trigger(source: str, destination: str) -> str:
    """Return a continuous trigger for Kafka-to-Kafka jobs, else `ASAP`, as Spark has no continuous mode for files."""
    return (
        f"{CONTINUOUS} 1 second"
        if is_kafka_address(source) and is_kafka_address(destination)
        else ASAP
    )


@command
def start_text_relay(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    *,
    topic: str | None = ORDER_TOPIC,
    to: str = "relayed_text",
    trigger: str | None = None,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Relay a topic's payloads to another topic as valid UTF-8 text, with minimal latency.

    Kafka-to-Kafka relays run in continuous mode with millisecond latency. Offsets are checkpointed every second, so
    a restart may duplicate the last second's messages.
    """
    messages = stream_topic(
        spark, source, topic, batch_size=batch_size, tolerate_loss=True
    )
    run_config = Run(
        "text_relay",
        checkpoint,
        trigger or get_lowest_latency_trigger(source, destination),
    )
    return write_to_topic(relay_text(messages, to), destination, run_config)


@command
def topic_text_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all text topics and return the published messages."""
    output_dir = drain(
        start_text_relay,
        spark,
        get_table_path(data_dir, "text_messages"),
        into="destination",
        topic=None,
    )
    return read_published(spark, output_dir, value="text")
