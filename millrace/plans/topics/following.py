"""Tail topics in real time, emitting one line per message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.plans.topics.consumers import list_messages
from millrace.sources.files import read_files, get_table_path
from millrace.sources.topics import TOPIC_PARTITION_COLUMNS, stream_topic
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import for_each_batch, write_to_files

LINE_SCHEMA = "topic string, msg_partition bigint, msg_offset bigint, line string"


def _print_in_order(batch: DataFrame, _batch_id: int) -> None:
    for (line,) in (
        batch.orderBy(*TOPIC_PARTITION_COLUMNS, "msg_offset")
        .select("line")
        .toLocalIterator()
    ):
        print(line)


@command
def start_topic_following(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    *,
    topics: Sequence[str] = (),
    output: str | None = None,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Print each incoming message as `topic:partition:offset: key=... value=...`, or write the lines to `output`.

    Lines are emitted in offset order within each partition. The job does not fail on data loss.
    """
    messages = stream_topic(
        spark, source, topics, batch_size=batch_size, tolerate_loss=True
    )
    lines = list_messages(messages).drop("key_text", "value_text")
    run_config = Run("topic_following", checkpoint, trigger)
    return (
        write_to_files(lines, output, run_config)
        if output
        else for_each_batch(lines, _print_in_order, run_config)
    )


@command
def topic_follow_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all text topics and return the formatted line for each message."""
    return read_files(
        spark,
        drain(start_topic_following, spark, get_table_path(data_dir, "text_messages")),
        LINE_SCHEMA,
    )
