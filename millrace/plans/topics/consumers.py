"""Topic message listings, consumer group offsets and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions.numbers import coalesce_zero
from millrace.functions.text import decode_utf8
from millrace.operators.ranking import get_latest_records
from millrace.operators.windows import apply_blocked_window, sum_after
from millrace.sources.brokers import OffsetRange
from millrace.sources.files import read_files, read_table, get_table_path
from millrace.sources.topics import (
    OFFSET_BLOCK_BITS,
    TOPIC_PARTITION_COLUMNS,
    compute_offset_bounds,
    get_offset_ranges,
    read_ranges,
    read_topic,
)

DELIVERED_MESSAGE_SCHEMA = (
    "topic string, msg_partition bigint, msg_offset bigint, value_text string"
)
OFFSET_RANGE_SCHEMA = (
    "topic string, msg_partition bigint, first_offset bigint, end_offset bigint"
)


def list_messages(messages: DataFrame) -> DataFrame:
    """Return each message's position and decoded key and value, plus a formatted ``topic:partition:offset:`` line."""
    decoded = messages.select(
        *TOPIC_PARTITION_COLUMNS,
        "msg_offset",
        decode_utf8(F.col("msg_key")).alias("key_text"),
        decode_utf8(F.col("msg_value")).alias("value_text"),
    )
    key, value = (
        F.coalesce(name, F.lit("null")) for name in ("key_text", "value_text")
    )
    position = F.concat_ws(":", *TOPIC_PARTITION_COLUMNS, "msg_offset")
    return decoded.withColumn(
        "line", F.concat(position, F.lit(": key="), key, F.lit(" value="), value)
    )


@command
def list_topics(
    spark: SparkSession, source: str, topics: Sequence[str] = ()
) -> DataFrame:
    """List every message in the given topics, from the earliest offset."""
    return list_messages(read_topic(spark, source, topics))


@command
def topic_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every message in the text topics, with its position, key and value."""
    return list_topics(spark, get_table_path(data_dir, "text_messages"))


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition, even if it is a rewind. Ties go to the highest offset."""
    return get_latest_records(
        commits,
        ["group_name", *TOPIC_PARTITION_COLUMNS],
        ["committed_at", "next_offset"],
    )


def _with_resume_offset(partitions: DataFrame) -> DataFrame:
    """Add ``resume_offset``, resetting to the earliest offset if the commit is missing or past the log end offset."""
    valid_offset = F.when(
        F.col("next_offset") <= F.col("end_offset"), F.col("next_offset")
    )
    return partitions.withColumn(
        "resume_offset", F.coalesce(valid_offset, "first_offset")
    )


@command
def take_over_group(
    spark: SparkSession,
    source: str,
    group: str,
    positions: str,
    output: str,
    new_positions: str,
    topics: Sequence[str] = (),
) -> None:
    """Deliver a stopped consumer group's unread messages, then save its new offsets.

    `positions` is a Parquet table of offset commits. Messages are appended to `output` before the new commits are
    appended to `new_positions`, so delivery is at-least-once: a failure in between causes duplicates but no data loss.
    `positions` and `new_positions` may be the same folder.
    """
    commits = read_files(spark, positions, schemas.GROUP_OFFSETS).where(
        F.col("group_name") == group
    )
    committed = get_committed_offsets(commits).select(
        *TOPIC_PARTITION_COLUMNS, "next_offset"
    )
    available_ranges = spark.createDataFrame(
        get_offset_ranges(spark, source, topics), OFFSET_RANGE_SCHEMA
    )
    partitions = storage.stage(
        _with_resume_offset(
            available_ranges.join(committed, list(TOPIC_PARTITION_COLUMNS), "full")
        )
    )

    # Stop at the end offset so that messages arriving from now on are left for the next run.
    unread_ranges = partitions.select(
        *TOPIC_PARTITION_COLUMNS,
        F.greatest("resume_offset", "first_offset").alias("first"),
        "end_offset",
    )
    messages = read_ranges(
        spark, source, [OffsetRange(*row) for row in unread_ranges.dropna().collect()]
    )
    delivered = messages.select(
        *TOPIC_PARTITION_COLUMNS,
        "msg_offset",
        decode_utf8(F.col("msg_value")).alias("value_text"),
    )
    delivered.write.mode("append").parquet(output)
    partitions.select(
        F.lit(group).alias("group_name"),
        *TOPIC_PARTITION_COLUMNS,
        F.coalesce("end_offset", "next_offset").alias("next_offset"),
        F.current_timestamp().alias("committed_at"),
    ).write.mode("append").parquet(new_positions)


@command
def topic_resume_from_offsets(
    spark: SparkSession, data_dir: str, group: str = "group1"
) -> DataFrame:
    """Return the text messages that a consumer group has not yet read."""
    folder = storage.create_work_folder(spark, "take-over")
    source = get_table_path(data_dir, "text_messages")
    positions = get_table_path(data_dir, "group_offsets")
    take_over_group(
        spark, source, group, positions, f"{folder}/delivered", f"{folder}/positions"
    )
    return read_files(spark, f"{folder}/delivered", DELIVERED_MESSAGE_SCHEMA)


def compute_consumer_group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every non-empty partition where it has committed an offset.

    ``offset_lag`` is the log end offset minus the resume offset. It overstates the backlog when offsets have gaps, so
    ``unread_messages`` and ``unread_bytes`` measure the messages actually present. Each group's resume offset is
    inserted among the partition's messages as a marker row, so one reverse cumulative sum covers all groups.
    """
    markers = _with_resume_offset(
        get_committed_offsets(commits).join(
            compute_offset_bounds(messages), list(TOPIC_PARTITION_COLUMNS)
        )
    ).select(
        *TOPIC_PARTITION_COLUMNS,
        F.col("resume_offset").alias("msg_offset"),
        F.lit(0).alias("messages"),
        "group_name",
        "end_offset",
    )
    message_sizes = messages.select(
        *TOPIC_PARTITION_COLUMNS,
        "msg_offset",
        F.lit(1).alias("messages"),
        coalesce_zero(F.octet_length("msg_value")).alias("bytes"),
    )
    with_backlog = apply_blocked_window(
        markers.unionByName(message_sizes, allowMissingColumns=True),
        TOPIC_PARTITION_COLUMNS,
        ["msg_offset", "messages"],
        F.shiftright("msg_offset", OFFSET_BLOCK_BITS),
        unread_messages=sum_after("messages"),
        unread_bytes=sum_after("bytes"),
    )
    return with_backlog.where(F.col("messages") == 0).select(
        "group_name",
        *TOPIC_PARTITION_COLUMNS,
        F.col("msg_offset").alias("resume_offset"),
        "end_offset",
        (F.col("end_offset") - F.col("msg_offset")).alias("offset_lag"),
        "unread_messages",
        "unread_bytes",
    )


@command
def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag per partition of the text topics."""
    return compute_consumer_group_lag(
        read_table(spark, data_dir, "text_messages"),
        read_table(spark, data_dir, "group_offsets"),
    )
