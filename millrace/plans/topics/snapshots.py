"""Snapshot tables holding the latest value for each key of a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas, storage
from millrace.commands import command
from millrace.operators.ranking import get_latest_records
from millrace.sources.files import get_table_path
from millrace.sources.topics import TOPIC_PARTITION_COLUMNS, read_topic
from millrace.streaming.listed_tables import SnapshotTable


def get_latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest message per partition and key, omitting keys deleted by a tombstone (null payload)."""
    keyed_df = messages.where(F.col("msg_key").isNotNull())
    return get_latest_records(
        keyed_df, [*TOPIC_PARTITION_COLUMNS, "msg_key"], ["msg_offset"]
    ).where(F.col("msg_value").isNotNull())


@command
def write_topic_snapshot(
    spark: SparkSession, source: str, output: str, topics: Sequence[str] = ()
) -> None:
    """Overwrite the snapshot table with the latest message for each key."""
    SnapshotTable(spark, output, schemas.MESSAGES).write(
        get_latest_per_key(read_topic(spark, source, topics))
    )


@command
def read_topic_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages in the latest snapshot."""
    return SnapshotTable(spark, output, schemas.MESSAGES).read()


@command
def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each key in the text topics, with keys and values hex-encoded."""
    output = storage.create_work_folder(spark, "topic-snapshot")
    write_topic_snapshot(spark, get_table_path(data_dir, "text_messages"), output)
    return read_topic_snapshot(spark, output).select(
        *TOPIC_PARTITION_COLUMNS,
        F.hex("msg_key").alias("key_hex"),
        "msg_offset",
        F.hex("msg_value").alias("value_hex")
    )
