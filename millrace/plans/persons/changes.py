"""Change data capture on the person topic: current state and name history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import storage
from millrace.commands import command
from millrace.operators.avro_payloads import with_avro_fields
from millrace.operators.ranking import get_latest_records
from millrace.operators.windows import (
    RANGE_BLOCK,
    next_row,
    previous_row,
    apply_blocked_window,
    sum_before,
    with_range_blocks,
)
from millrace.plans.persons.transport import PERSON_AVRO_SCHEMA, PERSON_TOPIC
from millrace.sources.files import get_table_path
from millrace.sources.topics import SEND_ORDER, read_topic, stream_topic
from millrace.streaming.listed_tables import SnapshotTable
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_table
from millrace.streaming.tables import MergeTable

CHANGE_SCHEMA = "id int, firstname string, deleted boolean, msg_time timestamp, msg_partition bigint, msg_offset bigint"
NAME_HISTORY_SCHEMA = (
    "id int, version_no int, firstname string, valid_from timestamp, valid_to timestamp"
)


def parse_tombstone_id() -> Column:
    """Parse the deleted id from the key of a tombstone (null payload). The key must be a canonical decimal integer."""
    key = F.col("msg_key").cast("string")
    return F.when(
        F.isnull("msg_value") & (key.try_cast("int").cast("string") == key),
        key.try_cast("int"),
    )


def person_changes(messages: DataFrame) -> DataFrame:
    """Extract upsert and delete events from person messages.

    A record with an id sets that id's name, even to null, and a tombstone deletes the id from `parse_tombstone_id`.
    All other messages are ignored.
    """
    changes = with_avro_fields(
        messages, PERSON_AVRO_SCHEMA, ["id", "firstname"]
    ).select(
        F.coalesce("id", parse_tombstone_id()).alias("id"),
        "firstname",
        F.isnull("msg_value").alias("deleted"),
        *SEND_ORDER,
    )
    return changes.where(F.col("id").isNotNull())


def _get_person_table(spark: SparkSession, output: str) -> MergeTable:
    return MergeTable(
        spark,
        output,
        CHANGE_SCHEMA,
        lambda changes: get_latest_records(changes, ["id"], SEND_ORDER),
    )


@command
def start_person_upserts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = PERSON_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Maintain a table of current persons by applying inserts, updates and deletes.

    The table retains the latest change per id, including tombstones, so a late-arriving older change can't
    overwrite a newer one or restore a deleted id.
    """
    changes = person_changes(stream_topic(spark, source, topic, batch_size=batch_size))
    return write_to_table(
        changes,
        _get_person_table(spark, output),
        Run("person_upserts", checkpoint, trigger),
    )


@command
def read_current_persons(spark: SparkSession, output: str) -> DataFrame:
    """Read the current persons, excluding deleted ones."""
    active_persons = _get_person_table(spark, output).read().where(~F.col("deleted"))
    return active_persons.select(
        "id", "firstname", F.col("msg_time").alias("updated_at")
    )


@command
def person_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all changes in the topic and return the current persons."""
    output = drain(
        start_person_upserts,
        spark,
        get_table_path(data_dir, "person_messages"),
        topic=None,
    )
    return read_current_persons(spark, output)


def name_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each id's name; ``valid_to`` is null for the current version.

    Any number of changes can share a timestamp, so they are split into blocks by rank rather than by time.
    """
    changes = with_range_blocks(person_changes(messages), ["id", *SEND_ORDER])
    with_previous = apply_blocked_window(
        changes,
        ["id"],
        SEND_ORDER,
        RANGE_BLOCK,
        before=previous_row("deleted", "firstname"),
    )
    transitions = with_previous.where(
        ~F.col("before").eqNullSafe(F.struct("deleted", "firstname"))
    ).select(
        "id",
        "firstname",
        (~F.col("deleted")).cast("int").alias("opens"),
        *SEND_ORDER,
        RANGE_BLOCK,
    )
    periods = apply_blocked_window(
        storage.stage(transitions),
        ["id"],
        SEND_ORDER,
        RANGE_BLOCK,
        opened=sum_before("opens"),
        after=next_row("msg_time"),
    )
    return periods.where(F.col("opens") == 1).select(
        "id",
        (F.col("opened") + 1).cast("int").alias("version_no"),
        "firstname",
        F.col("msg_time").alias("valid_from"),
        F.col("after.msg_time").alias("valid_to"),
    )


@command
def write_name_history(
    spark: SparkSession, source: str, output: str, topic: str | None = PERSON_TOPIC
) -> None:
    """Rebuild the name history from the entire topic and overwrite the history table."""
    SnapshotTable(spark, output, NAME_HISTORY_SCHEMA).write(
        name_history(read_topic(spark, source, topic))
    )


@command
def read_name_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the history table."""
    return SnapshotTable(spark, output, NAME_HISTORY_SCHEMA).read()


@command
def person_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's names with their validity periods."""
    output = storage.create_work_folder(spark, "name-history")
    write_name_history(
        spark, get_table_path(data_dir, "person_messages"), output, topic=None
    )
    return read_name_history(spark, output)
