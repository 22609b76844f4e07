"""An archive of person records with erasure support: a tombstone erases all earlier records for that person."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.commands import command
from millrace.operators.avro_payloads import inspect_avro, with_avro_fields
from millrace.operators.lookups import Lookup
from millrace.plans.persons.changes import parse_tombstone_id
from millrace.plans.persons.transport import PERSON_AVRO_SCHEMA, PERSON_TOPIC
from millrace.sources.files import get_table_path
from millrace.sources.topics import POSITION_COLUMNS, SEND_ORDER, read_topic
from millrace.streaming.listed_tables import ErasableTable

ARCHIVE_SCHEMA = "msg_partition bigint, msg_offset bigint, msg_time timestamp, id int, firstname string"


def person_records(messages: DataFrame) -> DataFrame:
    """Return an `ARCHIVE_SCHEMA` row for each message with a decodable payload, including duplicates."""
    decoded = with_avro_fields(messages, PERSON_AVRO_SCHEMA, ["id", "firstname"])
    # Valid all-null records and corrupt payloads both decode to nulls, so only those rows need further inspection.
    is_all_null = F.isnull("id") & F.isnull("firstname")
    inspected = inspect_avro(
        decoded.withColumn("msg_value", F.when(is_all_null, F.col("msg_value"))),
        PERSON_AVRO_SCHEMA,
    )
    return inspected.where(~is_all_null | F.isnotnull("extra_bytes")).select(
        *POSITION_COLUMNS, "msg_time", "id", "firstname"
    )


def _mark_erased(last_deletions: Lookup, records: DataFrame) -> DataFrame:
    with_deletion = last_deletions.attach(records, ["id"], spread_by=POSITION_COLUMNS)
    return with_deletion.withColumn("erased", F.struct(*SEND_ORDER) < F.col("deletion"))


def erase_deleted(archive: ErasableTable, messages: DataFrame) -> list[str]:
    """Erase records sent before a tombstone for their id. Later records and records without an id are retained.

    Returns the paths of replaced files from earlier runs, which the caller must delete.
    """
    deletions = messages.select(parse_tombstone_id().alias("id"), *SEND_ORDER).where(
        F.isnotnull("id")
    )
    last_deletions = Lookup.of(
        deletions.groupBy("id").agg(F.max(F.struct(*SEND_ORDER)).alias("deletion"))
    )
    return archive.erase(partial(_mark_erased, last_deletions))


def _filter_unarchived_messages(
    archive: ErasableTable, messages: DataFrame
) -> DataFrame:
    if not archive.next_batch():
        return messages
    last_offsets = Lookup.of(
        archive.read()
        .groupBy("msg_partition")
        .agg(F.max("msg_offset").alias("last_offset"))
    )
    with_last_offset = last_offsets.attach(
        messages, ["msg_partition"], spread_by=["msg_offset"]
    )
    return with_last_offset.where("last_offset IS NULL OR msg_offset > last_offset")


@command
def update_erasable_archive(
    spark: SparkSession, source: str, output: str, topic: str | None = PERSON_TOPIC
) -> DataFrame:
    """Archive the topic's new person records, then erase deleted persons from the entire archive.

    The job is safe to rerun, even after an interruption. Files both written and replaced in this run are deleted
    automatically. The result lists replaced files from earlier runs; delete those to complete the erasure.
    """
    archive = ErasableTable(spark, output, ARCHIVE_SCHEMA)
    messages = read_topic(spark, source, topic)
    archive.write(person_records(_filter_unarchived_messages(archive, messages)))
    return spark.createDataFrame(
        [(path,) for path in erase_deleted(archive, messages)], "file_to_delete string"
    )


@command
def read_erasable_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the records currently in the archive."""
    return ErasableTable(spark, output, ARCHIVE_SCHEMA).read()


@command
def person_archive_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the person topic, apply its deletions and return the remaining records."""
    output = storage.create_work_folder(spark, "erasable-archive")
    update_erasable_archive(
        spark, get_table_path(data_dir, "person_messages"), output, topic=None
    )
    return read_erasable_archive(spark, output)
