"""Jobs that publish person records to a topic and consume them from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions.avro_schema import build_avro_schema, load_schema
from millrace.operators.avro_payloads import decode_avro
from millrace.sources.files import read_files, get_table_path
from millrace.sources.topics import stream_topic
from millrace.streaming.avro_publishing import publish_avro
from millrace.streaming.console import ALL_ROWS
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import (
    read_published,
    write_to_console_or_files,
    write_to_files,
)

PERSON_TOPIC = "avro_topic"
PERSON_AVRO_SCHEMA = build_avro_schema("Person", schemas.PERSON, nullable=True)
DECODED_PERSON_SCHEMA = schemas.record(value=schemas.PERSON)


def decode_persons(
    messages: DataFrame, schema: str = PERSON_AVRO_SCHEMA, *, tolerant: bool = False
) -> DataFrame:
    """Decode each message's Avro payload into a person struct column named ``value``."""
    return decode_avro(messages, schema, tolerant=tolerant).select("value")


@command
def start_person_decoding(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    *,
    topic: str | None = PERSON_TOPIC,
    schema_file: str | None = None,
    tolerant: bool = False,
    output: str | None = None,
    rows: int = ALL_ROWS,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Stream decoded person records to the console or to an output directory.

    A corrupt payload fails the job unless `tolerant` is set, in which case it yields a record with null fields.
    """
    messages = stream_topic(spark, source, topic, batch_size=batch_size)
    persons = decode_persons(
        messages, load_schema(schema_file, PERSON_AVRO_SCHEMA), tolerant=tolerant
    )
    return write_to_console_or_files(
        persons, output, Run("person_decoding", checkpoint, trigger), rows
    )


@command
def person_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the id and name from each person message; both are null if the payload is null or corrupt."""
    output = drain(
        start_person_decoding,
        spark,
        get_table_path(data_dir, "person_messages"),
        topic=None,
        tolerant=True,
    )
    return read_files(spark, output, DECODED_PERSON_SCHEMA).select("value.*")


@command
def start_person_archive(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = PERSON_TOPIC,
    schema_file: str | None = None,
    tolerant: bool = False,
    trigger: str = "20 seconds",
    batch_size: int | None = None,
) -> StreamingQuery:
    """Archive person records to Snappy Parquet, exactly once across restarts and crashes.

    Each message becomes one struct named `value`, which is null for a null payload. A corrupt payload fails the job
    unless `tolerant` is set, in which case it is archived as a struct with null fields.
    """
    messages = stream_topic(spark, source, topic, batch_size=batch_size)
    persons = decode_persons(
        messages, load_schema(schema_file, PERSON_AVRO_SCHEMA), tolerant=tolerant
    )
    return write_to_files(persons, output, Run("person_archive", checkpoint, trigger))


@command
def person_archive_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the person topic to Parquet and return the archived records."""
    output = drain(
        start_person_archive,
        spark,
        get_table_path(data_dir, "person_messages"),
        topic=None,
        tolerant=True,
    )
    return read_files(spark, output, DECODED_PERSON_SCHEMA).select(
        F.isnotnull("value").alias("has_value"), "value.*"
    )


@command
def publish_persons(
    spark: SparkSession,
    records: str,
    destination: str,
    *,
    topic: str = PERSON_TOPIC,
    client_id: str | None = None,
    quarantine: str | None = None,
) -> None:
    """Publish a Parquet table of persons as keyless Avro messages.

    An id that overflows 32 bits fails the job unless `quarantine` is set, in which case the row is written there.
    """
    persons = read_files(spark, records, schemas.PERSON_RECORDS).withColumnRenamed(
        "person_id", "id"
    )
    publish_avro(
        persons,
        PERSON_AVRO_SCHEMA,
        topic,
        destination,
        client_id=client_id,
        quarantine=quarantine,
    )


@command
def person_publish_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the person records as Avro and return the published messages."""
    work_dir = storage.create_work_folder(spark, "person-publishing")
    publish_persons(
        spark,
        get_table_path(data_dir, "person_records"),
        f"{work_dir}/topic",
        quarantine=f"{work_dir}/quarantine",
    )
    return read_published(spark, f"{work_dir}/topic")
