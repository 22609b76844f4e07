"""Dead-letter table of Avro topic messages that don't decode to exactly one datum, kept for repair and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace import schemas
from millrace.commands import command
from millrace.operators.avro_payloads import inspect_avro
from millrace.plans.flows.records import FLOW_AVRO_SCHEMA, FLOW_TOPIC
from millrace.plans.persons.transport import PERSON_AVRO_SCHEMA, PERSON_TOPIC
from millrace.schemas import INT, STRING
from millrace.sources.files import read_files, get_table_path
from millrace.sources.topics import POSITION_COLUMNS, stream_topic
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_files

DEAD_LETTER_SCHEMA = StructType(
    [*schemas.record(source=STRING, reason=STRING, extra_bytes=INT), *schemas.MESSAGES]
)


def dead_letters(messages: DataFrame, avro_schema: str, source: str) -> DataFrame:
    """Return the original messages whose payload is null, corrupt or has trailing bytes, labelled with a ``reason``."""
    extra_bytes = F.col("extra_bytes")
    reason = F.when(F.isnull("msg_value"), "null_payload").when(
        extra_bytes.isNull(), "corrupt"
    )
    invalid = inspect_avro(messages, avro_schema).where(~extra_bytes.eqNullSafe(0))
    labelled = invalid.withColumns(
        {"source": F.lit(source), "reason": reason.otherwise("trailing_bytes")}
    )
    return labelled.select(*DEAD_LETTER_SCHEMA.names)


@command
def start_dead_letters(
    spark: SparkSession,
    flow_source: str,
    person_source: str,
    output: str,
    checkpoint: str,
    *,
    flow_topic: str | None = FLOW_TOPIC,
    person_topic: str | None = PERSON_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append flow and person messages with invalid Avro to a Parquet table. Malformed payloads never fail the job."""
    flows = stream_topic(spark, flow_source, flow_topic, batch_size=batch_size)
    persons = stream_topic(spark, person_source, person_topic, batch_size=batch_size)
    invalid = dead_letters(flows, FLOW_AVRO_SCHEMA, "flow").union(
        dead_letters(persons, PERSON_AVRO_SCHEMA, "person")
    )
    return write_to_files(invalid, output, Run("dead_letters", checkpoint, trigger))


@command
def read_dead_letters(spark: SparkSession, output: str) -> DataFrame:
    """Read the dead-letter table, with hex-encoded payloads."""
    records = read_files(spark, output, DEAD_LETTER_SCHEMA)
    return records.select(
        "source",
        *POSITION_COLUMNS,
        "reason",
        "extra_bytes",
        F.hex("msg_value").alias("payload_hex"),
    )


@command
def avro_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow and person messages with invalid Avro payloads."""
    sources = (
        get_table_path(data_dir, table)
        for table in ("flow_messages", "person_messages")
    )
    return read_dead_letters(
        spark,
        drain(start_dead_letters, spark, *sources, flow_topic=None, person_topic=None),
    )
