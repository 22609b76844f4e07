"""Jobs that publish flow records to topics and consume them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions.avro_schema import load_schema
from millrace.functions.times import micros_between, parse_flow_time, utc_date
from millrace.operators.avro_payloads import decode_avro
from millrace.operators.nested import prune_schema
from millrace.plans.flows.records import (
    FLOW_AVRO_SCHEMA,
    FLOW_TOPIC,
    HOST_PAIR_COLUMNS,
    decoded_flows,
)
from millrace.schemas import LONG, TIMESTAMP
from millrace.sources.files import read_files, get_table_path
from millrace.sources.topics import POSITION_COLUMNS, stream_topic
from millrace.streaming.avro_publishing import publish_avro
from millrace.streaming.console import ALL_ROWS
from millrace.streaming.runs import ASAP, DRAIN, Run, drain
from millrace.streaming.sinks import (
    as_messages,
    read_published,
    write_to_console_or_files,
    write_to_files,
    write_to_topic,
)

TYPED_FLOW_SCHEMA = StructType(
    [
        *prune_schema(schemas.MESSAGES, POSITION_COLUMNS),
        *schemas.FLOW,
        *schemas.record(
            start_time=TIMESTAMP,
            end_time=TIMESTAMP,
            duration_us=LONG,
            flow_date=DateType(),
        ),
    ]
)


@command
def publish_flows(
    spark: SparkSession,
    records: str,
    destination: str,
    *,
    topic: str = FLOW_TOPIC,
    client_id: str | None = None,
    quarantine: str | None = None,
) -> None:
    """Publish a Parquet table of flow records as Avro messages without keys.

    A row with a null field fails the job unless a quarantine path is set, in which case the row is written there.
    """
    flows = read_files(spark, records, schemas.FLOW_RECORDS)
    publish_avro(
        flows,
        FLOW_AVRO_SCHEMA,
        topic,
        destination,
        client_id=client_id,
        quarantine=quarantine,
    )


@command
def flow_publish_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flow records as Avro and return the published messages."""
    work_dir = storage.create_work_folder(spark, "flow-publishing")
    publish_flows(
        spark,
        get_table_path(data_dir, "flow_records"),
        f"{work_dir}/topic",
        quarantine=f"{work_dir}/quarantine",
    )
    return read_published(spark, f"{work_dir}/topic")


def decode_flows(
    messages: DataFrame, schema: str = FLOW_AVRO_SCHEMA, *, tolerant: bool = False
) -> DataFrame:
    """Decode each message's flow record into a single struct column named ``value``."""
    return decode_avro(messages, schema, tolerant=tolerant).select("value")


@command
def start_flow_decoding(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    *,
    topic: str | None = FLOW_TOPIC,
    schema_file: str | None = None,
    tolerant: bool = False,
    output: str | None = None,
    rows: int = ALL_ROWS,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Stream decoded flow records to the console, or to an output folder if one is given.

    A corrupt payload fails the job unless ``tolerant`` is set, in which case it yields an all-null record.
    """
    messages = stream_topic(spark, source, topic, batch_size=batch_size)
    flows = decode_flows(
        messages, load_schema(schema_file, FLOW_AVRO_SCHEMA), tolerant=tolerant
    )
    return write_to_console_or_files(
        flows, output, Run("flow_decoding", checkpoint, trigger), rows
    )


@command
def read_decoded_flows(spark: SparkSession, output: str) -> DataFrame:
    """Read the decoding job's output, expanding the record fields into columns."""
    return read_files(spark, output, schemas.record(value=schemas.FLOW)).select(
        "value.*"
    )


@command
def flow_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded fields of each flow message; all are null if the payload is null or corrupt."""
    output = drain(
        start_flow_decoding,
        spark,
        get_table_path(data_dir, "flow_messages"),
        topic=None,
        tolerant=True,
    )
    return read_decoded_flows(spark, output)


def decode_typed_flows(messages: DataFrame) -> DataFrame:
    """Return the decodable flows with parsed timestamps (null if invalid), duration and UTC end date."""
    timestamp_cols = (
        parse_flow_time(F.col(f"timestamp_{bound}")).alias(f"{bound}_time")
        for bound in ("start", "end")
    )
    flows = decoded_flows(messages).select(
        *POSITION_COLUMNS, *schemas.FLOW.names, *timestamp_cols
    )
    return flows.withColumns(
        {
            "duration_us": micros_between("start_time", "end_time"),
            "flow_date": utc_date("end_time"),
        }
    )


@command
def start_backlog_drain(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = FLOW_TOPIC,
    trigger: str = DRAIN,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append the flows that arrived since the last run to a Parquet table partitioned by date, then stop."""
    flows = decode_typed_flows(
        stream_topic(spark, source, topic, batch_size=batch_size)
    )
    return write_to_files(
        flows,
        output,
        Run("backlog_drain", checkpoint, trigger),
        partition_by=["flow_date"],
    )


@command
def read_typed_flows(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by `start_backlog_drain`."""
    return read_files(spark, output, TYPED_FLOW_SCHEMA)


@command
def flow_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog into a date-partitioned table and return the main fields of each stored flow."""
    output = drain(
        start_backlog_drain,
        spark,
        get_table_path(data_dir, "flow_messages"),
        topic=None,
    )
    flows = read_typed_flows(spark, output)
    return flows.select(
        *POSITION_COLUMNS,
        "flow_date",
        *HOST_PAIR_COLUMNS,
        "start_time",
        "end_time",
        "duration_us",
        "bytes",
    )


def build_json_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Build one JSON message per decodable flow, keyed by source IP address."""
    return as_messages(
        decoded_flows(messages),
        topic,
        F.to_json(F.struct(*schemas.FLOW.names)),
        "ip_src",
    )


@command
def start_json_republishing(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    *,
    topic: str | None = FLOW_TOPIC,
    to: str = "netflow_json",
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Republish the Avro flow topic as JSON, for consumers that can't read Avro."""
    messages = build_json_messages(
        stream_topic(spark, source, topic, batch_size=batch_size), to
    )
    return write_to_topic(
        messages, destination, Run("json_republishing", checkpoint, trigger)
    )


@command
def flow_avro_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the flow topic as JSON and return the published messages."""
    source = get_table_path(data_dir, "flow_messages")
    destination = drain(
        start_json_republishing, spark, source, into="destination", topic=None
    )
    return read_published(spark, destination, key="text", value="text")
