"""Flatten invoices to one row per line item, written to JSON files, a compacted Parquet table or an Avro topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from millrace import schemas
from millrace.commands import command
from millrace.functions.avro_schema import build_avro_schema
from millrace.functions.numbers import total
from millrace.operators.avro_payloads import encode_avro
from millrace.operators.nested import select_paths
from millrace.plans.invoices.payloads import (
    INVOICE_TOPIC,
    ITEMS,
    invoice_lines,
    decode_valid_invoices,
    sale_date,
)
from millrace.schemas import DOUBLE, INT, LONG, STRING
from millrace.sources.files import read_files, get_table_path
from millrace.sources.topics import stream_topic
from millrace.streaming.listed_tables import PartitionedTable
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import (
    as_messages,
    read_published,
    write_to_files,
    write_to_topic,
)

# Invoice-level fields copied onto every flattened row, ahead of the line item fields.
REPEATED_FIELDS = {
    "InvoiceNumber": STRING,
    "CreatedTime": LONG,
    "StoreID": STRING,
    "PosID": STRING,
    "CustomerType": STRING,
    "PaymentMethod": STRING,
    "DeliveryType": STRING,
    "DeliveryAddress.City": STRING,
    "DeliveryAddress.State": STRING,
    "DeliveryAddress.PinCode": STRING,
}
FLAT_LINE_SCHEMA = StructType(
    [
        *(
            StructField(path.rpartition(".")[2], dtype)
            for path, dtype in REPEATED_FIELDS.items()
        ),
        *schemas.LINE_ITEM,
    ]
)
DATED_LINE_SCHEMA = StructType(
    [*FLAT_LINE_SCHEMA, StructField("sale_date", DateType())]
)

LINE_AVRO_SCHEMA = build_avro_schema(
    "InvoiceLine",
    schemas.record(
        InvoiceNumber=STRING,
        CreatedTime=LONG,
        StoreID=STRING,
        ItemCode=STRING,
        ItemQty=INT,
        TotalValue=DOUBLE,
    ),
    nullable=True,
)


def flatten_invoices(messages: DataFrame) -> DataFrame:
    """Explode invoices into one `FLAT_LINE_SCHEMA` row per line item, without a shuffle.

    Values are copied unchanged and resent invoices are not deduplicated. Malformed payloads and invoices without
    items produce no rows; `millrace.plans.invoices.quality` reports on those.
    """
    paths = [*REPEATED_FIELDS, ITEMS]
    return invoice_lines(select_paths(decode_valid_invoices(messages, *paths), paths))


@command
def start_invoice_flattening(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    trigger: str = "1 minute",
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append one JSON line per invoice line item to a folder, exactly once."""
    lines = flatten_invoices(stream_topic(spark, source, topic, batch_size=batch_size))
    return write_to_files(
        lines, output, Run("invoice_flattening", checkpoint, trigger), "json"
    )


@command
def read_flattened_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the committed JSON lines with an explicit schema, since the files omit null fields."""
    return read_files(spark, output, FLAT_LINE_SCHEMA, "json")


@command
def invoice_flatten_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the invoice topic to JSON files and read back one row per line item."""
    output = drain(
        start_invoice_flattening,
        spark,
        get_table_path(data_dir, "invoice_messages"),
        topic=None,
    )
    return read_flattened_lines(spark, output)


@command
def compact_lines(
    spark: SparkSession, json_folder: str, output: str, rows_per_file: int = 4_000_000
) -> None:
    """Compact the flattening job's small JSON files into a Parquet table partitioned by sale date.

    Only the date partitions present in the input are overwritten, so reruns are idempotent and other partitions are
    preserved. Nothing is overwritten unless the input and output row counts match.
    """
    lines = read_flattened_lines(spark, json_folder).select("*", sale_date())
    PartitionedTable(spark, output, DATED_LINE_SCHEMA, rows_per_file).write(lines)


@command
def read_compacted_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the compacted table."""
    return PartitionedTable(spark, output, DATED_LINE_SCHEMA).read()


def compute_daily_line_totals(lines: DataFrame) -> DataFrame:
    """Compute control totals for the compacted table per date and store."""
    return lines.groupBy("sale_date", "StoreID").agg(
        F.count("*").alias("line_rows"),
        F.count_distinct("InvoiceNumber").alias("invoices"),
        F.count("City").alias("rows_with_city"),
        total("TotalValue").alias("total_value"),
    )


def build_line_item_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Build one message per line item, encoded with `LINE_AVRO_SCHEMA` and keyed by invoice number."""
    item_paths = (f"{ITEMS}.{name}" for name in ("ItemCode", "ItemQty", "TotalValue"))
    lines = invoice_lines(
        decode_valid_invoices(
            messages, "InvoiceNumber", "CreatedTime", "StoreID", *item_paths
        )
    )
    return as_messages(
        encode_avro(lines, LINE_AVRO_SCHEMA), topic, "value", "InvoiceNumber"
    )


@command
def start_line_publishing(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    to: str = "invoice_lines",
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Republish the JSON invoice topic as Avro line items, keyed by invoice number."""
    messages = build_line_item_messages(
        stream_topic(spark, source, topic, batch_size=batch_size), to
    )
    return write_to_topic(
        messages, destination, Run("line_publishing", checkpoint, trigger)
    )


@command
def invoice_lines_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the invoice topic's line items as Avro and return the published messages."""
    source = get_table_path(data_dir, "invoice_messages")
    destination = drain(
        start_line_publishing, spark, source, into="destination", topic=None
    )
    return read_published(spark, destination, key="text")
