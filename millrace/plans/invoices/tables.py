"""Streaming jobs that maintain deduplicated, normalised and upserted invoice tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from millrace import schemas
from millrace.commands import command
from millrace.functions.numbers import coalesce_zero
from millrace.operators.nested import promote, prune_schema
from millrace.operators.ranking import get_latest_records
from millrace.plans.invoices.payloads import (
    ADDRESS,
    HEADER_FIELDS,
    INVOICE_TOPIC,
    ITEMS,
    invoice_lines,
    decode_invoices_with_number,
    decode_valid_invoices,
)
from millrace.sources.files import read_files, get_table_path
from millrace.sources.topics import POSITION_COLUMNS, SEND_ORDER, stream_topic
from millrace.streaming.distinct import deduplicate_stream
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_files, write_to_table, write_to_tables
from millrace.streaming.tables import AppendTable, MergeTable

SUMMARY_FIELDS = ("InvoiceNumber", "CreatedTime", "StoreID", "TotalAmount")
DISTINCT_PAYLOAD_SCHEMA = StructType(
    [
        StructField("payload_sha256", schemas.STRING),
        *prune_schema(schemas.INVOICE, SUMMARY_FIELDS),
        StructField("payload", schemas.BINARY),
    ]
)

_POSITION_FIELDS = prune_schema(schemas.MESSAGES, POSITION_COLUMNS)
HEADER_SCHEMA = StructType(
    [*_POSITION_FIELDS, *prune_schema(schemas.INVOICE, HEADER_FIELDS)]
)
LINE_SCHEMA = StructType(
    [*_POSITION_FIELDS, StructField("line_no", schemas.INT), *schemas.LINE_ITEM]
)
DELIVERY_SCHEMA = StructType([*_POSITION_FIELDS, *schemas.ADDRESS])

CURRENT_ITEM_FIELDS = ("ItemCode", "ItemPrice", "ItemQty", "TotalValue")
VERSION_PATHS = (
    "InvoiceNumber",
    "CreatedTime",
    "StoreID",
    *(f"{ITEMS}.{name}" for name in CURRENT_ITEM_FIELDS),
)
VERSION_SCHEMA = StructType(
    [
        *prune_schema(schemas.INVOICE, VERSION_PATHS),
        *prune_schema(schemas.MESSAGES, SEND_ORDER),
    ]
)


def deduplicate_invoice_payloads(messages: DataFrame) -> DataFrame:
    """Deduplicate payloads by hash and keep those with an invoice number. Amendments differ, so they are retained."""
    payloads = messages.select(F.col("msg_value").alias("payload")).dropna()
    deduplicated = deduplicate_stream(
        payloads.withColumn("payload_sha256", F.sha2("payload", 256)),
        ["payload_sha256"],
    )
    return decode_invoices_with_number(
        deduplicated, *SUMMARY_FIELDS, column="payload"
    ).select(*DISTINCT_PAYLOAD_SCHEMA.names)


@command
def start_invoice_deduplication(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append each distinct invoice payload to a Parquet table once, regardless of how late duplicates arrive."""
    invoices = deduplicate_invoice_payloads(
        stream_topic(spark, source, topic, batch_size=batch_size)
    )
    return write_to_files(
        invoices, output, Run("invoice_deduplication", checkpoint, trigger)
    )


@command
def read_distinct_invoices(spark: SparkSession, output: str) -> DataFrame:
    """Read the distinct payloads, with their hashes and summary fields."""
    return read_files(spark, output, DISTINCT_PAYLOAD_SCHEMA)


@command
def invoice_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the invoice stream and return the hash and summary fields of each distinct payload."""
    output = drain(
        start_invoice_deduplication,
        spark,
        get_table_path(data_dir, "invoice_messages"),
        topic=None,
    )
    return read_distinct_invoices(spark, output).drop("payload")


class NormalisedInvoices(NamedTuple):
    """Header, line and delivery tables, with message partition and offset as the join key."""

    headers: DataFrame
    lines: DataFrame
    deliveries: DataFrame


def _get_normalised_tables(spark: SparkSession, output: str) -> list[AppendTable]:
    table_schemas = zip(
        NormalisedInvoices._fields, (HEADER_SCHEMA, LINE_SCHEMA, DELIVERY_SCHEMA)
    )
    return [
        AppendTable(spark, f"{output}/{name}", schema) for name, schema in table_schemas
    ]


@command
def start_invoice_fan_out(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Split the invoice stream into header, line and delivery tables that together cover the full invoice schema."""
    header_table, line_table, delivery_table = _get_normalised_tables(spark, output)
    invoices = decode_valid_invoices(
        stream_topic(spark, source, topic, batch_size=batch_size)
    )
    # Write headers last: a batch becomes visible to readers once its headers are committed.
    routes = [
        (line_table, lambda batch: invoice_lines(batch, "line_no")),
        (
            delivery_table,
            lambda batch: promote(batch.where(F.isnotnull(ADDRESS)), ADDRESS),
        ),
        (header_table, lambda batch: batch),
    ]
    run_config = Run("invoice_fan_out", checkpoint, trigger)
    return write_to_tables(
        invoices.select(*POSITION_COLUMNS, *schemas.INVOICE.names), routes, run_config
    )


def read_normalised_invoices(spark: SparkSession, output: str) -> NormalisedInvoices:
    """Read all three tables as of the same batch, even while the job is writing or after it stopped mid-batch."""
    tables = _get_normalised_tables(spark, output)
    next_batch_id = tables[0].next_batch()
    return NormalisedInvoices(*(table.read(before=next_batch_id) for table in tables))


@command
def read_fan_out_overview(spark: SparkSession, output: str) -> DataFrame:
    """Read each header joined with its line count, total line value and delivery city."""
    headers, lines, deliveries = read_normalised_invoices(spark, output)
    line_totals = lines.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("rows"), F.sum("TotalValue").alias("lines_value")
    )
    cities = deliveries.select(
        *POSITION_COLUMNS, "City", F.lit(True).alias("delivered")
    )
    joined = headers.join(line_totals, list(POSITION_COLUMNS), "left").join(
        cities, list(POSITION_COLUMNS), "left"
    )
    return joined.select(
        *POSITION_COLUMNS,
        "InvoiceNumber",
        "TotalAmount",
        coalesce_zero("rows").alias("line_rows"),
        "lines_value",
        F.isnotnull("delivered").alias("has_delivery"),
        "City",
    )


@command
def invoice_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split parseable invoices into header, line and delivery tables and return the joined overview."""
    output = drain(
        start_invoice_fan_out,
        spark,
        get_table_path(data_dir, "invoice_messages"),
        topic=None,
    )
    return read_fan_out_overview(spark, output)


def _get_version_table(spark: SparkSession, output: str) -> MergeTable:
    return MergeTable(
        spark,
        output,
        VERSION_SCHEMA,
        lambda versions: get_latest_records(versions, ["InvoiceNumber"], SEND_ORDER),
    )


@command
def start_line_upserts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Upsert invoice lines into a table, with each amendment replacing all earlier lines of its invoice.

    Lines are nested in the invoice's version row, so a single merge handles inserts, updates and deletes. An invoice
    amended to have no lines keeps its row as a tombstone, so a late-arriving older version cannot restore them.
    """
    versions = decode_invoices_with_number(
        stream_topic(spark, source, topic, batch_size=batch_size), *VERSION_PATHS
    )
    run_config = Run("line_upserts", checkpoint, trigger)
    return write_to_table(
        versions.select(*VERSION_SCHEMA.names),
        _get_version_table(spark, output),
        run_config,
    )


@command
def read_current_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines of each invoice's current version."""
    lines = invoice_lines(_get_version_table(spark, output).read(), "line_no")
    return lines.select(
        "InvoiceNumber", "line_no", "CreatedTime", "StoreID", *CURRENT_ITEM_FIELDS
    )


@command
def invoice_upsert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current invoice lines after applying all amendments."""
    output = drain(
        start_line_upserts,
        spark,
        get_table_path(data_dir, "invoice_messages"),
        topic=None,
    )
    return read_current_lines(spark, output)
