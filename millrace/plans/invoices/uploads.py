"""Ingest the stores' end-of-day invoice files and reconcile them with the invoice topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions.numbers import total
from millrace.operators.ranking import get_latest_records
from millrace.plans.invoices.payloads import (
    INVOICE_TOPIC,
    ITEMS,
    current_invoices,
    decode_invoices_with_number,
    decode_valid_invoices,
    sale_date,
    sum_over_items,
)
from millrace.sources.files import read_files, read_table, stream_files, get_table_path
from millrace.sources.topics import read_topic
from millrace.streaming.runs import ASAP, Run
from millrace.streaming.sinks import (
    as_messages,
    publish,
    read_published,
    write_to_files,
)
from millrace.streaming.tables import AppendTable

STORED_INVOICE_SCHEMA = StructType(
    [*schemas.INVOICE, *schemas.record(origin=schemas.STRING, file_name=schemas.STRING)]
)
UPLOAD_ORDER = ("uploaded_at", "file_name", "line_no")
# Two amounts match if they differ by at most half a cent.
AMOUNT_TOLERANCE = 0.005


@command
def start_file_ingest(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Watch a folder for JSON Lines invoice files and append the nested invoices to a Parquet table.

    Each file is processed once, even across restarts. Lines that aren't JSON objects are dropped.
    """
    lines = stream_files(
        spark, folder, "line_text string", "text", batch_size=batch_size, lineSep="\n"
    )
    invoices = decode_valid_invoices(lines, column="line_text").drop("line_text")
    return write_to_files(invoices, output, Run("file_ingest", checkpoint, trigger))


@command
def read_ingested_invoices(spark: SparkSession, output: str) -> DataFrame:
    """Read the invoices loaded from files."""
    return read_files(spark, output, schemas.INVOICE)


def summarise_invoices(invoices: DataFrame) -> DataFrame:
    """Summarise each nested invoice as one flat row, with its item count and total item value."""
    return invoices.select(
        "InvoiceNumber",
        "CreatedTime",
        "StoreID",
        "TotalAmount",
        "DeliveryAddress.City",
        F.array_size(ITEMS).alias("line_items"),
        sum_over_items(F.col(ITEMS), lambda item: item["TotalValue"]).alias(
            "lines_value"
        ),
    )


def get_latest_uploads(uploads: DataFrame, *paths: str) -> DataFrame:
    """Return the latest uploaded version per invoice number, with its ``file_name``."""
    versions = decode_invoices_with_number(uploads, *paths, column="line_text").drop(
        "line_text"
    )
    return get_latest_records(versions, ["InvoiceNumber"], UPLOAD_ORDER).drop(
        "uploaded_at", "line_no"
    )


def _get_invoice_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, output, STORED_INVOICE_SCHEMA)


@command
def load_topic_invoices(
    spark: SparkSession, source: str, output: str, topic: str | None = INVOICE_TOPIC
) -> None:
    """Insert the current version of each invoice on the topic that is not already in the table."""
    provenance = {"origin": F.lit("topic"), "file_name": F.lit(None).cast("string")}
    invoices = current_invoices(read_topic(spark, source, topic)).withColumns(
        provenance
    )
    _get_invoice_table(spark, output).write_missing(invoices, ["InvoiceNumber"])


@command
def backfill_uploads(spark: SparkSession, uploads: str, output: str) -> None:
    """Insert the uploaded invoices whose invoice numbers are not already in the table.

    Existing rows are never updated or rewritten, and only their invoice numbers are read. Reruns are idempotent.
    """
    invoices = get_latest_uploads(read_files(spark, uploads, schemas.INVOICE_UPLOADS))
    _get_invoice_table(spark, output).write_missing(
        invoices.withColumn("origin", F.lit("upload")), ["InvoiceNumber"]
    )


@command
def read_stored_invoices(spark: SparkSession, output: str) -> DataFrame:
    """Read the invoice table, with the origin of each invoice."""
    return _get_invoice_table(spark, output).read()


@command
def invoice_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's invoices, backfill the missing ones from uploads and return the combined result."""
    output = storage.create_work_folder(spark, "backfill")
    load_topic_invoices(
        spark, get_table_path(data_dir, "invoice_messages"), output, topic=None
    )
    backfill_uploads(spark, get_table_path(data_dir, "invoice_uploads"), output)
    invoices = read_stored_invoices(spark, output)
    return invoices.select(
        "InvoiceNumber", "origin", "file_name", "CreatedTime", "StoreID", "TotalAmount"
    )


def build_backfill_messages(
    messages: DataFrame, uploads: DataFrame, topic: str
) -> DataFrame:
    """Build one message, keyed by store, from the latest upload of each invoice missing from the topic."""
    latest_uploads = get_latest_records(
        decode_invoices_with_number(uploads, "StoreID", column="line_text"),
        ["InvoiceNumber"],
        UPLOAD_ORDER,
    )
    published_numbers = (
        decode_invoices_with_number(messages, "InvoiceNumber")
        .select("InvoiceNumber")
        .distinct()
    )
    return as_messages(
        latest_uploads.join(published_numbers, "InvoiceNumber", "left_anti"),
        topic,
        "line_text",
        "StoreID",
    )


@command
def republish_missed_invoices(
    spark: SparkSession,
    source: str,
    uploads: str,
    destination: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    to: str = INVOICE_TOPIC,
) -> None:
    """Publish the uploaded invoices that never reached the topic, byte for byte, so that streaming jobs see them."""
    uploaded_lines = read_files(spark, uploads, schemas.INVOICE_UPLOADS)
    publish(
        build_backfill_messages(read_topic(spark, source, topic), uploaded_lines, to),
        destination,
    )


@command
def invoice_upload_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the invoice topic from the stores' end-of-day files and return the published messages."""
    destination = storage.create_work_folder(spark, "missed-invoices")
    input_paths = (
        get_table_path(data_dir, table)
        for table in ("invoice_messages", "invoice_uploads")
    )
    republish_missed_invoices(spark, *input_paths, destination, topic=None)
    return read_published(spark, destination, key="text", value="text")


def reconcile(messages: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count matching, mismatched, topic-only and upload-only invoices per store and day, with each source's total.

    For an invoice present in both sources, the topic's store and date take precedence.
    """
    paths = ("StoreID", "CreatedTime", "TotalAmount")
    topic_invoices = current_invoices(messages, *paths).select(
        "InvoiceNumber", F.struct(*paths).alias("sent")
    )
    uploaded_invoices = get_latest_uploads(uploads, *paths).select(
        "InvoiceNumber", F.struct(*paths).alias("filed")
    )
    joined = topic_invoices.join(uploaded_invoices, "InvoiceNumber", "full").withColumn(
        "either", F.coalesce("sent", "filed")
    )

    topic_amount = F.col("sent.TotalAmount")
    upload_amount = F.col("filed.TotalAmount")
    in_both_sources = F.isnotnull("sent") & F.isnotnull("filed")
    within_tolerance = F.coalesce(
        F.abs(topic_amount - upload_amount) <= AMOUNT_TOLERANCE, F.lit(False)
    )
    amounts_match = topic_amount.eqNullSafe(upload_amount) | within_tolerance
    return (
        joined.select("sent", "filed", "either.StoreID", "either.CreatedTime")
        .groupBy("StoreID", sale_date())
        .agg(
            F.count_if(in_both_sources & amounts_match).alias("agreeing"),
            F.count_if(in_both_sources & ~amounts_match).alias("differing"),
            F.count_if(F.isnull("filed")).alias("topic_only"),
            F.count_if(F.isnull("sent")).alias("upload_only"),
            total(topic_amount).alias("topic_amount"),
            total(upload_amount).alias("upload_amount"),
        )
    )


@command
def invoice_upload_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the invoice topic with the stores' end-of-day files, per store and day."""
    return reconcile(
        read_table(spark, data_dir, "invoice_messages"),
        read_table(spark, data_dir, "invoice_uploads"),
    )
