"""Decode JSON invoice payloads, the first step of every invoice job.

Fields are selected by dotted path, such as ``DeliveryAddress.City`` or ``InvoiceLineItems.ItemCode``. The parser skips
all other fields, so a job should request only those it needs. Passing no paths selects every field.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.commands import command
from millrace.functions.times import from_epoch_millis, utc_date
from millrace.operators.json_payloads import (
    decode_json,
    may_be_reformatted_number,
    quote_numbers,
)
from millrace.operators.nested import promote, prune_schema, select_paths, unnest
from millrace.operators.ranking import get_latest_records
from millrace.sources.files import read_table
from millrace.sources.topics import POSITION_COLUMNS, SEND_ORDER

INVOICE_TOPIC = "invoices"
ADDRESS = "DeliveryAddress"
ITEMS = "InvoiceLineItems"
CARD = "CustomerCardNo"
HEADER_FIELDS = [name for name in schemas.INVOICE.names if name not in (ADDRESS, ITEMS)]
HOME_DELIVERY = "HOME-DELIVERY"
# Tax rates, each as a fraction of the invoice total.
TAX_RATES = {"CGST": 0.025, "SGST": 0.025, "CESS": 0.00125}


def decode_invoices(df: DataFrame, *paths: str, column: str = "msg_value") -> DataFrame:
    """Add an ``invoice`` struct column, which is null if the payload isn't a single well-formed JSON object."""
    return decode_json(df, prune_schema(schemas.INVOICE, paths), column, "invoice")


def decode_valid_invoices(
    df: DataFrame, *paths: str, column: str = "msg_value"
) -> DataFrame:
    """Return the rows whose payload is a JSON object, with its top-level fields added as columns."""
    return promote(
        decode_invoices(df, *paths, column=column).where(F.isnotnull("invoice")),
        "invoice",
    )


def decode_invoices_with_number(
    df: DataFrame, *paths: str, column: str = "msg_value"
) -> DataFrame:
    """Return the parseable invoices that have a non-null ``InvoiceNumber``."""
    selected_paths = ("InvoiceNumber", *paths) if paths else ()
    return decode_valid_invoices(df, *selected_paths, column=column).where(
        F.isnotnull("InvoiceNumber")
    )


def current_invoices(messages: DataFrame, *paths: str) -> DataFrame:
    """Return the latest version per invoice number by send order, so resent and amended invoices count once."""
    versions = decode_invoices_with_number(
        messages.select(*SEND_ORDER, "msg_value"), *paths
    ).drop("msg_value")
    return get_latest_records(versions, ["InvoiceNumber"], SEND_ORDER).drop(*SEND_ORDER)


def invoice_lines(invoices: DataFrame, position_col: str | None = None) -> DataFrame:
    """Explode invoices into one row per line item, with its fields as columns; all are null for a null item."""
    return promote(unnest(invoices, ITEMS, "_item", position_col), "_item")


def sum_over_items(items: Column, get_amount: Callable[[Column], Column]) -> Column:
    """Sum ``get_amount`` over the items, ignoring nulls. Return null if there are no non-null amounts."""
    return F.aggregate(
        F.transform(items, get_amount),
        F.lit(None).cast("double"),
        lambda acc, x: F.coalesce(acc + x, acc, x),
    )


def sale_date() -> Column:
    """Return the UTC date of an invoice's ``CreatedTime``."""
    return utc_date(from_epoch_millis(F.col("CreatedTime"))).alias("sale_date")


def decode_headers(messages: DataFrame) -> DataFrame:
    """Return each message's partition and offset with its header and address fields (null for a malformed payload)."""
    paths = [*HEADER_FIELDS, *(f"{ADDRESS}.{name}" for name in schemas.ADDRESS.names)]
    string_fields = [
        field.name
        for field in (*schemas.INVOICE, *schemas.ADDRESS)
        if field.dataType == schemas.STRING
    ]
    string_paths = [
        f"invoice.{path}" for path in paths if path.rpartition(".")[2] in string_fields
    ]
    # The parser may reformat a JSON number read into a string field. Reparse those rare payloads with numbers quoted.
    quoted_payload = F.when(
        may_be_reformatted_number(string_paths),
        quote_numbers(F.col("msg_value"), string_fields),
    )
    parsed = decode_invoices(messages, *paths).select(
        *POSITION_COLUMNS,
        F.col("invoice").alias("plain"),
        quoted_payload.alias("quoted"),
    )
    reparsed = decode_invoices(parsed, *paths, column="quoted").withColumn(
        "invoice", F.coalesce("invoice", "plain")
    )
    return select_paths(
        reparsed, [*POSITION_COLUMNS, *(f"invoice.{path}" for path in paths)]
    )


@command
def invoice_decode_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and address fields of every invoice message."""
    return decode_headers(read_table(spark, data_dir, "invoice_messages"))
