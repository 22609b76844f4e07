"""Build invoices from order database tables and publish them to the invoice topic."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from millrace import storage
from millrace.commands import command
from millrace.functions.times import from_utc_ntz
from millrace.operators.lookups import Lookup
from millrace.plans.invoices.payloads import (
    CARD,
    INVOICE_TOPIC,
    ITEMS,
    decode_valid_invoices,
)
from millrace.sources.files import get_table_path
from millrace.sources.topics import read_topic
from millrace.streaming.sinks import as_messages, publish

HEADER_COLUMNS = ("InvoiceNumber", CARD, "CreatedTime", "TotalAmount", "NumberOfItems")


def _finite_or_null(col_name: str) -> Column:
    return F.when(F.abs(col_name) < math.inf, F.col(col_name).cast("double"))


def assemble_invoices(
    orders: DataFrame, lines: DataFrame, parts: DataFrame
) -> DataFrame:
    """Build one nested invoice per order, with items sorted by line number. Orphaned lines are dropped."""
    quantity = F.col("l_quantity").try_cast("int")
    part_lookup = Lookup.of(
        parts.select(F.col("p_partkey").alias("l_partkey"), "p_name")
    )
    line_struct = F.struct(
        "l_linenumber",
        "l_partkey",
        F.when(quantity == F.col("l_quantity"), quantity).alias("quantity"),
        _finite_or_null("l_extendedprice").alias("value"),
        "p_name",
    )
    enriched_lines = part_lookup.attach(lines, ["l_partkey"], spread_by=["l_orderkey"])
    lines_by_order = enriched_lines.groupBy(
        F.col("l_orderkey").alias("o_orderkey")
    ).agg(F.collect_list(line_struct).alias("lines"))

    def add_sort_keys(line: Column) -> Column:
        sort_keys = ("l_linenumber", "l_partkey", "quantity", "value")
        return F.struct(
            *(F.struct(line[key].isNull(), line[key]) for key in sort_keys),
            line.alias("line"),
        )

    def build_item(line: Column) -> Column:
        return F.struct(
            line.l_partkey.cast("string").alias("ItemCode"),
            line.p_name.alias("ItemDescription"),
            F.try_divide(line.value, line.quantity).alias("ItemPrice"),
            line.quantity.alias("ItemQty"),
            line.value.alias("TotalValue"),
        )

    items = F.transform(
        F.sort_array(F.transform("lines", add_sort_keys)).line, build_item
    )
    order_date = F.col("o_orderdate")
    ordered_at = (
        order_date
        if orders.schema["o_orderdate"].dataType == TimestampType()
        else from_utc_ntz(order_date)
    )
    return orders.join(lines_by_order, "o_orderkey", "left").select(
        F.col("o_orderkey").cast("string").alias("InvoiceNumber"),
        F.col("o_custkey").cast("string").alias(CARD),
        F.unix_millis(ordered_at).alias("CreatedTime"),
        _finite_or_null("o_totalprice").alias("TotalAmount"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("NumberOfItems"),
        F.coalesce(items, F.array()).alias(ITEMS),
    )


@command
def publish_orders(
    spark: SparkSession,
    data_dir: str,
    destination: str,
    topic: str = INVOICE_TOPIC,
    client_id: str | None = None,
) -> None:
    """Join the orders, lineitem and part tables and publish one JSON invoice per order."""
    tables = (
        spark.read.parquet(get_table_path(data_dir, table))
        for table in ("orders", "lineitem", "part")
    )
    publish(
        as_messages(assemble_invoices(*tables), topic, F.to_json(F.struct("*"))),
        destination,
        client_id,
    )


@command
def order_invoice_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all orders as invoices and read back their line items; an order without lines yields one row."""
    destination = storage.create_work_folder(spark, "orders")
    publish_orders(spark, data_dir, destination)
    invoices = decode_valid_invoices(
        read_topic(spark, f"published:{destination}"), *HEADER_COLUMNS, ITEMS
    )
    lines = invoices.select("*", F.posexplode_outer(ITEMS).alias("place", "item"))
    return lines.select(
        "topic", *HEADER_COLUMNS, (F.col("place") + 1).alias("line_no"), "item.*"
    )
