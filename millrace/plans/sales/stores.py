"""Revenue, taxes and best sellers per store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.functions.numbers import round_to_cents, total
from millrace.functions.times import HOUR, from_epoch_millis, time_bucket_start
from millrace.operators.ranking import top
from millrace.plans.invoices.payloads import (
    HOME_DELIVERY,
    INVOICE_TOPIC,
    ITEMS,
    TAX_RATES,
    current_invoices,
    invoice_lines,
    decode_valid_invoices,
    sale_date,
)
from millrace.sources.files import read_table, get_table_path
from millrace.sources.topics import stream_topic
from millrace.streaming.horizons import with_horizon
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_table
from millrace.streaming.tables import UpdateTable

HOURLY_REVENUE_SCHEMA = "window_start timestamp, StoreID string, invoices bigint, revenue double, home_deliveries bigint"


def compute_hourly_revenue(
    messages: DataFrame, horizon: str | None = None
) -> DataFrame:
    """Aggregate invoices, revenue and home deliveries per store and sale hour. Every resend and amendment counts."""
    sales = decode_valid_invoices(
        messages, "CreatedTime", "StoreID", "TotalAmount", "DeliveryType"
    )
    hour = time_bucket_start(from_epoch_millis(F.col("CreatedTime")), HOUR)
    windowed_sales = sales.where(F.isnotnull("CreatedTime")).withColumn(
        "window_start", hour
    )
    return (
        with_horizon(windowed_sales, "window_start", horizon)
        .groupBy("window_start", "StoreID")
        .agg(
            F.count("*").alias("invoices"),
            total("TotalAmount").alias("revenue"),
            F.count_if(F.col("DeliveryType") == HOME_DELIVERY).alias("home_deliveries"),
        )
    )


def _get_revenue_table(spark: SparkSession, output: str) -> UpdateTable:
    return UpdateTable(
        spark, output, HOURLY_REVENUE_SCHEMA, ["window_start", "StoreID"]
    )


@command
def start_store_revenue(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    horizon: str | None = None,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Stream hourly revenue per store, upserting only the hours that each micro-batch changes.

    POS terminals that were offline send invoices days late, so no watermark is applied unless `horizon` is set.
    """
    revenue = compute_hourly_revenue(
        stream_topic(spark, source, topic, batch_size=batch_size), horizon
    )
    return write_to_table(
        revenue,
        _get_revenue_table(spark, output),
        Run("store_revenue", checkpoint, trigger),
        "update",
    )


@command
def read_store_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Read the current hourly revenue table."""
    return _get_revenue_table(spark, output).read()


@command
def store_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly revenue per store, windowed by time of sale."""
    output = drain(
        start_store_revenue,
        spark,
        get_table_path(data_dir, "invoice_messages"),
        topic=None,
    )
    return read_store_revenue(spark, output)


def compute_monthly_taxes(messages: DataFrame) -> DataFrame:
    """Sum sales, returns and invoiced taxes per store and month; ``incomplete`` counts invoices missing any amount."""
    amount = F.col("TotalAmount")
    is_incomplete = F.greatest(
        *(F.isnull(name) for name in ("TotalAmount", *TAX_RATES))
    )
    return (
        current_invoices(messages, "StoreID", "CreatedTime", "TotalAmount", *TAX_RATES)
        .groupBy("StoreID", F.trunc(sale_date(), "month").alias("month_start"))
        .agg(
            F.count("*").alias("invoices"),
            total(F.when(amount > 0, amount)).alias("sold_amount"),
            total(F.when(amount < 0, amount)).alias("returned_amount"),
            *(total(tax).alias(tax) for tax in TAX_RATES),
            F.count_if(is_incomplete).alias("incomplete"),
        )
    )


@command
def store_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each store's monthly sales, returns and taxes for tax filing."""
    return compute_monthly_taxes(read_table(spark, data_dir, "invoice_messages"))


def best_sellers(messages: DataFrame, per_store: int = 5) -> DataFrame:
    """Return each store's top items by revenue, breaking ties by item code."""
    item_paths = (f"{ITEMS}.{name}" for name in ("ItemCode", "ItemQty", "TotalValue"))
    invoices = current_invoices(messages, "StoreID", *item_paths).withColumn(
        "codes", F.col(f"{ITEMS}.ItemCode")
    )
    # Counting only an item's first line on each invoice gives a distinct invoice count without another shuffle.
    is_first_occurrence = F.array_position("codes", F.col("ItemCode")) == F.col(
        "line_no"
    )
    item_totals = (
        invoice_lines(invoices, "line_no")
        .dropna(subset=["StoreID", "ItemCode"])
        .groupBy("StoreID", "ItemCode")
        .agg(
            total("TotalValue").alias("revenue"),
            total("ItemQty").alias("units"),
            F.count_if(is_first_occurrence).alias("invoices"),
        )
    )
    ranked = top(
        item_totals,
        ["StoreID"],
        [round_to_cents("revenue").desc(), "ItemCode"],
        per_store,
    )
    return ranked.select("StoreID", "rank", "ItemCode", "revenue", "units", "invoices")


@command
def store_best_sellers(
    spark: SparkSession, data_dir: str, per_store: int = 5
) -> DataFrame:
    """Return each store's best-selling items by revenue."""
    return best_sellers(read_table(spark, data_dir, "invoice_messages"), per_store)


def compute_daily_trend(messages: DataFrame) -> DataFrame:
    """Compute daily revenue with trend metrics. Windows span calendar days, over one row per store and day."""
    invoices = current_invoices(messages, "StoreID", "CreatedTime", "TotalAmount")
    daily_revenue = (
        invoices.dropna(subset=["StoreID", "CreatedTime"])
        .groupBy("StoreID", sale_date())
        .agg(total("TotalAmount").alias("revenue"))
    )
    day_window = Window.partitionBy("StoreID").orderBy(F.unix_date("sale_date"))
    month_window = Window.partitionBy("StoreID", F.trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    return daily_revenue.select(
        "*",
        (F.sum("revenue").over(day_window.rangeBetween(-6, 0)) / 7).alias("average_7d"),
        F.sum("revenue").over(month_window).alias("month_to_date"),
        F.sum("revenue").over(day_window.rangeBetween(-7, -7)).alias("week_before"),
    )


@command
def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue with its 7-day moving average, month-to-date total and value a week earlier."""
    return compute_daily_trend(read_table(spark, data_dir, "invoice_messages"))
