"""Item price history and market basket analysis."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import storage
from millrace.commands import command
from millrace.operators.cooccurrence import count_pairs
from millrace.plans.invoices.payloads import (
    ITEMS,
    current_invoices,
    invoice_lines,
    sale_date,
)
from millrace.session import get_shuffle_partitions
from millrace.sources.files import read_table


def compute_price_periods(messages: DataFrame) -> DataFrame:
    """Group each item's consecutive selling days into periods with the same list price (the day's most common price).

    Invoice lines are aggregated to one row per item and day before any window function is applied.
    """
    invoices = current_invoices(
        messages, "CreatedTime", f"{ITEMS}.ItemCode", f"{ITEMS}.ItemPrice"
    )
    price_counts = (
        invoice_lines(invoices)
        .dropna()
        .groupBy("ItemCode", sale_date(), "ItemPrice")
        .count()
    )
    daily_prices = price_counts.groupBy("ItemCode", "sale_date").agg(
        F.min_by("ItemPrice", F.struct(-F.col("count"), "ItemPrice")).alias("price")
    )
    item_window = Window.partitionBy("ItemCode").orderBy("sale_date")
    return (
        daily_prices.withColumn(
            "changed", F.col("price") != F.lag("price").over(item_window)
        )
        .withColumn("period", F.count_if("changed").over(item_window))
        .groupBy("ItemCode", "period")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.min("price").alias("price"),
            F.count("*").alias("selling_days"),
        )
        .drop("period")
    )


@command
def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each item's list-price periods from the prices charged."""
    return compute_price_periods(read_table(spark, data_dir, "invoice_messages"))


def _stage_baskets(messages: DataFrame) -> tuple[DataFrame, int]:
    """Stage the distinct item codes of each current invoice, returning the non-empty baskets and their count."""
    item_code_path = f"{ITEMS}.ItemCode"
    baskets = current_invoices(messages, item_code_path).select(
        F.col("InvoiceNumber").alias("basket"),
        F.array_distinct(F.array_compact(item_code_path)).alias("items"),
    )
    return storage.stage_with_count(baskets.where(F.array_size("items") > 0))


def compute_pair_affinity(messages: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for item pairs that co-occur in at least ``min_baskets`` baskets."""
    baskets, basket_count = _stage_baskets(messages)
    confidence = F.col("baskets") / F.col("baskets_a")
    pairs = count_pairs(baskets, min_baskets)
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * basket_count / F.col("baskets_b"),
        }
    )


@command
def item_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find pairs of items that are bought together, with confidence and lift."""
    return compute_pair_affinity(
        read_table(spark, data_dir, "invoice_messages"), min_baskets
    )


def find_frequent_itemsets(
    messages: DataFrame, one_in: int = 200, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets that have a support of at least ``1 / one_in`` and occur in at least ``min_baskets`` baskets."""
    baskets, basket_count = _stage_baskets(messages)
    min_count = max(min_baskets, math.ceil(basket_count / one_in))
    if min_count > basket_count:
        itemsets = baskets.select("items", F.lit(0).cast("long").alias("freq")).limit(0)
    else:
        # FPGrowth uses ceil(minSupport * basket_count); subtract 0.5 so floating-point error can't raise the threshold.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count,
            numPartitions=get_shuffle_partitions(messages.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("item_codes"),
        F.array_size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


@command
def frequent_item_sets(
    spark: SparkSession, data_dir: str, one_in: int = 200, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of any size that are frequently bought together."""
    return find_frequent_itemsets(
        read_table(spark, data_dir, "invoice_messages"), one_in, min_baskets
    )
