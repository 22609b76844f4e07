"""Revenue breakdowns across all stores, by location and by sale dimension."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.commands import command
from millrace.functions.numbers import floor_div, total
from millrace.functions.text import ascii_upper
from millrace.operators.ranking import with_cumulative_weights, contains_rank
from millrace.plans.invoices.payloads import (
    ADDRESS,
    CARD,
    HOME_DELIVERY,
    current_invoices,
)
from millrace.sources.files import read_table

LOCATION_COLUMNS = ("State", "City", "PinCode")
SALE_DIMENSIONS = ("CustomerType", "PaymentMethod", "DeliveryType")


def compute_delivery_rollup(messages: DataFrame) -> DataFrame:
    """Roll up home deliveries by postal code, city, state and grand total.

    ``depth`` distinguishes total rows from rows with a null location.
    """
    location_fields = [f"{ADDRESS}.{name}" for name in LOCATION_COLUMNS]
    return (
        current_invoices(
            messages, "DeliveryType", CARD, "TotalAmount", *location_fields
        )
        .where(F.col("DeliveryType") == HOME_DELIVERY)
        .select(*location_fields, CARD, "TotalAmount")
        .rollup(*LOCATION_COLUMNS)
        .agg(
            (len(LOCATION_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("invoices"),
            F.count_distinct(CARD).alias("cards"),
            total("TotalAmount").alias("revenue"),
        )
        .select("depth", *LOCATION_COLUMNS, "invoices", "cards", "revenue")
    )


@command
def delivery_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up home-delivery revenue from postal code to city, state and grand total."""
    return compute_delivery_rollup(read_table(spark, data_dir, "invoice_messages"))


def compute_payment_mix(messages: DataFrame) -> DataFrame:
    """Compute invoice count, revenue and exact median amount for every subset of `SALE_DIMENSIONS`, ignoring case.

    ``rolled_up`` is a bitmask of the dimensions omitted from the grouping set. Spark's built-in ``median`` would
    collect all amounts for the grand total in one task, so the middle ranks are found with `with_cumulative_weights`.
    """
    dimensions = [ascii_upper(name).alias(name) for name in SALE_DIMENSIONS]
    amount_counts = (
        current_invoices(messages, *SALE_DIMENSIONS, "TotalAmount")
        .groupBy("TotalAmount", *dimensions)
        .count()
    )
    subsets = (
        subset
        for size in range(len(SALE_DIMENSIONS) + 1)
        for subset in itertools.combinations(SALE_DIMENSIONS, size)
    )
    cube_counts = amount_counts.groupingSets(
        [["TotalAmount", *subset] for subset in subsets],
        "TotalAmount",
        *SALE_DIMENSIONS,
    ).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("invoices"),
    )
    group_keys = ["rolled_up", *SALE_DIMENSIONS]
    amount = F.col("TotalAmount")
    weighted = cube_counts.withColumn(
        "weight", F.when(amount.isNull(), 0).otherwise(F.col("invoices"))
    )
    lower_median, upper_median = (
        F.max(F.when(contains_rank(floor_div(F.col("out_of") + offset, 2)), amount))
        for offset in (1, 2)
    )
    return (
        with_cumulative_weights(weighted, group_keys, "TotalAmount")
        .groupBy(*group_keys)
        .agg(
            F.sum("invoices").alias("invoices"),
            total(amount * F.col("weight")).alias("revenue"),
            ((lower_median + upper_median) / 2).alias("median_amount"),
        )
    )


@command
def payment_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice counts and amounts for every combination of customer type, payment method and delivery type."""
    return compute_payment_mix(read_table(spark, data_dir, "invoice_messages"))
