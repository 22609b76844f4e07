"""Loyalty card analytics: RFM scores, cohort retention, households and distinct customer counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import storage
from millrace.commands import command
from millrace.functions.numbers import floor_div, round_to_cents, total
from millrace.functions.sketches import distinct_sketch
from millrace.functions.times import week_start
from millrace.operators.graphs import connected_components, label_components
from millrace.operators.ranking import with_cumulative_weights
from millrace.plans.invoices.payloads import (
    ADDRESS,
    CARD,
    INVOICE_TOPIC,
    current_invoices,
    decode_valid_invoices,
    sale_date,
)
from millrace.sources.files import read_table, get_table_path
from millrace.sources.topics import read_topic
from millrace.streaming.tables import MergeTable

RFM_SCORE_LEVELS = 5
CARD_SKETCH_SCHEMA = "StoreID string, sale_date date, sketch binary"


def compute_rfm_scores(messages: DataFrame) -> DataFrame:
    """Score each card from 1 to 5 for recency, frequency and spend, based on its exact percentile rank.

    To avoid a global ranking in a single task, `with_cumulative_weights` runs over each metric's distinct values to
    find the minimum value for each score. Cards are then compared against those 15 thresholds.
    """
    invoices = current_invoices(messages, CARD, "CreatedTime", "TotalAmount").dropna(
        subset=[CARD, "CreatedTime"]
    )
    cards = storage.stage(
        invoices.groupBy(CARD).agg(
            F.max("CreatedTime").alias("last_created"),
            F.count("*").alias("invoices"),
            total("TotalAmount").alias("spend"),
        )
    )

    def to_sort_key(long_value: Column, double_value: Column) -> Column:
        """Wrap a metric in a common struct type so that neither longs nor doubles lose precision."""
        return F.struct(
            long_value.cast("long").alias("whole"), double_value.alias("amount")
        )

    metrics = {
        "recency_score": to_sort_key(F.col("last_created"), F.lit(0.0)),
        "frequency_score": to_sort_key(F.col("invoices"), F.lit(0.0)),
        "spend_score": to_sort_key(F.lit(0), round_to_cents("spend")),
    }
    values = cards.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "value")
    )
    cumulative = with_cumulative_weights(
        values.groupBy("measure", "value").agg(F.count("*").alias("weight")),
        ["measure"],
        "value",
    )
    score = 1 + floor_div(RFM_SCORE_LEVELS * F.col("below"), F.col("out_of"))
    thresholds = (
        cumulative.groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def score_metric(metric_index: int, value: Column) -> Column:
        metric_thresholds = (row for row in thresholds if row.measure == metric_index)
        eligible_scores = (
            F.when(value >= to_sort_key(*map(F.lit, row.least)), row.score)
            for row in metric_thresholds
        )
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return cards.withColumns(
        {name: score_metric(index, metrics[name]) for index, name in enumerate(metrics)}
    )


@command
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each loyalty card's recency, frequency and spend relative to all other cards."""
    return compute_rfm_scores(read_table(spark, data_dir, "invoice_messages"))


def compute_cohort_retention(messages: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of cards first seen in the same week. Weeks start on Monday."""
    invoices = current_invoices(messages, CARD, "CreatedTime")
    visits = (
        invoices.select(CARD, week_start(sale_date()).alias("week")).dropna().distinct()
    )
    active_counts = (
        visits.withColumn("cohort_week", F.min("week").over(Window.partitionBy(CARD)))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_cards"))
    )
    # Every card is active in its first week, so the maximum weekly count equals the cohort size.
    cohorts = active_counts.withColumn(
        "cohort_cards", F.max("active_cards").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_cards") / F.col("cohort_cards")
    )


@command
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many cards in each weekly cohort shop again in each later week."""
    return compute_cohort_retention(read_table(spark, data_dir, "invoice_messages"))


def assign_households(messages: DataFrame) -> DataFrame:
    """Assign each card a ``household``: the minimum card in its connected component of shared contact numbers.

    Edges link cards to contact numbers rather than to each other, so a widely shared number adds one edge per card.
    """
    contact_path = f"{ADDRESS}.ContactNumber"
    card_prefix, contact_prefix = "card:", "contact:"
    card = F.concat(F.lit(card_prefix), CARD)
    contact = F.concat(F.lit(contact_prefix), F.nullif(contact_path, F.lit("")))
    invoices = decode_valid_invoices(messages, CARD, contact_path).where(
        F.col(CARD) != ""
    )
    nodes = connected_components(
        invoices.select(card.alias("src"), F.coalesce(contact, card).alias("dst"))
    )
    card_nodes = nodes.where(F.col("node").startswith(card_prefix))
    cards = card_nodes.withColumn("node", F.substr("node", F.lit(len(card_prefix) + 1)))
    return label_components(cards).toDF(CARD, "household", "cards")


@command
def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loyalty cards into households by shared delivery contact numbers."""
    return assign_households(read_table(spark, data_dir, "invoice_messages"))


def _get_sketch_table(spark: SparkSession, output: str) -> MergeTable:
    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("StoreID", "sale_date").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )

    return MergeTable(spark, output, CARD_SKETCH_SCHEMA, merge_sketches)


@command
def write_customer_sketches(
    spark: SparkSession, source: str, output: str, topic: str | None = INVOICE_TOPIC
) -> None:
    """Add the topic's cards to a table with one bounded-size HyperLogLog sketch per store and date.

    New sketches are merged with the stored ones, so overlapping runs are safe and history outlives topic retention.
    """
    fields = ["StoreID", "CreatedTime", CARD]
    sales = decode_valid_invoices(read_topic(spark, source, topic), *fields).dropna(
        subset=fields
    )
    _get_sketch_table(spark, output).write(
        sales.groupBy("StoreID", sale_date()).agg(distinct_sketch(CARD).alias("sketch"))
    )


@command
def read_weekly_customers(spark: SparkSession, output: str) -> DataFrame:
    """Estimate weekly distinct cards per store from the stored sketches. Chain-wide rows have a null `StoreID`."""
    daily_sketches = (
        _get_sketch_table(spark, output)
        .read()
        .withColumn("week_start", week_start("sale_date"))
    )
    return daily_sketches.groupingSets(
        [["week_start", "StoreID"], ["week_start"]], "week_start", "StoreID"
    ).agg(
        F.count("*").alias("store_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cards"),
    )


@command
def store_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per week, for each store and for the whole chain."""
    output = storage.create_work_folder(spark, "customer-sketches")
    write_customer_sketches(
        spark, get_table_path(data_dir, "invoice_messages"), output, topic=None
    )
    return read_weekly_customers(spark, output)
