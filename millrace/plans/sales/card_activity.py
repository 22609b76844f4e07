"""Stateful streaming jobs for loyalty cards: running spend and cross-store velocity alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas
from millrace.commands import command
from millrace.functions.numbers import floor_div, coalesce_zero
from millrace.operators.nested import prune_schema, with_evaluated
from millrace.operators.ranking import get_latest_records
from millrace.plans.invoices.payloads import CARD, INVOICE_TOPIC, decode_valid_invoices
from millrace.session import changed_settings
from millrace.sources.files import get_table_path
from millrace.sources.topics import SEND_ORDER, stream_topic
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_table
from millrace.streaming.tables import AppendTable, UpdateTable

CHARGE_FIELDS = (CARD, "InvoiceNumber", "CreatedTime", "TotalAmount")
CARD_SPEND_SCHEMA = f"{CARD} string, invoices bigint, spend double, first_created bigint, last_created bigint"
BUCKETS_PER_CARD = 16
# Spark's correctness check rejects chained aggregations in update mode. They are safe here because each one keeps
# only the latest update.
_CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

CARD_TRANSACTION_SCHEMA = prune_schema(
    schemas.INVOICE, (CARD, "InvoiceNumber", "StoreID", "CreatedTime")
)
VELOCITY_WINDOW_MILLIS = 10 * 60 * 1000


def _get_spend_table(spark: SparkSession, output: str) -> UpdateTable:
    return UpdateTable(spark, output, CARD_SPEND_SCHEMA, [CARD])


def _build_total_columns(
    invoice_count: Column, amounts_col: str, first_times_col: str, last_times_col: str
) -> list[Column]:
    return [
        invoice_count.cast("long").alias("invoices"),
        _array_sum(amounts_col, "double").alias("spend"),
        F.array_min(first_times_col).alias("first_created"),
        F.array_max(last_times_col).alias("last_created"),
    ]


def _array_sum(array_col: str, data_type: str) -> Column:
    return F.aggregate(
        array_col,
        F.lit(0).cast(data_type),
        lambda acc, value: acc + coalesce_zero(value),
    )


def aggregate_card_spend(
    charges: DataFrame, ledgers_per_card: int = BUCKETS_PER_CARD
) -> DataFrame:
    """Compute each card's totals over the latest version of each of its invoices.

    An amendment replaces an invoice's amount and time, which can't be retracted from a running total. Each card's
    invoices are therefore kept in state, hashed into `ledgers_per_card` buckets. When streaming, a micro-batch
    recomputes only the buckets it updates, then the affected cards' totals from each bucket's latest subtotals.
    """
    bucket = F.pmod(F.xxhash64("InvoiceNumber"), F.lit(ledgers_per_card)).alias(
        "ledger"
    )
    entries = F.sort_array(
        F.collect_set(
            F.struct("InvoiceNumber", *SEND_ORDER, "CreatedTime", "TotalAmount")
        )
    )
    buckets = (
        get_latest_records(charges, [CARD, "InvoiceNumber"], SEND_ORDER)
        .groupBy(CARD, bucket)
        .agg(entries.alias("entries"))
    )

    def is_latest_version(entry: Column, index: Column) -> Column:
        return ~entry.InvoiceNumber.eqNullSafe(
            F.get("entries", index + 1).InvoiceNumber
        )

    subtotals = _build_total_columns(
        F.size("current"),
        "current.TotalAmount",
        "current.CreatedTime",
        "current.CreatedTime",
    )
    # Buckets only grow, so the entry count serves as a revision number that identifies the latest subtotals.
    bucket_totals = buckets.withColumn(
        "current", F.filter("entries", is_latest_version)
    ).select(
        CARD,
        "ledger",
        F.struct(F.size("entries").alias("revision"), *subtotals).alias("totals"),
    )
    latest_totals = (
        F.max(F.when(F.col("ledger") == bucket_id, F.col("totals")))
        for bucket_id in range(ledgers_per_card)
    )
    cards = bucket_totals.groupBy(CARD).agg(F.array(*latest_totals).alias("parts"))
    invoice_count = _array_sum("parts.invoices", "long")
    return cards.select(
        CARD,
        *_build_total_columns(
            invoice_count, "parts.spend", "parts.first_created", "parts.last_created"
        ),
    )


@command
def start_running_spend(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    ledgers_per_card: int = BUCKETS_PER_CARD,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Maintain each card's spend in Spark's state store, and write the cards updated by each micro-batch.

    To handle high-volume cards, state is split into `ledgers_per_card` buckets per card. This value must stay the same
    for the lifetime of the checkpoint.
    """
    invoices = decode_valid_invoices(
        stream_topic(spark, source, topic, batch_size=batch_size), *CHARGE_FIELDS
    )
    charges = invoices.dropna(subset=[CARD, "InvoiceNumber"]).select(
        *CHARGE_FIELDS, *SEND_ORDER
    )
    card_spend = aggregate_card_spend(charges, ledgers_per_card)
    run_config = Run("running_spend", checkpoint, trigger)
    with changed_settings(spark, _CHAINED_AGGREGATION_SETTINGS):
        return write_to_table(
            card_spend, _get_spend_table(spark, output), run_config, "update"
        )


@command
def read_running_spend(spark: SparkSession, output: str) -> DataFrame:
    """Read each card's running spend."""
    return _get_spend_table(spark, output).read()


@command
def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loyalty card's spend, with amended invoices replacing their earlier versions."""
    output = drain(
        start_running_spend,
        spark,
        get_table_path(data_dir, "invoice_messages"),
        topic=None,
    )
    return read_running_spend(spark, output)


def _is_in_slot(use: Column) -> Column:
    return floor_div(use.CreatedTime, VELOCITY_WINDOW_MILLIS) == F.col("slot")


def _get_boundary_transactions(transactions: Column) -> Column:
    """Return one transaction for each of the previous slot's last two stores and the current slot's first two.

    The input array must be sorted by time.
    """

    def take_first_two_stores(ordered: Column) -> list[Column]:
        second_store_position = F.array_position(
            ordered.StoreID, F.get(F.array_distinct(ordered.StoreID), 1)
        )
        return [
            F.get(ordered, 0),
            F.get(ordered, second_store_position.cast("int") - 1),
        ]

    previous_slot_desc = F.reverse(
        F.filter(transactions, lambda use: ~_is_in_slot(use))
    )
    return F.array(
        *take_first_two_stores(previous_slot_desc),
        *take_first_two_stores(F.filter(transactions, _is_in_slot)),
    )


def _filter_velocity_violations(transactions_col: str, boundary_col: str) -> Column:
    def is_violation(use: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            return (other.StoreID != use.StoreID) & (
                use.CreatedTime - other.CreatedTime
            ).between(0, VELOCITY_WINDOW_MILLIS)

        return _is_in_slot(use) & F.exists(boundary_col, conflicts_with)

    return F.filter(transactions_col, is_violation)


def detect_new_velocity_violations(transactions: DataFrame) -> DataFrame:
    """Emit, once each, the transactions made at most ten minutes after the same card was used in another store.

    To avoid a self-join, transactions are bucketed into ten-minute slots. Each one only needs to be compared with the
    earliest other-store transaction in its slot and the latest in the previous slot, so at most four boundary
    transactions are checked. The state per card and slot holds both slots' transactions, tagged with the micro-batch
    they arrived in. Each micro-batch emits only the violations that did not exist before its transactions were added.
    """
    slot = floor_div(F.col("CreatedTime"), VELOCITY_WINDOW_MILLIS)
    batch_time = F.current_timestamp()
    transaction = F.struct("CreatedTime", "StoreID", "InvoiceNumber").alias("use")
    events = transactions.select(
        CARD,
        F.explode(F.array(slot, slot + 1)).alias("slot"),
        transaction,
        batch_time.alias("batch"),
    )
    slots = events.groupBy(CARD, "slot").agg(
        F.sort_array(F.collect_set(F.struct("use", "batch"))).alias("seen")
    )
    prior_events = F.filter("seen", lambda event: event.batch != batch_time)
    slots = slots.where(F.size("seen") > 1).withColumns(
        {"now": F.col("seen.use"), "before": prior_events.use}
    )
    slots = with_evaluated(
        slots,
        "witnesses",
        F.struct(
            *(
                _get_boundary_transactions(F.col(snapshot)).alias(snapshot)
                for snapshot in ("now", "before")
            )
        ),
    )
    return slots.select(
        CARD,
        F.inline(
            F.array_except(
                *(
                    _filter_velocity_violations(snapshot, f"witnesses.{snapshot}")
                    for snapshot in ("now", "before")
                )
            )
        ),
    )


@command
def start_velocity_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Append one alert for each transaction made within ten minutes after the card was used in another store.

    A late-arriving invoice can trigger an alert for an arbitrarily old transaction, so state is never evicted.
    """
    invoices = decode_valid_invoices(
        stream_topic(spark, source, topic, batch_size=batch_size),
        *CARD_TRANSACTION_SCHEMA.names,
    )
    alerts = detect_new_velocity_violations(
        invoices.select(*CARD_TRANSACTION_SCHEMA.names).dropna()
    )
    return write_to_table(
        alerts,
        AppendTable(spark, output, CARD_TRANSACTION_SCHEMA),
        Run("velocity_alerts", checkpoint, trigger),
        "update",
    )


@command
def read_velocity_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the velocity alerts written so far."""
    return AppendTable(spark, output, CARD_TRANSACTION_SCHEMA).read()


@command
def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made within ten minutes after the same loyalty card was used in another store."""
    output = drain(
        start_velocity_alerts,
        spark,
        get_table_path(data_dir, "invoice_messages"),
        topic=None,
    )
    return read_velocity_alerts(spark, output)
