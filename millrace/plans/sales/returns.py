"""Match returned items to their original purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.commands import command
from millrace.operators.windows import (
    RANGE_BLOCK,
    max_before,
    apply_blocked_window,
    with_range_blocks,
)
from millrace.plans.invoices.payloads import (
    CARD,
    ITEMS,
    current_invoices,
    invoice_lines,
)
from millrace.sources.files import read_table

LINE_COLUMNS = (
    "InvoiceNumber",
    "line_no",
    CARD,
    "CreatedTime",
    "ItemCode",
    "ItemQty",
    "ItemPrice",
)
PURCHASE_COLUMN_MAP = {
    "bought_invoice": "InvoiceNumber",
    "bought_line": "line_no",
    "bought_time": "CreatedTime",
    "bought_qty": "ItemQty",
    "bought_price": "ItemPrice",
}


def match_returns(messages: DataFrame) -> DataFrame:
    """Match each negative-quantity line to the same card's latest earlier purchase of the item, or to nulls if none.

    This as-of join avoids generating candidate pairs: returns and purchases are unioned and ordered by time per card
    and item, and a running maximum forward-fills the latest purchase. Skewed keys are split into range blocks.
    """
    item_paths = (f"{ITEMS}.{name}" for name in ("ItemCode", "ItemQty", "ItemPrice"))
    lines = storage.stage(
        invoice_lines(
            current_invoices(messages, CARD, "CreatedTime", *item_paths), "line_no"
        )
    )
    join_keys = [CARD, "ItemCode"]
    quantity = F.col("ItemQty")
    is_matchable = (
        F.isnotnull(CARD) & F.isnotnull("ItemCode") & F.isnotnull("CreatedTime")
    )
    returns = lines.where(quantity < 0)
    purchases = lines.where(quantity > 0).join(
        storage.stage(returns.select(*join_keys).distinct()), join_keys, "left_semi"
    )

    # On timestamp ties, returns sort first (negative quantity), so they never match a simultaneous purchase.
    sort_keys = ["CreatedTime", "ItemQty", "InvoiceNumber", "line_no"]
    purchase = F.when(
        quantity > 0,
        F.struct("CreatedTime", "InvoiceNumber", "line_no", "ItemQty", "ItemPrice"),
    )
    events = (
        returns.unionByName(purchases)
        .where(is_matchable)
        .withColumn("purchase", purchase)
    )
    blocked_events = with_range_blocks(events, join_keys + sort_keys)
    with_last_purchase = apply_blocked_window(
        blocked_events, join_keys, sort_keys, RANGE_BLOCK, last=max_before("purchase")
    )
    matched = with_last_purchase.where(quantity < 0).select(
        *LINE_COLUMNS,
        *(
            F.col("last")[field].alias(name)
            for name, field in PURCHASE_COLUMN_MAP.items()
        ),
    )
    return matched.unionByName(returns.where(~is_matchable), allowMissingColumns=True)


@command
def return_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned item to its original purchase, if there is one."""
    return match_returns(read_table(spark, data_dir, "invoice_messages"))
