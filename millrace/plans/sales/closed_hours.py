"""Hourly revenue windows, finalized by per-partition watermarks.

Spark's watermark is global and advances only between micro-batches, so which records it drops depends on batch
boundaries. Here each partition has its own watermark, updated on every message, so the result is deterministic.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace import schemas, storage
from millrace.commands import command
from millrace.functions.numbers import floor_div, coalesce_zero
from millrace.functions.times import HOUR, from_epoch_millis
from millrace.operators.windows import max_before, apply_blocked_window
from millrace.plans.invoices.payloads import INVOICE_TOPIC, decode_valid_invoices
from millrace.sources.files import get_table_path
from millrace.sources.topics import (
    OFFSET_BLOCK_BITS,
    POSITION_COLUMNS,
    get_offset_ranges,
    stream_topic,
)
from millrace.streaming.listed_tables import SnapshotTable
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import for_each_batch
from millrace.streaming.tables import AppendTable

HOUR_MILLIS = HOUR // 1000
# Hours are counted from the epoch. A partition's watermark is stored as `first_open`, its earliest open hour.
HOURLY_SALES_SCHEMA = schemas.record(
    hour=schemas.LONG,
    StoreID=schemas.STRING,
    invoices=schemas.LONG,
    revenue=schemas.DOUBLE,
)
WATERMARK_SCHEMA = "msg_partition bigint, first_open bigint"


class _Books(NamedTuple):
    dropped: AppendTable
    closed: AppendTable
    open: SnapshotTable
    watermarks: SnapshotTable

    @classmethod
    def at(cls, spark: SparkSession, output: str) -> "_Books":
        return cls(
            AppendTable(
                spark,
                f"{output}/dropped",
                StructType([*HOURLY_SALES_SCHEMA, *schemas.MESSAGES]),
            ),
            AppendTable(spark, f"{output}/closed", HOURLY_SALES_SCHEMA),
            SnapshotTable(spark, f"{output}/open", HOURLY_SALES_SCHEMA),
            SnapshotTable(spark, f"{output}/watermarks", WATERMARK_SCHEMA),
        )

    def enter(
        self,
        sales: DataFrame,
        partitions: DataFrame,
        batch_id: int,
        stage: storage.Stage,
    ) -> None:
        """Process a micro-batch. Each table is written after the tables derived from it, so replays are safe."""
        hour = F.col("hour")
        sales = stage(sales)
        stored_watermarks = self.watermarks.read()

        def get_global_watermark(watermarks: DataFrame) -> int:
            return watermarks.agg(
                F.coalesce(F.min("first_open"), F.lit(-(2**63)))
            ).first()[0]

        # A new partition starts at the global watermark, so it can't reopen a closed hour.
        all_partitions = partitions.union(sales.select("msg_partition"))
        start_watermarks = stage(
            _get_max_watermarks(
                stored_watermarks.union(
                    all_partitions.withColumn(
                        "first_open", F.lit(get_global_watermark(stored_watermarks))
                    )
                )
            )
        )
        end_watermarks = stage(
            _get_max_watermarks(
                start_watermarks.union(sales.select(*start_watermarks.columns))
            )
        )
        projected_sales = sales.select(
            *POSITION_COLUMNS, "first_open", *HOURLY_SALES_SCHEMA.names
        )
        seeded_sales = projected_sales.unionByName(
            start_watermarks.withColumn("msg_offset", F.lit(-1)),
            allowMissingColumns=True,
        )
        offset_block = F.shiftright("msg_offset", OFFSET_BLOCK_BITS)
        flagged_sales = apply_blocked_window(
            seeded_sales,
            ["msg_partition"],
            ["msg_offset"],
            offset_block,
            reached=max_before("first_open"),
        )
        flagged_sales = stage(
            flagged_sales.where(hour.isNotNull()).withColumn(
                "is_late", hour < F.col("reached")
            )
        )

        on_time_sales = (
            flagged_sales.where("NOT is_late")
            .select(*HOURLY_SALES_SCHEMA.names)
            .union(self.open.read())
        )
        hourly_totals = stage(
            on_time_sales.groupBy(hour, "StoreID").agg(
                *(F.sum(name).alias(name) for name in ("invoices", "revenue"))
            )
        )
        is_closed = hour < get_global_watermark(end_watermarks)
        self.dropped.write(
            sales.join(
                flagged_sales.where("is_late"), list(POSITION_COLUMNS), "left_semi"
            ),
            batch_id,
        )
        self.closed.write(hourly_totals.where(is_closed), batch_id)
        self.open.write(hourly_totals.where(~is_closed), batch_id)
        self.watermarks.write(end_watermarks, batch_id)


def _get_max_watermarks(watermarks: DataFrame) -> DataFrame:
    return watermarks.groupBy("msg_partition").agg(
        F.max("first_open").alias("first_open")
    )


def extract_sales_with_watermarks(messages: DataFrame, wait_minutes: int) -> DataFrame:
    """Decode invoices that have an event time, adding `HOURLY_SALES_SCHEMA` columns and a ``first_open`` watermark."""
    event_time = F.col("CreatedTime")
    hour = floor_div(event_time, HOUR_MILLIS)
    watermark_delta_millis = (
        F.pmod(event_time, F.lit(HOUR_MILLIS)) - wait_minutes * 60_000
    )
    invoices = decode_valid_invoices(
        messages, "CreatedTime", "StoreID", "TotalAmount"
    ).where(event_time.isNotNull())
    sale_columns = {
        "hour": hour,
        "invoices": F.lit(1).cast("long"),
        "revenue": coalesce_zero("TotalAmount"),
    }
    return invoices.withColumns(
        sale_columns
        | {"first_open": hour + floor_div(watermark_delta_millis, HOUR_MILLIS)}
    )


@command
def start_hour_closing(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    *,
    topic: str | None = INVOICE_TOPIC,
    wait_minutes: int = 60,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Finalize each store's hourly revenue once all partitions are `wait_minutes` past the end of the hour.

    A message for an hour behind its partition's watermark is dropped from the totals and written in full to a
    separate table.
    """
    tables = _Books.at(spark, output)
    partition_ids = [
        offset_range.msg_partition
        for offset_range in get_offset_ranges(spark, source, topic)
    ]
    partitions = spark.range(1).select(
        F.explode(F.lit(partition_ids).cast("array<long>")).alias("msg_partition")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch(spark) as stage:
            tables.enter(batch_df, partitions, batch_id, stage)

    sales = extract_sales_with_watermarks(
        stream_topic(spark, source, topic, batch_size=batch_size), wait_minutes
    )
    return for_each_batch(
        sales, process_batch, Run("hour_closing", checkpoint, trigger), outputs=[output]
    )


@command
def read_closed_hours(spark: SparkSession, output: str) -> DataFrame:
    """Read the closed hours, open hours and dropped late messages."""
    tables = _Books.at(spark, output)
    result_df = tables.dropped.read().withColumn("status", F.lit("dropped"))
    for status, table in (("closed", tables.closed), ("open", tables.open)):
        result_df = result_df.unionByName(
            table.read().withColumn("status", F.lit(status)), allowMissingColumns=True
        )
    window_start = from_epoch_millis(F.try_multiply("hour", F.lit(HOUR_MILLIS))).alias(
        "window_start"
    )
    return result_df.select(
        window_start, "StoreID", "status", *POSITION_COLUMNS, "invoices", "revenue"
    )


@command
def store_revenue_closed_hours(
    spark: SparkSession, data_dir: str, wait_minutes: int = 60
) -> DataFrame:
    """Return each store's revenue for closed and open hours, along with the invoices dropped as late."""
    source = get_table_path(data_dir, "invoice_messages")
    return read_closed_hours(
        spark,
        drain(start_hour_closing, spark, source, topic=None, wait_minutes=wait_minutes),
    )
