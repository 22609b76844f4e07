"""Flow exporter analytics: deduplication, outages, record loss, bandwidth and traffic spikes."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.functions.numbers import (
    bitmap,
    bitmap_bucket,
    floor_div,
    coalesce_zero,
    total,
)
from millrace.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    parse_flow_time,
    time_bucket_index,
)
from millrace.operators.hot_keys import has_hot_key
from millrace.operators.windows import previous_row, apply_blocked_window
from millrace.plans.flows.records import (
    EXPORTER_COLUMN,
    HOST_PAIR_COLUMNS,
    deduplicate_records,
    protocol,
    stream_spool,
    with_parsed_timestamps,
)
from millrace.session import get_shuffle_partitions
from millrace.sources.files import read_table, get_table_path
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_table
from millrace.streaming.tables import UpdateTable

ENDPOINT_COLUMNS = (*HOST_PAIR_COLUMNS, "port_src", "port_dst")

MAX_HEARTBEAT_GAP = 15 * MINUTE
HEARTBEAT_SCHEMA = f"{EXPORTER_COLUMN} string, slot bigint, first_arrival timestamp, last_arrival timestamp"

# Sequence numbers further apart than this mean that the counter wrapped or restarted.
SEQUENCE_JUMP_THRESHOLD = 1_000_000

BILLING_SLOT = 5 * MINUTE
SLOTS_PER_DAY = DAY // BILLING_SLOT
UNBILLED_SLOTS = SLOTS_PER_DAY - math.ceil(0.95 * SLOTS_PER_DAY)

BASELINE_HOURS = 12
SPIKE_FACTOR = 5


def _merge_flow_records(records: DataFrame, exporter_count: Column) -> DataFrame:
    flow_key = ["start", *ENDPOINT_COLUMNS, "ip_proto"]
    fallback_key = F.when(
        F.greatest(*map(F.isnull, flow_key)), F.col("record_id")
    ).alias("alone")
    record_priority = F.struct(
        "bytes",
        F.bitwise_not("record_id").alias("earliness"),
        "record_id",
        EXPORTER_COLUMN,
    )
    # Count distinct record IDs with a bitmap to avoid a separate deduplication shuffle.
    partial_aggs = records.groupBy(
        *flow_key, fallback_key, EXPORTER_COLUMN, bitmap_bucket("record_id")
    ).agg(
        F.max(record_priority).alias("kept"),
        F.bit_count(bitmap(F.col("record_id"))).alias("records"),
    )
    flows = partial_aggs.groupBy(*flow_key, "alone").agg(
        F.max("kept").alias("kept"),
        F.sum("records").alias("records"),
        exporter_count.cast("long").alias("exporters"),
    )
    return flows.select(
        "kept.record_id",
        f"kept.{EXPORTER_COLUMN}",
        "kept.bytes",
        "records",
        "exporters",
    )


def merge_duplicate_flows(records: DataFrame) -> DataFrame:
    """Return the record with the most bytes for each flow, with distinct ``records`` and ``exporters`` counts.

    The flow key is the start time, addresses, ports and protocol. A record with a null in any of these is treated as
    a separate flow.

    Duplicates are rare, so records are shuffled once by endpoint, without pre-aggregation. Hot endpoint keys would
    skew that shuffle, so their records are partially aggregated across all tasks, at the cost of a second shuffle.
    """
    start = parse_flow_time(F.col("timestamp_start")).alias("start")
    flows = records.select(
        "record_id", EXPORTER_COLUMN, "bytes", start, *ENDPOINT_COLUMNS, protocol()
    )
    is_hot = has_hot_key(flows, ENDPOINT_COLUMNS)
    # count_distinct uses less memory than collect_set, but adds a shuffle unless a flow's rows are already co-located.
    non_skewed = _merge_flow_records(
        flows.where(~is_hot).repartition(*ENDPOINT_COLUMNS),
        F.count_distinct(EXPORTER_COLUMN),
    )
    return non_skewed.unionByName(
        _merge_flow_records(flows.where(is_hot), F.size(F.collect_set(EXPORTER_COLUMN)))
    )


@command
def flow_exporter_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flows that were redelivered or reported by multiple exporters."""
    return merge_duplicate_flows(read_table(spark, data_dir, "flow_records"))


def compute_heartbeats(records: DataFrame) -> DataFrame:
    """Return each exporter's first and last arrival per 15-minute slot. A slot is too short to contain an outage."""
    arrivals = with_parsed_timestamps(records.dropna(subset=EXPORTER_COLUMN), "arrival")
    return arrivals.groupBy(
        EXPORTER_COLUMN, time_bucket_index("arrival", MAX_HEARTBEAT_GAP).alias("slot")
    ).agg(
        F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival")
    )


def detect_heartbeat_gaps(heartbeats: DataFrame) -> DataFrame:
    """Return gaps longer than 15 minutes. Ongoing gaps are measured up to the latest arrival across all exporters."""
    latest_arrival = heartbeats.agg(F.max("last_arrival")).scalar()
    gaps = heartbeats.select(
        EXPORTER_COLUMN,
        F.col("last_arrival").alias("silent_from"),
        F.lead("first_arrival")
        .over(Window.partitionBy(EXPORTER_COLUMN).orderBy("slot"))
        .alias("resumed_at"),
    )
    gap_durations = gaps.withColumn(
        "silent_us",
        micros_between("silent_from", F.coalesce("resumed_at", latest_arrival)),
    )
    return gap_durations.where(F.col("silent_us") > MAX_HEARTBEAT_GAP)


def _get_heartbeat_table(spark: SparkSession, output: str) -> UpdateTable:
    return UpdateTable(spark, output, HEARTBEAT_SCHEMA, [EXPORTER_COLUMN, "slot"])


@command
def start_exporter_watch(
    spark: SparkSession,
    spool: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Start a stream that tracks exporter heartbeats. A late record shortens or closes the gap it falls in."""
    heartbeats = compute_heartbeats(stream_spool(spark, spool, batch_size))
    return write_to_table(
        heartbeats,
        _get_heartbeat_table(spark, output),
        Run("exporter_watch", checkpoint, trigger),
        "update",
    )


@command
def read_exporter_silences(spark: SparkSession, output: str) -> DataFrame:
    """Read the heartbeat gaps detected so far. Ongoing gaps have a null `resumed_at`."""
    return detect_heartbeat_gaps(_get_heartbeat_table(spark, output).read())


@command
def exporter_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when exporters stopped sending for more than 15 minutes and when they resumed."""
    return read_exporter_silences(
        spark,
        drain(start_exporter_watch, spark, get_table_path(data_dir, "flow_records")),
    )


def count_missing_sequence_numbers(records: DataFrame) -> DataFrame:
    """Count received and missing sequence numbers per exporter and collector.

    Sequence numbers are packed into 64-bit bitmaps before the shuffle, which also deduplicates them. Gaps within a
    bitmap are counted from its bits, so only the bitmaps need sorting.
    """
    group_keys = [EXPORTER_COLUMN, "writer_id"]
    seqno = F.col("export_proto_seqno")
    bitmaps = (
        records.select(*group_keys, seqno)
        .dropna()
        .groupBy(*group_keys, bitmap_bucket(seqno).alias("bitmap_no"))
        .agg(
            bitmap(seqno).alias("bits"),
            F.min(seqno).alias("low"),
            F.max(seqno).alias("high"),
        )
    )
    ordered = apply_blocked_window(
        bitmaps,
        group_keys,
        ["bitmap_no"],
        F.shiftright("bitmap_no", 14),
        before=previous_row("high"),
    )

    bits = F.col("bits")
    low = F.col("low")
    high = F.col("high")
    run_count = F.bit_count(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))))
    seqno_delta = low.cast("decimal(20,0)") - F.col("before.high")
    missing_before = F.when(
        seqno_delta.between(2, SEQUENCE_JUMP_THRESHOLD), seqno_delta - 1
    ).cast("long")
    loss_stats = ordered.groupBy(*group_keys).agg(
        F.sum(F.bit_count(bits)).alias("received"),
        (F.sum(run_count - 1) + F.count(missing_before)).alias("gaps"),
        F.count_if(seqno_delta > SEQUENCE_JUMP_THRESHOLD).alias("jumps"),
        (F.sum(high - low + 1 - F.bit_count(bits)) + total(missing_before)).alias(
            "missing"
        ),
    )
    return loss_stats.withColumn("loss_rate", F.expr("missing / (missing + received)"))


@command
def exporter_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flow records lost between each exporter and collector, based on sequence number gaps."""
    return count_missing_sequence_numbers(read_table(spark, data_dir, "flow_records"))


def _allocate_bytes_to_slots(records: DataFrame) -> DataFrame:
    """Return each exporter's bytes per five-minute slot, prorating each flow by its overlap with the slot.

    Flows with the same first and last slot are pre-aggregated into spans, so only the spans are exploded into slots.
    Repartitioning by exporter and day distributes long spans across tasks.
    """
    valid_records = with_parsed_timestamps(
        records.where(F.isnotnull(EXPORTER_COLUMN) & (F.col("bytes") > 0)),
        "start",
        "end",
    )
    flows = deduplicate_records(
        valid_records.where(F.col("end") >= F.col("start")),
        EXPORTER_COLUMN,
        "start",
        "end",
        "bytes",
    )
    # Treat a zero-duration flow as lasting one microsecond, so all its bytes go to its start slot.
    start = F.unix_micros("start")
    end = F.greatest(F.unix_micros("end"), start + 1)

    def sum_prorated_bytes(slot: Column) -> Column:
        overlap = F.least(end, (slot + 1) * BILLING_SLOT) - F.greatest(
            start, slot * BILLING_SLOT
        )
        return F.sum(F.col("bytes") * (overlap / (end - start)))

    first = F.col("first")
    last = F.col("last")
    day = F.col("day")
    slot = F.col("slot")
    spans = (
        flows.withColumns(
            {
                "first": floor_div(start, BILLING_SLOT),
                "last": floor_div(end - 1, BILLING_SLOT),
            }
        )
        .groupBy(EXPORTER_COLUMN, first, last)
        .agg(
            sum_prorated_bytes(first).alias("head"),
            sum_prorated_bytes(first + 1).alias("body"),
            sum_prorated_bytes(last).alias("tail"),
        )
    )
    days = F.sequence(floor_div(first, SLOTS_PER_DAY), floor_div(last, SLOTS_PER_DAY))
    slots = F.sequence(
        F.greatest(first, day * SLOTS_PER_DAY),
        F.least(last, (day + 1) * SLOTS_PER_DAY - 1),
    )
    slot_bytes = (
        F.when(slot == first, F.col("head"))
        .when(slot == last, F.col("tail"))
        .otherwise(F.col("body"))
    )
    daily_spans = spans.withColumn("day", F.explode(days)).repartition(
        get_shuffle_partitions(records.sparkSession), EXPORTER_COLUMN, day
    )
    return (
        daily_spans.withColumn("slot", F.explode(slots))
        .groupBy(EXPORTER_COLUMN, day, slot)
        .agg(F.sum(slot_bytes).alias("bytes"))
    )


def compute_billing_rates(records: DataFrame) -> DataFrame:
    """Return each exporter's daily bytes, with the 95th percentile and peak of the day's 288 five-minute rates."""
    rates = F.sort_array(
        F.collect_list(F.col("bytes") * 8 / (BILLING_SLOT // SECOND)), asc=False
    )
    daily_rates = (
        _allocate_bytes_to_slots(records)
        .groupBy(EXPORTER_COLUMN, "day")
        .agg(F.sum("bytes").alias("bytes"), rates.alias("rates"))
    )
    return daily_rates.select(
        EXPORTER_COLUMN,
        F.date_from_unix_date(F.col("day").cast("int")).alias("flow_date"),
        "bytes",
        coalesce_zero(F.get("rates", UNBILLED_SLOTS)).alias("p95_bps"),
        F.get("rates", 0).alias("peak_bps"),
    )


@command
def exporter_billing_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exporter's daily 95th-percentile and peak bandwidth, as used for transit billing."""
    return compute_billing_rates(read_table(spark, data_dir, "flow_records"))


def detect_traffic_spikes(records: DataFrame) -> DataFrame:
    """Return the hours above five times an exporter's trailing 12-hour average. Requires 12 hours of history."""
    flows = deduplicate_records(
        with_parsed_timestamps(records.dropna(subset=EXPORTER_COLUMN), "end"),
        EXPORTER_COLUMN,
        "end",
        "bytes",
    )
    hourly = flows.groupBy(
        EXPORTER_COLUMN, time_bucket_index("end", HOUR).alias("hour")
    ).agg(total("bytes").alias("bytes"))
    exporter_window = Window.partitionBy(EXPORTER_COLUMN).orderBy("hour")
    decimal_bytes = F.col("bytes").cast("decimal(20,0)")
    with_history = hourly.select(
        "*",
        (F.col("hour") - F.min("hour").over(exporter_window)).alias("age"),
        F.sum(decimal_bytes)
        .over(exporter_window.rangeBetween(-BASELINE_HOURS, -1))
        .alias("recent"),
    )
    trailing_bytes = F.col("recent")
    is_spike = (
        (F.col("age") >= BASELINE_HOURS)
        & (trailing_bytes > 0)
        & (decimal_bytes * BASELINE_HOURS > trailing_bytes * SPIKE_FACTOR)
    )
    baseline = trailing_bytes.cast("double") / BASELINE_HOURS
    return with_history.where(is_spike).select(
        EXPORTER_COLUMN,
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
        "bytes",
        baseline.alias("baseline"),
        (F.col("bytes") / baseline).alias("ratio"),
    )


@command
def exporter_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an exporter carried more than five times its recent average traffic."""
    return detect_traffic_spikes(read_table(spark, data_dir, "flow_records"))
