"""Approximate traffic statistics from bounded-size sketches, where exact results would need to store every address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.commands import command
from millrace.functions.sketches import distinct_sketch
from millrace.functions.times import HOUR, time_bucket_start
from millrace.plans.flows.records import (
    EXPORTER_COLUMN,
    HOST_PAIR_COLUMNS,
    protocol,
    stream_spool,
    with_parsed_timestamps,
)
from millrace.sources.files import read_table, get_table_path
from millrace.streaming.heavy_hitters import HeavyHitters
from millrace.streaming.horizons import with_horizon
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import write_to_table
from millrace.streaming.tables import UpdateTable

HOURLY_SOURCES_SCHEMA = (
    "hour_start timestamp, records bigint, sources bigint, host_pairs bigint"
)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def estimate_hourly_sources(
    records: DataFrame, horizon: str | None = None
) -> DataFrame:
    """Count records and estimate distinct sources and directed host pairs, grouped by the hour each flow ended."""
    flows = with_parsed_timestamps(
        records.dropna(subset=HOST_PAIR_COLUMNS), "end"
    ).withColumn("hour_start", time_bucket_start("end", HOUR))
    hourly_groups = with_horizon(flows, "hour_start", horizon).groupBy("hour_start")
    return hourly_groups.agg(
        F.count("*").alias("records"),
        F.hll_sketch_estimate(distinct_sketch("ip_src")).alias("sources"),
        F.hll_sketch_estimate(distinct_sketch(*HOST_PAIR_COLUMNS)).alias("host_pairs"),
    )


def _hourly_sources_table(spark: SparkSession, output: str) -> UpdateTable:
    return UpdateTable(spark, output, HOURLY_SOURCES_SCHEMA, ["hour_start"])


@command
def start_distinct_sources(
    spark: SparkSession,
    spool: str,
    output: str,
    checkpoint: str,
    *,
    horizon: str | None = None,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Start estimating hourly distinct sources and host pairs, with two small HLL sketches per hour as state."""
    hourly_estimates = estimate_hourly_sources(
        stream_spool(spark, spool, batch_size), horizon
    )
    return write_to_table(
        hourly_estimates,
        _hourly_sources_table(spark, output),
        Run("distinct_sources", checkpoint, trigger),
        "update",
    )


@command
def read_distinct_sources(spark: SparkSession, output: str) -> DataFrame:
    """Read the current hourly estimates."""
    return _hourly_sources_table(spark, output).read()


@command
def distinct_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sources and host pairs per hour."""
    return read_distinct_sources(
        spark,
        drain(start_distinct_sources, spark, get_table_path(data_dir, "flow_records")),
    )


def estimate_size_quantiles(records: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of flow sizes per exporter and protocol."""
    sizes = records.select(EXPORTER_COLUMN, protocol(), "bytes").dropna()
    size_stats = sizes.groupBy(EXPORTER_COLUMN, "ip_proto").agg(
        F.count("*").alias("records"),
        F.percentile_approx("bytes", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("bytes").alias("max_bytes"),
    )
    quantile_columns = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return size_stats.select(
        EXPORTER_COLUMN, "ip_proto", "records", *quantile_columns, "max_bytes"
    )


@command
def flow_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 flow sizes for each exporter and protocol."""
    return estimate_size_quantiles(read_table(spark, data_dir, "flow_records"))


def _get_host_pair_sketch(spark: SparkSession, output: str) -> HeavyHitters:
    return HeavyHitters(spark, output, "ip_src string, ip_dst string")


@command
def start_heavy_pairs(
    spark: SparkSession,
    spool: str,
    output: str,
    checkpoint: str,
    *,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Start tracking heavy-hitter host pairs by bytes, using 10,000 counters regardless of the number of pairs."""
    flows = stream_spool(spark, spool, batch_size).select(
        *HOST_PAIR_COLUMNS, F.col("bytes").alias("weight")
    )
    valid_flows = flows.dropna().where(F.col("weight") > 0)
    return write_to_table(
        valid_flows,
        _get_host_pair_sketch(spark, output),
        Run("heavy_pairs", checkpoint, trigger),
    )


@command
def read_heavy_pairs(
    spark: SparkSession, output: str, share: float = 0.001
) -> DataFrame:
    """Read the pairs that may carry the given share of bytes. Estimates undercount by at most 0.01% of total bytes."""
    return (
        _get_host_pair_sketch(spark, output)
        .heaviest(share)
        .toDF(*HOST_PAIR_COLUMNS, "estimated_bytes", "total_bytes")
    )


@command
def heavy_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host pairs that carry at least 0.1% of total bytes, with their estimated byte counts."""
    return read_heavy_pairs(
        spark, drain(start_heavy_pairs, spark, get_table_path(data_dir, "flow_records"))
    )
