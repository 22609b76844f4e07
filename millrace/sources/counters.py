"""Rate sources: unbounded streams of ``timestamp`` and ``value``, where ``value`` increments from 0."""

from pyspark.sql import DataFrame, SparkSession


def stream_rate_per_second(
    spark: SparkSession, rows_per_second: int, partitions: int | None = None
) -> DataFrame:
    """Generate rows at a fixed wall-clock rate, so a slow consumer builds up a backlog. Supports continuous mode."""
    return _read_rate_source(spark, "rate", partitions, rowsPerSecond=rows_per_second)


def stream_rate_per_batch(
    spark: SparkSession, rows_per_batch: int, partitions: int | None = None
) -> DataFrame:
    """Generate a fixed number of rows per micro-batch, which makes runs reproducible."""
    return _read_rate_source(
        spark, "rate-micro-batch", partitions, rowsPerBatch=rows_per_batch
    )


def _read_rate_source(
    spark: SparkSession, source_format: str, partitions: int | None, **options: int
) -> DataFrame:
    partitions = partitions or spark.sparkContext.defaultParallelism
    return (
        spark.readStream.format(source_format)
        .options(numPartitions=partitions, **options)
        .load()
    )
