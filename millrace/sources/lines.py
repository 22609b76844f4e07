"""Streaming sources for text lines."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import schemas
from millrace.sources.files import stream_files


def stream_lines(
    spark: SparkSession,
    source: str,
    *,
    batch_size: int | None = None,
    schema: StructType = schemas.TEXT_LINES
) -> DataFrame:
    """Stream one row per line, with at least the ``written_at`` and ``line_text`` columns.

    The source is a directory of text files, a Parquet table with ``schema`` whose path ends in ``.parquet``,
    or ``socket://host:port``. Sockets can't be replayed, so they are fine for testing but not fault-tolerant.
    """
    if source.startswith("socket://"):
        address = urlsplit(source)
        reader = spark.readStream.format("socket").options(
            host=address.hostname, port=address.port
        )
        return (
            reader.option("includeTimestamp", True)
            .load()
            .toDF("line_text", "written_at")
        )
    if is_line_table(source):
        return stream_files(spark, source, schema, batch_size=batch_size)
    return stream_files(
        spark, source, "line_text string", "text", batch_size=batch_size
    ).select(
        "line_text",
        F.col("_metadata.file_modification_time").alias("written_at"),
        "_metadata.file_name",
    )


def is_line_table(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")
