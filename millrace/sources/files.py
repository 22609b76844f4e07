"""Batch and streaming file readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import schemas, storage

# Cap micro-batches even when no batch size is given, so a failure reprocesses one batch and not the whole backlog.
BATCH_BYTES_PER_CORE = 1024**3


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables in `schemas.TABLES` from a data directory."""
    return read_files(spark, get_table_path(data_dir, table), schemas.TABLES[table])


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file or directory with an explicit schema. For file sink output, only committed files are read."""
    return spark.read.schema(schema).format(file_format).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    *,
    batch_size: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream from a directory, reading each new file once and at most ``batch_size`` files per micro-batch."""
    if storage.is_file(spark, path):
        # The file source requires a directory or glob, so turn a single file into a glob that matches only that file.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).format(file_format).options(**options)
    if batch_size:
        reader = reader.option("maxFilesPerTrigger", batch_size)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # By default Spark ignores files more than a week older than the newest, which would drop late uploads.
    return reader.option("maxFileAge", "36500d").load(path)
