"""Streaming sinks for files, tables, Kafka topics and the console."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas, storage
from millrace.sources.brokers import is_kafka_address, build_producer_options
from millrace.sources.files import read_files
from millrace.streaming.console import ALL_ROWS, show_batch
from millrace.streaming.runs import Run
from millrace.streaming.tables import Table

Transform = Callable[[DataFrame], DataFrame]

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": "true"},
}


def write_to_files(
    stream_df: DataFrame,
    path: str,
    run_config: Run,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row exactly once to a directory, as Snappy Parquet or as JSON Lines with null fields omitted."""
    writer = stream_df.writeStream.format(file_format).options(
        path=path, **_FORMAT_OPTIONS.get(file_format, {})
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_config.start(stream_df.sparkSession, writer, [path])


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    run_config: Run,
    mode: str = "append",
    outputs: Sequence[str] = (),
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. The handler writes to ``outputs`` and must tolerate replays."""
    return run_config.start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(mode).foreachBatch(handler),
        outputs,
    )


def write_to_table(
    stream_df: DataFrame, table: Table, run_config: Run, mode: str = "append"
) -> StreamingQuery:
    return for_each_batch(stream_df, table.write, run_config, mode, [table.path])


def write_to_tables(
    stream_df: DataFrame, routes: Sequence[tuple[Table, Transform]], run_config: Run
) -> StreamingQuery:
    """Compute each micro-batch once, then transform and write it to each table in order.

    If the query stops between writes, the batch is replayed and tables that already committed it skip it.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for table, transform in routes:
                table.write(transform(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return for_each_batch(
        stream_df, write_batch, run_config, outputs=[table.path for table, _ in routes]
    )


def write_to_console(
    stream_df: DataFrame, run_config: Run, mode: str = "append", rows: int = ALL_ROWS
) -> StreamingQuery:
    """Print each micro-batch's new rows, or the full result in ``complete`` mode."""
    return for_each_batch(
        stream_df,
        lambda batch_df, batch_id: show_batch(batch_df, batch_id, rows),
        run_config,
        mode,
    )


def write_to_console_or_files(
    stream_df: DataFrame, output: str | None, run_config: Run, rows: int = ALL_ROWS
) -> StreamingQuery:
    """Write new rows to the ``output`` directory as Parquet, or print them if no directory is given."""
    return (
        write_to_files(stream_df, output, run_config)
        if output
        else write_to_console(stream_df, run_config, rows=rows)
    )


def as_messages(
    df: DataFrame, topic: str, value: Column | str, key: Column | str | None = None
) -> DataFrame:
    """Convert each row to an outgoing message. Binary keys and values pass through; others are encoded as UTF-8 text."""
    key_value_df = df.select(F.lit(None) if key is None else key, value).toDF(
        "key", "value"
    )
    binary_cols = (
        F.col(name).cast("string").cast("binary") for name in key_value_df.columns
    )
    return key_value_df.select(F.lit(topic).alias("topic"), *binary_cols)


def write_to_topic(
    messages_df: DataFrame,
    destination: str,
    run_config: Run,
    client_id: str | None = None,
) -> StreamingQuery:
    """Publish a stream of outgoing messages to Kafka (at least once) or to a directory (exactly once)."""
    if not is_kafka_address(destination):
        return write_to_files(messages_df, destination, run_config)
    writer = messages_df.writeStream.format("kafka").options(
        **build_producer_options(destination, client_id)
    )
    return run_config.start(messages_df.sparkSession, writer)


def publish(
    messages_df: DataFrame, destination: str, client_id: str | None = None
) -> None:
    """Publish a batch of outgoing messages to Kafka or to a directory."""
    if is_kafka_address(destination):
        messages_df.write.format("kafka").options(
            **build_producer_options(destination, client_id)
        ).save()
    elif storage.glob(messages_df.sparkSession, f"{destination}/_spark_metadata"):
        raise ValueError(
            f"{destination} belongs to a stream, and its readers would not see files added to it"
        )
    else:
        messages_df.write.mode("append").options(**_FORMAT_OPTIONS["parquet"]).parquet(
            destination
        )


def read_published(
    spark: SparkSession, path: str, *, key: str = "hex", value: str = "hex"
) -> DataFrame:
    """Read the messages published to a directory, formatting the key and value each as ``hex`` or ``text``."""
    formatted_cols = (
        (F.hex(name) if fmt == "hex" else F.col(name).cast("string")).alias(
            f"{name}_{fmt}"
        )
        for name, fmt in (("key", key), ("value", value))
    )
    return read_files(spark, path, schemas.OUTGOING).select("topic", *formatted_cols)
