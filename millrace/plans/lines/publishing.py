"""Publish text lines as topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas
from millrace.commands import command
from millrace.sources.files import get_table_path
from millrace.sources.lines import is_line_table, stream_lines
from millrace.streaming.runs import ASAP, Run, drain
from millrace.streaming.sinks import as_messages, read_published, write_to_topic


@command
def start_text_publishing(
    spark: SparkSession,
    source: str,
    destination: str,
    checkpoint: str,
    *,
    topic: str = "simple",
    key_column: str | None = None,
    client_id: str | None = None,
    trigger: str = ASAP,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Publish each line from a text folder, socket or Parquet table unchanged as one message.

    Messages have no key unless `key_column` is set: any column of a Parquet table, or `file_name` for text files.
    """
    schema = (
        spark.read.parquet(source).schema
        if key_column and is_line_table(source)
        else schemas.TEXT_LINES
    )
    lines = stream_lines(spark, source, batch_size=batch_size, schema=schema)
    messages = as_messages(lines, topic, "line_text", key_column)
    return write_to_topic(
        messages, destination, Run("text_publishing", checkpoint, trigger), client_id
    )


@command
def text_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the line stream and return the published messages."""
    destination = drain(
        start_text_publishing,
        spark,
        get_table_path(data_dir, "text_lines"),
        into="destination",
    )
    return read_published(spark, destination)
