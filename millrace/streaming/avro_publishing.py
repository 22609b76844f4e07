"""Publish a DataFrame as Avro messages."""

from pyspark.sql import DataFrame

from millrace.operators.avro_payloads import encode_avro, split_encodable
from millrace.streaming.sinks import as_messages, publish


def publish_avro(
    df: DataFrame,
    schema: str,
    topic: str,
    destination: str,
    *,
    client_id: str | None = None,
    quarantine: str | None = None,
) -> None:
    """Publish each row as an Avro message with no key.

    A row that violates the schema fails the job. If a ``quarantine`` directory is given, the full row is appended
    there with its ``reason`` instead, so every input row is either published or quarantined.
    """
    if quarantine:
        df, invalid_df = split_encodable(df, schema)
        invalid_df.write.mode("append").parquet(quarantine)
    publish(
        as_messages(encode_avro(df, schema), topic, "value"), destination, client_id
    )
