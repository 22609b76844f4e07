"""Builders for small test inputs. All names, numbers and addresses are synthetic."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace import schemas

NOON = datetime.datetime(2025, 3, 15, 12, tzinfo=datetime.timezone.utc)
NOON_MILLIS = int(NOON.timestamp()) * 1000


def at(seconds: float) -> datetime.datetime:
    return NOON + datetime.timedelta(seconds=seconds)


def format_flow_timestamp(seconds: float) -> str:
    """Return the time `seconds` after noon in the format used by flow exporters."""
    return at(seconds).strftime("%Y-%m-%d %H:%M:%S.%f")


def encode_varint(number: int) -> bytes:
    """Encode an Avro int or long as a zigzag varint."""
    bits = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while bits > 0x7F:
        encoded.append(bits & 0x7F | 0x80)
        bits >>= 7
    return bytes([*encoded, bits])


def _encode_avro_value(value: int | str | bytes) -> bytes:
    if isinstance(value, int):
        return encode_varint(value)
    raw = value.encode() if isinstance(value, str) else value
    return encode_varint(len(raw)) + raw


def encode_person_datum(person_id: int | None, name: str | bytes | None) -> bytes:
    return b"".join(
        (
            encode_varint(1)
            if value is None
            else encode_varint(0) + _encode_avro_value(value)
        )
        for value in (person_id, name)
    )


def flow(start: float = 0, **changes) -> dict:
    """Build a complete flow record that begins `start` seconds after noon and lasts one second."""
    return {
        "event_type": "purge",
        "peer_ip_src": "203.0.113.1",
        "ip_src": "192.0.2.1",
        "ip_dst": "198.51.100.1",
        "port_src": 50000,
        "port_dst": 443,
        "tcp_flags": 27,
        "ip_proto": "tcp",
        "timestamp_start": format_flow_timestamp(start),
        "timestamp_end": format_flow_timestamp(start + 1),
        "timestamp_arrival": format_flow_timestamp(start + 2),
        "export_proto_seqno": 1,
        "export_proto_version": 10,
        "packets": 10,
        "flows": 1,
        "bytes": 6000,
        "writer_id": "collector",
    } | changes


def encode_flow_datum(start: float = 0, **changes) -> bytes:
    return b"".join(map(_encode_avro_value, flow(start, **changes).values()))


def item(code="A", price=2.0, quantity=1, **changes) -> dict:
    return {
        "ItemCode": code,
        "ItemPrice": price,
        "ItemQty": quantity,
        "TotalValue": price * quantity,
    } | changes


def invoice(invoice_number: str | None, **changes) -> bytes:
    fields = {
        "InvoiceNumber": invoice_number,
        "CreatedTime": NOON_MILLIS,
        "StoreID": "north",
        "TotalAmount": 2.0,
        "InvoiceLineItems": [item()],
    }
    return json.dumps(fields | changes).encode()


def messages(
    payloads: Iterable[bytes | dict | None], topic: str = "topic", partition: int = 0
) -> list[dict]:
    """Build one message per payload, one second apart. A dict payload is treated as column overrides."""
    return [
        {
            "topic": topic,
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_time": at(offset),
            "msg_time_type": 0,
        }
        | (payload if isinstance(payload, dict) else {"msg_value": payload})
        for offset, payload in enumerate(payloads)
    ]


def add_row_numbers(rows: Iterable[dict], column: str, start: int = 1) -> list[dict]:
    return [{column: row_number} | row for row_number, row in enumerate(rows, start)]


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_message_df(
    spark: SparkSession, payloads: Iterable[bytes | dict | None]
) -> DataFrame:
    return make_df(spark, messages(payloads), schemas.MESSAGES)


def add_parquet_file(
    directory: Path,
    rows: Iterable[dict | tuple] | pa.Table,
    schema: StructType = schemas.MESSAGES,
) -> str:
    """Atomically add a Parquet file to a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else _to_arrow_table(rows, schema)
    pq.write_table(table, directory / ".incoming")
    (directory / ".incoming").rename(
        directory / f"part-{len(list(directory.iterdir())):03d}.parquet"
    )
    return str(directory)
