"""Schemas for the payloads and stored tables that the jobs read."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The JSON invoice sent by a POS terminal. Field names are part of the wire format and case-sensitive.
ADDRESS = record(
    AddressLine=STRING, City=STRING, State=STRING, PinCode=STRING, ContactNumber=STRING
)
LINE_ITEM = record(
    ItemCode=STRING,
    ItemDescription=STRING,
    ItemPrice=DOUBLE,
    ItemQty=INT,
    TotalValue=DOUBLE,
)
INVOICE = record(
    InvoiceNumber=STRING,
    CreatedTime=LONG,
    StoreID=STRING,
    PosID=STRING,
    CashierID=STRING,
    CustomerType=STRING,
    CustomerCardNo=STRING,
    TotalAmount=DOUBLE,
    NumberOfItems=INT,
    PaymentMethod=STRING,
    CGST=DOUBLE,
    SGST=DOUBLE,
    CESS=DOUBLE,
    DeliveryType=STRING,
    DeliveryAddress=ADDRESS,
    InvoiceLineItems=ArrayType(LINE_ITEM),
)

# Fields of the Avro network-flow and person records, in wire order.
FLOW = record(
    event_type=STRING,
    peer_ip_src=STRING,
    ip_src=STRING,
    ip_dst=STRING,
    port_src=LONG,
    port_dst=LONG,
    tcp_flags=LONG,
    ip_proto=STRING,
    timestamp_start=STRING,
    timestamp_end=STRING,
    timestamp_arrival=STRING,
    export_proto_seqno=LONG,
    export_proto_version=LONG,
    packets=LONG,
    flows=LONG,
    bytes=LONG,
    writer_id=STRING,
)
PERSON = record(id=INT, firstname=STRING)

# One row per topic message, whether read from Kafka or from a Parquet copy of the topic.
MESSAGES = record(
    topic=STRING,
    msg_partition=LONG,
    msg_offset=LONG,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_time=TIMESTAMP,
)
# Messages that a publishing job sends to Kafka or appends to a directory.
OUTGOING = record(topic=STRING, key=BINARY, value=BINARY)

FLOW_RECORDS = StructType([StructField("record_id", LONG), *FLOW])
PERSON_RECORDS = record(person_id=LONG, firstname=STRING)
TEXT_LINES = record(line_id=LONG, written_at=TIMESTAMP, line_text=STRING)
IP_RANGES = record(range_id=LONG, cidr=STRING, net_zone=STRING, site=STRING)
INVOICE_UPLOADS = record(
    file_name=STRING, line_no=LONG, uploaded_at=TIMESTAMP, line_text=STRING
)
GROUP_OFFSETS = record(
    group_name=STRING,
    topic=STRING,
    msg_partition=LONG,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

# Schemas of the tables in a data directory, each stored as ``<name>.parquet``.
TABLES = {
    "invoice_messages": MESSAGES,
    "flow_messages": MESSAGES,
    "person_messages": MESSAGES,
    "text_messages": MESSAGES,
    "flow_records": FLOW_RECORDS,
    "person_records": PERSON_RECORDS,
    "text_lines": TEXT_LINES,
    "ip_ranges": IP_RANGES,
    "invoice_uploads": INVOICE_UPLOADS,
    "group_offsets": GROUP_OFFSETS,
}
