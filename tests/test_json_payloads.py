"""Tests comparing JSON decoding with Python's parser on thousands of deliberately corrupted copies of a synthetic invoice."""

import json
import random

import pytest
from pyspark.sql.types import ArrayType, DataType, StructType

from millrace import schemas
from millrace.operators.nested import prune_schema
from millrace.plans.invoices.payloads import decode_headers, decode_invoices
from tests.support.builders import invoice, item, make_message_df
from tests.support.compare import collect_rows

VALID_PAYLOAD = invoice(
    "1",
    DeliveryAddress={"City": "Twin"},
    InvoiceLineItems=[item(), None, item("B", 2.5, 3)],
).decode()
INTEGER_BITS = {schemas.INT: 31, schemas.LONG: 63}


def generate_corrupted_payloads(count: int) -> list[str]:
    rng, payloads = random.Random(5), set()
    while len(payloads) < count:
        start = rng.randrange(len(VALID_PAYLOAD))
        end = start + rng.choice([0, 1, 1, rng.randrange(40), len(VALID_PAYLOAD)])
        payloads.add(
            VALID_PAYLOAD[:start]
            + rng.choice(["", "null", "true", "[]", "{}", *'{}[]",:\\ \n0-.x'])
            + VALID_PAYLOAD[end:]
        )
    return sorted(payloads)


def conform_to_schema(value, data_type: DataType):
    """Coerce a parsed JSON value to the given Spark type, returning None if it is incompatible."""
    if isinstance(data_type, StructType):
        return (
            {
                f.name: conform_to_schema(value.get(f.name), f.dataType)
                for f in data_type
            }
            if isinstance(value, dict)
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [conform_to_schema(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if data_type == schemas.STRING:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if data_type == schemas.DOUBLE:
        return float(value) if type(value) in (int, float) else None
    return (
        value
        if type(value) is int
        and -(2 ** INTEGER_BITS[data_type]) <= value < 2 ** INTEGER_BITS[data_type]
        else None
    )


def parse_json_reference(text: str, schema: StructType) -> dict | None:
    """Parse JSON in Python and apply the schema. Like Spark, ignore any text after the first value."""
    try:
        return conform_to_schema(
            json.JSONDecoder().raw_decode(text.lstrip())[0], schema
        )
    except json.JSONDecodeError:
        return None


@pytest.mark.parametrize(
    "paths",
    [(), ("CreatedTime",), ("InvoiceLineItems.ItemQty",)],
    ids=["all", "header", "item"],
)
def test_corrupted_payloads_match_reference_regardless_of_schema_pruning(spark, paths):
    messages_df = make_message_df(
        spark, [text.encode() for text in generate_corrupted_payloads(6000)]
    )
    for payload, decoded in collect_rows(
        decode_invoices(messages_df, *paths).select("msg_value", "invoice")
    ):
        assert decoded == parse_json_reference(
            payload.decode(), prune_schema(schemas.INVOICE, paths)
        ), payload


def test_header_string_fields_preserve_number_formatting(spark):
    payload = rb'{"StoreID": 1.50, "\u0050osID":12345678.5, "CGST": 1e2, "DeliveryAddress": {"PinCode" : -1e2}}'
    headers_df = decode_headers(make_message_df(spark, [payload, b'{"StoreID": 01.5}']))
    assert collect_rows(headers_df.select("StoreID", "PosID", "CGST", "PinCode")) == [
        ("1.50", "12345678.5", 100.0, "-1e2"),
        (None,) * 4,
    ]


def test_float_in_integer_field_is_null_regardless_of_other_array_elements(spark):
    line_item = (
        '{"ItemCode": "v1.0", "ItemQty": 2.0, "ItemPrice": 2.5e1, "TotalValue": 0.5}'
    )
    payloads = [
        f'{{"InvoiceLineItems": [{line_item}{suffix}]}}'.encode()
        for suffix in ("", ", 7")
    ]
    first_items_df = decode_invoices(make_message_df(spark, payloads)).selectExpr(
        "invoice.InvoiceLineItems[0] AS line"
    )
    assert (
        collect_rows(first_items_df.select("line.*"))
        == [("v1.0", None, 25.0, None, 0.5)] * 2
    )
