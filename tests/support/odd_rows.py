"""Synthetic edge-case rows for the jobs, including intentionally malformed payloads."""

import datetime
import math

from millrace import schemas
from tests.support.builders import (
    NOON_MILLIS,
    at,
    format_flow_timestamp,
    flow,
    encode_flow_datum,
    invoice,
    item,
    messages,
    add_row_numbers,
    encode_person_datum,
    encode_varint,
)

PARTITION = 900
FIRST_ID = 10**9
INVALID_UTF8 = b"a\xe2\x82A\xf0\x90\x80\xc0\xaf\xed\xa0\x80\xff"


def _card_invoice(
    invoice_number: str, card_number: str, store_id: str, offset_millis: int
) -> bytes:
    return invoice(
        invoice_number,
        CustomerCardNo=card_number,
        StoreID=store_id,
        CreatedTime=NOON_MILLIS + offset_millis,
    )


def _delivery_invoice(
    invoice_number: str, card_number: str, contact_number: str | None
) -> bytes:
    address = {
        "ContactNumber": contact_number,
        "City": "Twin",
        "State": invoice_number[-1],
    }
    return invoice(
        invoice_number,
        CustomerCardNo=card_number,
        DeliveryType="HOME-DELIVERY",
        DeliveryAddress=address,
    )


INVOICES = [
    *(
        None,
        b"",
        b"  ",
        b"null",
        b"[]",
        b"7",
        b"{}",
        b' \n{"other": 1}',
        b"[" + invoice("in-array") + b"]",
    ),
    invoice("cut")[:-5],
    b'{"InvoiceNumber": "comma", "InvoiceLineItems": [{"ItemCode": "A"},, {"ItemCode": "B"}]}',
    b'{"InvoiceNumber": "token", "CreatedTime": tru, "StoreID": "north"}',
    b'{"InvoiceNumber": "escape", "StoreID": "no\\qrth", "InvoiceLineItems": [{"ItemCode": "A"}]}',
    b'{"\\u0049nvoiceNumber": "\\u00e9scaped", "invoicenumber": "lower", "InvoiceLineItems": [{}]}',
    invoice(None),
    invoice("", StoreID="", CustomerCardNo=""),
    invoice(
        12345,
        StoreID=True,
        PosID={"a": [1, 2]},
        CustomerType="prïme",
        PaymentMethod="card",
    ),
    invoice(
        "mistyped",
        CreatedTime="today",
        TotalAmount="2.0",
        NumberOfItems=1.5,
        CGST="NaN",
        DeliveryAddress="home",
    ),
    invoice(
        "wide",
        NumberOfItems=2**31,
        InvoiceLineItems=[item(quantity=1.5), item(ItemQty=2**31), item(code=7)],
    ),
    invoice("no-list", InvoiceLineItems=None),
    invoice("empty-list", InvoiceLineItems=[], NumberOfItems=1),
    invoice("object-list", InvoiceLineItems=item()),
    invoice("null-item", InvoiceLineItems=[None, item(), item()], DeliveryAddress={}),
    invoice(
        "stray-items", InvoiceLineItems=[5, item("B"), '{"ItemCode": "C"}', [item("D")]]
    ),
    invoice("before-1970", CreatedTime=-1, CustomerCardNo="old"),
    invoice("far-ahead", CreatedTime=200 * 365 * 86_400_000, CustomerCardNo="old"),
    invoice(
        "return", TotalAmount=-4.0, CGST=-0.1, InvoiceLineItems=[item(quantity=-2)]
    ),
    invoice("amended", InvoiceLineItems=[item("A"), item("B")], CustomerCardNo="first"),
    invoice("amended", InvoiceLineItems=[], CustomerCardNo="second"),
    {
        "msg_value": invoice("amended", TotalAmount=99.0, CustomerCardNo="first"),
        "msg_time": at(-3600),
    },
    {"msg_value": invoice("tied", TotalAmount=1.0), "msg_time": at(0)},
    {"msg_value": invoice("tied", TotalAmount=3.0), "msg_time": at(0)},
    *[invoice("resent", CustomerCardNo="first")] * 3,
    *(
        _card_invoice("v1", "limit", "north", 599_999),
        _card_invoice("v2", "limit", "south", 1_199_999),
    ),
    *(
        _card_invoice("v3", "beyond", "north", 0),
        _card_invoice("v4", "beyond", "south", 600_001),
    ),
    *(
        _card_invoice("v5", "at-once", "north", 5),
        _card_invoice("v6", "at-once", "south", 5),
    ),
    *(
        _card_invoice(f"v7-{n}", "busy", "south" if n == 0 else "north", n * 90_000)
        for n in range(9)
    ),
    *(
        _delivery_invoice(f"h{n}-{side}", f"chain{n:02d}", f"line{n + side}")
        for n in range(12)
        for side in (0, 1)
    ),
    *(
        _delivery_invoice("h-a", "line3", "chain00"),
        _delivery_invoice("h-b", "blank1", ""),
        _delivery_invoice("h-c", "blank2", ""),
    ),
]

UPLOADS = [
    ("late.json", 60, invoice("only-uploaded", TotalAmount=1.0)),
    ("early.json", 0, invoice("only-uploaded", TotalAmount=7.0)),
    ("early.json", 0, invoice("resent", TotalAmount=2.004, StoreID="south")),
    ("early.json", 0, invoice("return", TotalAmount=None)),
    ("early.json", 0, invoice("mistyped", TotalAmount=None)),
    *(("early.json", 0, line) for line in (b"", b"{}", b"not json")),
]

TIMESTAMPS = [
    *(
        "2025-03-15 12:00:00",
        "2025-03-15 12:00:00.000000",
        "1969-12-31 23:59:59.999999",
        "2025-03-09 02:30:00",
    ),
    *(
        "2025-03-15 12:00:00.5",
        "2025-03-15T12:00:00",
        "2025-03-15 24:00:00",
        "2025-02-29 00:00:00",
        "",
    ),
    *(
        " 2025-03-15 12:00:00",
        "2025-03-15 12:00:00\n",
        "2025-03-15 12:00:60",
        "2025-3-15 12:00:00",
    ),
]
IP_ADDRESSES = [
    *(
        "192.0.2.0",
        "192.0.2.4",
        "192.0.2.5",
        "192.0.2.7",
        "192.0.2.9",
        "192.0.2.255",
        "255.255.255.255",
        "0.0.0.0",
    ),
    *(
        "198.19.255.255",
        "198.18.3.1",
        "192.0.02.1",
        "192.0.2.256",
        "192.0.2",
        "192.0.2.1\n",
        "2001:db8::1",
        "",
    ),
]
REPLY_FLOW_FIELDS = {
    "ip_src": "198.51.100.1",
    "ip_dst": "192.0.2.1",
    "port_src": 443,
    "port_dst": 50000,
    "ip_proto": "TCP",
}

COMPLETE_FLOWS = [
    *(
        flow(timestamp_start=ts, timestamp_end=ts, timestamp_arrival=ts)
        for ts in TIMESTAMPS
    ),
    *(
        flow(n, ip_src=address, ip_dst=IP_ADDRESSES[n - 1])
        for n, address in enumerate(IP_ADDRESSES)
    ),
    flow(
        ip_src="loop",
        ip_dst="loop",
        port_src=80,
        port_dst=80,
        ip_proto="İCMP",
        event_type='"a\\b"\t\x01é/',
    ),
    *(
        flow(bytes=-5, packets=0, tcp_flags=-1),
        flow(7200, bytes=2**40),
        flow(timestamp_end=format_flow_timestamp(-1)),
    ),
    flow(43_000, timestamp_end=format_flow_timestamp(130_200)),
    flow(299, timestamp_end=format_flow_timestamp(600), peer_ip_src="on-the-edge"),
    flow(
        43_100,
        timestamp_end=format_flow_timestamp(43_200),
        peer_ip_src="until-midnight",
    ),
]
FLOWS = [
    *COMPLETE_FLOWS,
    *(flow(30, **{name: None}) for name in flow()),
    *(flow(start, ip_src="idle") for start in (0, 300, 600.000001, 899, 1500)),
    *(flow(start, peer_ip_src="quiet") for start in (0, 900, 1800.000001)),
    *(
        flow(5004),
        flow(5004, **REPLY_FLOW_FIELDS),
        flow(5009, **REPLY_FLOW_FIELDS),
        flow(5009.000001, **REPLY_FLOW_FIELDS),
        flow(5003.9, **REPLY_FLOW_FIELDS),
    ),
    *(
        flow(
            290 + n,
            ip_src="scanner",
            ip_dst=f"host{n % 5}",
            port_dst=n % 4,
            tcp_flags=2,
        )
        for n in range(21)
    ),
    *(
        flow(n, ip_src=f"bot{n % 7}", ip_dst="flooded", tcp_flags=2 if n < 20 else 18)
        for n in range(25)
    ),
    *(
        flow(n, ip_src=None, ip_dst="popular", tcp_flags=2 if n < 20 else 16)
        for n in range(26)
    ),
    *(flow(45 * n + n % 2, ip_src="beacon") for n in range(10)),
    *(
        flow(writer_id="lossy", export_proto_seqno=n)
        for n in (-3, 0, 62, 63, 64, 66, 127, 1_000_127, 2_000_128)
    ),
    *(
        flow(ip_src=f"hop{n:02d}", ip_dst=f"hop{(n + 1) % 12:02d}", port_dst=22)
        for n in range(12)
    ),
    flow(ip_dst="hop00", port_dst=23),
]
FLOW_RECORDS = add_row_numbers(FLOWS, "record_id", FIRST_ID)

PERSON_MESSAGES = [
    *(
        b"",
        b"\x00",
        b"\x04\x02",
        b"\x01\x02",
        encode_person_datum(1, "cut off")[:-1],
        b"\x00\x02\x00" + encode_varint(-1),
    ),
    b"\x00" + b"\x80" * 5 + b"\x00\x02",
    *(
        encode_person_datum(None, None),
        encode_person_datum(-(2**31), ""),
        encode_person_datum(2**31 - 1, INVALID_UTF8) + b"\x00\x00",
    ),
    *(
        encode_person_datum(-77, name)
        for name in ("Ann", "Ann", "Ann ", None, None, "Ann")
    ),
    *(
        {"msg_key": key}
        for key in (b"-077", b"-77 ", b"-77.0", b"\xff", b"99999999999", None)
    ),
    *(
        encode_person_datum(-78, "Bo"),
        {"msg_key": b"-78"},
        {"msg_key": b"-78"},
        encode_person_datum(-78, "Bo"),
    ),
    *(
        {"msg_key": b"-79"},
        {"msg_value": encode_person_datum(-79, "too late"), "msg_time": at(-60)},
    ),
    *(
        {"msg_value": encode_person_datum(-80, name), "msg_time": at(0)}
        for name in ("x", "y")
    ),
]

IP_RANGES = [
    *(
        ("192.0.2.0/24", "internal", "east"),
        ("192.0.2.0/24", "external", "west"),
        ("192.0.2.4/30", None, None),
    ),
    *(
        ("192.0.2.8/31", "Internal", ""),
        ("192.0.2.9/32", "internal", "east"),
        ("255.255.255.255/32", "external", "x"),
    ),
    *(
        ("198.18.0.0/15", "external", "wide"),
        ("198.18.0.0/22", "internal", "inner"),
        ("0.0.0.0/31", None, "zero"),
    ),
    *(
        (cidr, "internal", "never")
        for cidr in (
            "192.0.2.1/24",
            "192.0.2.0/33",
            "192.0.2.0/024",
            "192.0.2.0",
            "",
            None,
        )
    ),
    *(
        (cidr, "internal", "never")
        for cidr in ("192.0.2.0/24\n", "192.00.2.0/24", "256.0.0.0/24", "2001:db8::/32")
    ),
]

EDGE_CASE_ROWS = {
    "invoice_messages": messages(INVOICES, "invoices", PARTITION),
    "invoice_uploads": add_row_numbers(
        (
            {"file_name": name, "uploaded_at": at(seconds), "line_text": line.decode()}
            for name, seconds, line in UPLOADS
        ),
        "line_no",
    ),
    "flow_records": FLOW_RECORDS + FLOW_RECORDS[::3],
    "flow_messages": messages(
        [
            *(encode_flow_datum(**record) for record in COMPLETE_FLOWS),
            *(
                None,
                b"",
                encode_flow_datum()[:-1],
                encode_flow_datum() + b"\x00",
                encode_flow_datum(ip_src=INVALID_UTF8),
                encode_varint(2**62),
            ),
            *(
                encode_flow_datum(export_proto_seqno=seqno)
                for seqno in (2**63 - 1, -(2**63))
            ),
            encode_flow_datum(port_src=-(2**63)).replace(b"\xff\x01", b"\xff\x81\x00"),
        ],
        "netflow",
        PARTITION,
    ),
    "person_messages": messages(PERSON_MESSAGES, "avro_topic", PARTITION),
    "text_messages": [
        *messages(
            [None, b"", INVALID_UTF8, "two\nlines é😀".encode(), {"msg_offset": 2**40}],
            "order",
            PARTITION,
        ),
        *messages(
            [
                {"msg_key": b"", "msg_value": b""},
                {"msg_key": b"\xff", "msg_value": b"x"},
            ],
            "Order",
            PARTITION,
        ),
        *messages(
            [
                {"msg_key": b"k", "msg_value": b"v"},
                {"msg_key": b"k", "msg_time": at(-9)},
            ],
            "gone",
            PARTITION,
        ),
        *messages(
            [{"msg_offset": offset} for offset in (65_535, 65_536, 131_070, 131_073)],
            "edges",
            PARTITION,
        ),
    ],
    "group_offsets": [
        dict(
            zip(
                schemas.GROUP_OFFSETS.names,
                (group, topic, PARTITION, offset, at(seconds)),
            )
        )
        for group, topic, offset, seconds in [
            *(
                ("group1", "order", 4, 0),
                ("group1", "order", 1, 9),
                ("group1", "order", 2, 9),
            ),
            *(
                ("group1", "Order", 2, 0),
                ("group1", "gone", 3, 0),
                ("group1", "empty", 5, 0),
            ),
            *(("GROUP1", "edges", 70_000, 0), ("GROUP1", "order", -1, 0)),
        ]
    ],
    "text_lines": add_row_numbers(
        (
            {"written_at": at(3600 * hour), "line_text": line}
            for hour, line in enumerate(
                [None, "", " ", " a  b ", "a\tb a b A", "é é ￿ 😀"], start=100
            )
        ),
        "line_id",
        FIRST_ID,
    ),
    "person_records": [
        {"person_id": person_id, "firstname": name}
        for person_id, name in [
            (None, None),
            (2**31, "big"),
            (-(2**31), ""),
            (-(2**31) - 1, "small"),
            (64, "é " * 99),
        ]
    ],
    "ip_ranges": add_row_numbers(
        (dict(zip(("cidr", "net_zone", "site"), row)) for row in IP_RANGES),
        "range_id",
        FIRST_ID,
    ),
    "events": [
        {"event_id": FIRST_ID, "ts": ts}
        for ts in (None, datetime.datetime(2025, 3, 9, 2, 30))
    ],
    "orders": [
        {"o_orderkey": FIRST_ID, "o_totalprice": math.inf},
        {"o_orderkey": FIRST_ID + 1},
    ],
    "lineitem": [
        {
            "l_orderkey": FIRST_ID + order_offset,
            "l_partkey": part_key,
            "l_quantity": quantity,
            "l_extendedprice": price,
        }
        for order_offset, part_key, quantity, price in [
            *(
                (0, None, 0, 1),
                (0, FIRST_ID, 1.5, math.nan),
                (0, FIRST_ID, 3e9, 2),
                (0, FIRST_ID, -4, None),
            ),
            *(
                (0, FIRST_ID + 1, 3, 1),
                (0, FIRST_ID + 1, 3, 1),
                (0, 1, math.nan, 1),
                (2, 1, 1, 1),
            ),
        ]
    ],
    "part": [{"p_partkey": FIRST_ID, "p_name": ' "é"\n'}],
}
