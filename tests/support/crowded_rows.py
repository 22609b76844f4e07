"""Synthetic tables with low-cardinality keys and timestamps, producing frequent ties and hot keys."""

import random

from tests.support.builders import (
    NOON_MILLIS,
    at,
    format_flow_timestamp,
    flow,
    invoice,
    item,
    messages,
    add_row_numbers,
    encode_person_datum,
)


def generate_colliding_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def one_of(*choices):
        return rng.choice(choices)

    def generate_unordered_messages(
        payloads: list[bytes | dict], topic: str
    ) -> list[dict]:
        offsets = rng.sample(range(400_000), len(payloads))
        return [
            message
            | {
                "msg_partition": one_of(0, 0, 1),
                "msg_offset": offset,
                "msg_time": at(rng.randrange(5)),
            }
            for message, offset in zip(messages(payloads, topic), offsets)
        ]

    def generate_invoice() -> bytes:
        return invoice(
            str(rng.randrange(400)),
            CustomerCardNo=one_of(
                "house", "house", "other", None, str(rng.randrange(60))
            ),
            StoreID=one_of("north", "north", "north", "north", "south", "east", None),
            CreatedTime=NOON_MILLIS
            + 200_000 * rng.randrange(-200, 300)
            + one_of(0, 0, 1),
            TotalAmount=one_of(None, 0.0, -0.0, 1.5, 1.5, -2.0, 7.25),
            PaymentMethod=one_of("CARD", "card", None),
            InvoiceLineItems=[
                item(one_of(*"ABCDE", None), one_of(1.0, 2.0))
                for _ in range(rng.randrange(4))
            ],
        )

    def generate_flow() -> dict:
        start = one_of(2.5, 150) * rng.randrange(400) + one_of(0, 0, 0.000001)
        return flow(
            start,
            ip_src=one_of("192.0.2.1", "192.0.2.1", "192.0.2.2", None),
            ip_dst=one_of(
                "192.0.2.1", "192.0.2.2", "192.0.2.2", f"192.0.2.{rng.randrange(256)}"
            ),
            port_src=one_of(22, 23),
            port_dst=one_of(22, 23),
            peer_ip_src=one_of("edge", "edge", "core", None),
            tcp_flags=one_of(2, 2, 2, 2, 18),
            bytes=one_of(None, 0, 40, 40, 1500),
            timestamp_end=format_flow_timestamp(start + one_of(0, 150, 300, 1000)),
            export_proto_seqno=rng.randrange(-600, 600) * one_of(1, 1, 2**20),
        )

    def generate_person_change() -> bytes | dict:
        person_id = one_of(1, 1, 1, 2, rng.randrange(50))
        return one_of(
            {"msg_key": str(person_id).encode()},
            *(encode_person_datum(person_id, name) for name in ("A", "A", None)),
        )

    flows = add_row_numbers((generate_flow() for _ in range(3000)), "record_id")
    return {
        "invoice_messages": generate_unordered_messages(
            [generate_invoice() for _ in range(900)], "invoices"
        ),
        "person_messages": generate_unordered_messages(
            [generate_person_change() for _ in range(600)], "avro_topic"
        ),
        "flow_records": flows + flows[:1] * 1500 + flows[::7],
    }
