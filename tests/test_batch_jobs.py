"""Test that batch jobs write the expected rows, including on reruns."""

import json
from pathlib import Path

from millrace import schemas
from millrace.plans.invoices import flattening, uploads
from millrace.plans.network.address_plan import cidr_expand_hosts
from millrace.plans.topics import consumers, snapshots
from millrace.streaming.runs import DRAIN, drain
from tests.support.builders import (
    NOON_MILLIS,
    add_parquet_file,
    at,
    invoice,
    item,
    messages,
)
from tests.support.compare import assert_same_rows


def test_compaction_reads_committed_files_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    def run_flattening(name: str, *batches: list[bytes]) -> str:
        for batch in batches:
            source = add_parquet_file(tmp_path / name, messages(batch, "invoices"))
        return drain(flattening.start_invoice_flattening, spark, source, batch_size=1)

    table_path = tmp_path / "table"
    flattening.compact_lines(
        spark, run_flattening("old", [invoice("old", CreatedTime=0)]), str(table_path)
    )
    multi_item_invoice = invoice(
        "1", InvoiceLineItems=[item("a\nb"), None, item(), item()]
    )
    undated_invoice = invoice("2", CreatedTime=None)
    json_dir = run_flattening(
        "new",
        [multi_item_invoice],
        [undated_invoice, invoice("3", CreatedTime=NOON_MILLIS * 1000)],
    )
    (Path(json_dir) / "part-of-a-failed-task.json").write_text(
        '{"InvoiceNumber": "uncommitted"}\n'
    )

    for _ in range(3):
        flattening.compact_lines(spark, json_dir, str(table_path), rows_per_file=3)
    compacted_df = flattening.read_compacted_lines(spark, str(table_path))
    assert compacted_df.count() == spark.read.parquet(str(table_path)).count() == 7
    assert (
        spark.read.parquet(str(table_path)).where("sale_date = '2025-03-15'").count()
        == 4
    )
    recent_df = compacted_df.where("InvoiceNumber != 'old'")
    assert_same_rows(
        recent_df.drop("sale_date"), flattening.read_flattened_lines(spark, json_dir)
    )
    assert (
        sum("/sale_date=2025-03-15/" in path for path in compacted_df.inputFiles()) == 2
    )


def test_file_ingest_reads_each_file_once_and_preserves_nested_schema(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    output = str(tmp_path / "output")
    upload_dir.mkdir()
    delivery_invoice = invoice(
        "1", DeliveryAddress={"City": "Twin"}, InvoiceLineItems=[item(), None]
    )
    # Synthetic files, including an empty line and an intentionally malformed one.
    for name, lines in (
        ("monday.json", [delivery_invoice, b"", b"cut {", b"{\r}"]),
        ("again.json", [delivery_invoice]),
    ):
        (upload_dir / name).write_bytes(b"\r\n".join(lines))
        query = uploads.start_file_ingest(
            spark, str(upload_dir), output, str(tmp_path / "checkpoint"), trigger=DRAIN
        )
        query.awaitTermination()
    stored_df = spark.read.parquet(output)
    assert stored_df.schema == schemas.INVOICE
    expected_summary = ("1", NOON_MILLIS, "north", 2.0, "Twin", 2, 2.0)
    assert_same_rows(
        uploads.summarise_invoices(stored_df),
        [expected_summary, expected_summary, (None,) * 7],
    )


def test_backfill_is_insert_only_and_idempotent(spark, tmp_path):
    output = str(tmp_path / "invoices")
    source = add_parquet_file(
        tmp_path / "topic", messages([invoice("1", TotalAmount=None)], "invoices")
    )
    lines = [
        ("day.json", line_no, at(0), invoice(number).decode())
        for line_no, number in enumerate("122", 1)
    ]
    uploads_path = add_parquet_file(
        tmp_path / "uploads", lines, schemas.INVOICE_UPLOADS
    )
    uploads.load_topic_invoices(spark, source, output)
    for _ in range(2):
        uploads.backfill_uploads(spark, uploads_path, output)
        stored_df = uploads.read_stored_invoices(spark, output).select(
            "InvoiceNumber", "origin", "TotalAmount"
        )
        assert_same_rows(stored_df, [("1", "topic", None), ("2", "upload", 2.0)])


def test_consumer_group_takeover_resumes_from_updated_offsets(spark, tmp_path):
    topic_messages = messages([b"read", b"unread", b"later"])
    output = str(tmp_path / "delivered")
    commits = [("readers", "topic", 0, 1, at(0)), ("readers", "emptied", 0, 9, at(0))]
    offsets_path = add_parquet_file(
        tmp_path / "positions", commits, schemas.GROUP_OFFSETS
    )
    for batch in (topic_messages[:2], topic_messages[2:]):
        consumers.take_over_group(
            spark,
            add_parquet_file(tmp_path / "topic", batch),
            "readers",
            offsets_path,
            output,
            offsets_path,
        )
    assert_same_rows(
        spark.read.parquet(output).select("value_text"), [("unread",), ("later",)]
    )
    committed_offsets_df = consumers.get_committed_offsets(
        spark.read.parquet(offsets_path)
    )
    assert_same_rows(
        committed_offsets_df.select("topic", "next_offset"),
        [("topic", 3), ("emptied", 9)],
    )


def test_topic_snapshot_overwrites_previous_and_is_fully_compacted(spark, tmp_path):
    changes = [(b"a", b"1"), (b"b", b"1"), (b"a", None), (b"b", b"")]
    topic_messages = messages(
        {"msg_key": key, "msg_value": value} for key, value in changes
    )
    output = str(tmp_path / "snapshot")
    for batch in (topic_messages[:2], topic_messages[2:]):
        snapshots.write_topic_snapshot(
            spark, add_parquet_file(tmp_path / "topic", batch), output
        )
    snapshot_df = snapshots.read_topic_snapshot(spark, output)
    assert_same_rows(snapshot_df.select("msg_key", "msg_value"), [(b"b", b"")])
    assert_same_rows(snapshots.get_latest_per_key(snapshot_df), snapshot_df)
    assert_same_rows(spark.read.parquet(output), snapshot_df)


def test_every_invalid_range_is_reported(spark, tmp_path, caplog):
    cidrs = ["192.0.2.4/30", None, *["192.0.2.5/30"] * 30]
    add_parquet_file(
        tmp_path / "ip_ranges.parquet", enumerate(cidrs), schemas.IP_RANGES
    )
    assert_same_rows(
        cidr_expand_hosts(spark, str(tmp_path)).select("ip"),
        [("192.0.2.5",), ("192.0.2.6",)],
    )
    report_path = caplog.text.partition(
        "31 invalid ranges give no hosts; they are listed in "
    )[2].strip()
    assert_same_rows(
        spark.read.parquet(report_path).select("range_id", "cidr"),
        list(enumerate(cidrs))[1:],
    )
