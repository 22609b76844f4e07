"""Tests for sources, triggers, console output and checkpoint/output consistency."""

import json
import os
import re
import time
from types import SimpleNamespace
from unittest.mock import MagicMock, call

import pytest

from millrace import schemas, storage
from millrace.plans.flows.threats import read_port_scan_alerts, start_port_scan_alerts
from millrace.plans.flows.transport import start_flow_decoding
from millrace.plans.invoices.flattening import (
    read_flattened_lines,
    start_invoice_flattening,
)
from millrace.plans.lines.publishing import start_text_publishing
from millrace.plans.lines.word_counts import start_word_count
from millrace.plans.persons.transport import start_person_decoding
from millrace.plans.topics import tail
from millrace.plans.topics.following import start_topic_following
from millrace.sources.brokers import build_consumer_options, build_producer_options
from millrace.sources.counters import stream_rate_per_batch, stream_rate_per_second
from millrace.sources.lines import stream_lines
from millrace.sources.topics import (
    from_kafka,
    get_offset_ranges,
    read_ranges,
    read_topic,
    stream_topic,
)
from millrace.streaming.runs import ASAP, DRAIN, Run, drain
from millrace.streaming.sinks import (
    as_messages,
    publish,
    read_published,
    write_to_files,
    write_to_topic,
)
from tests.support.builders import (
    add_parquet_file,
    flow,
    encode_flow_datum,
    invoice,
    messages,
    add_row_numbers,
    encode_person_datum,
)
from tests.support.compare import assert_same_rows
from tests.support.crashes import wait_until


def test_consumer_options_default_to_earliest_offset_and_fail_on_data_loss():
    assert build_consumer_options(
        "kafka://one:9092,two:9092?minPartitions=64", ["a", "b"], batch_size=1000
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
    assert (
        build_consumer_options("kafka://one:9092", ["a"], tolerate_loss=True)[
            "failOnDataLoss"
        ]
        == "false"
    )
    with pytest.raises(ValueError, match="at least one topic"):
        build_consumer_options("kafka://one:9092", [])


def test_producer_options_favor_throughput_unless_overridden():
    assert build_producer_options("kafka://one:9092", "till") == {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.client.id": "till",
        "kafka.batch.size": "262144",
        "kafka.linger.ms": "10",
        "kafka.acks": "1",
        "kafka.compression.type": "snappy",
    }
    assert (
        build_producer_options("kafka://one:9092?kafka.acks=all")["kafka.acks"] == "all"
    )


@pytest.mark.usefixtures("spark")
def test_broker_addresses_use_kafka_connector():
    address = "kafka://one:9092"
    session = MagicMock()
    output_df = MagicMock()
    session.sparkContext.defaultParallelism = 3
    read_topic(session, address, "a")
    stream_topic(session, address, "a")
    publish(output_df, address, "till")
    write_to_topic(output_df, address, MagicMock(), "till")
    for reader, batch_size in ((session.read, None), (session.readStream, 6_000_000)):
        options = build_consumer_options(address, ["a"], batch_size=batch_size)
        assert (
            reader.mock_calls[:2] == call.format("kafka").options(**options).call_list()
        )
    for writer in (output_df.write, output_df.writeStream):
        assert (
            writer.mock_calls[:2]
            == call.format("kafka")
            .options(**build_producer_options(address, "till"))
            .call_list()
        )


def test_socket_address_uses_socket_source():
    session = MagicMock()
    stream_lines(session, "socket://example.invalid:9999")
    session.readStream.format.assert_called_once_with("socket")
    session.readStream.format().options.assert_called_once_with(
        host="example.invalid", port=9999
    )


def test_word_count_prints_cumulative_counts_across_restarts(spark, tmp_path, capsys):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    for name, text in (("first.txt", "a b a\n"), ("second.txt", "b  c\n")):
        (input_dir / name).write_text(text)
        start_word_count(
            spark, str(input_dir), str(tmp_path / "checkpoint"), rows=0, trigger=DRAIN
        ).awaitTermination()
    last_batch = capsys.readouterr().out.partition("Batch 1: 4 rows\n")[2]
    counts = {
        row["word"]: row["count"] for row in map(json.loads, last_batch.splitlines())
    }
    assert counts == {"a": 2, "b": 2, "c": 1, "": 1}


def test_topic_tail_prints_only_new_topic_rows_without_truncation(
    spark, tmp_path, capsys
):
    for payload in (b"first", b"second" * 50):
        source = add_parquet_file(
            tmp_path / "topic",
            messages([payload], "order") + messages([b"elsewhere"], "other"),
        )
        tail.start_topic_tail(
            spark, source, str(tmp_path / "checkpoint"), trigger=DRAIN
        ).awaitTermination()
    stdout = capsys.readouterr().out
    assert [stdout.count(text) for text in ("first", "second" * 50, "elsewhere")] == [
        1,
        1,
        0,
    ]


def test_decoded_records_are_printed_as_one_struct(spark, tmp_path, capsys):
    source = add_parquet_file(
        tmp_path / "topic", messages([encode_person_datum(1, "Al ")], "avro_topic")
    )
    start_person_decoding(
        spark, source, str(tmp_path / "checkpoint"), rows=5, trigger=DRAIN
    ).awaitTermination()
    assert "|value   |\n+--------+\n|{1, Al }|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("start", "topic", "payload"),
    [
        (tail.start_topic_tail, "order", str.encode),
        (
            start_person_decoding,
            "avro_topic",
            lambda marker: encode_person_datum(1, marker),
        ),
        (
            start_flow_decoding,
            "netflow",
            lambda marker: encode_flow_datum(writer_id=marker),
        ),
        (start_word_count, None, None),
    ],
)
def test_console_jobs_print_every_row_by_default(
    spark, tmp_path, capsys, start, topic, payload
):
    markers = [f"mark{number:03d}" for number in range(150)]
    rows_and_schema = (
        (messages(map(payload, markers), topic), schemas.MESSAGES)
        if topic
        else (zip(markers), "line_text string")
    )
    source = add_parquet_file(tmp_path / "source.parquet", *rows_and_schema)
    start(spark, source, str(tmp_path / "checkpoint"), trigger=DRAIN).awaitTermination()
    assert sorted(re.findall(r"mark\d+", capsys.readouterr().out)) == markers


def test_topic_following_prints_full_messages_in_offset_order_and_resumes(
    spark, tmp_path, capsys
):
    records = messages([b"a\nb", None, {"msg_key": b"k", "msg_value": b""}, b"\xff"])
    for batch in (records[2::-1], records[3:], []):
        source = add_parquet_file(tmp_path / "topic", batch)
        start_topic_following(
            spark, source, str(tmp_path / "checkpoint"), trigger=DRAIN
        ).awaitTermination()
    expected_lines = [
        "0: key=null value=a\nb",
        "1: key=null value=null",
        "2: key=k value=",
        "3: key=null value=\ufffd",
    ]
    assert capsys.readouterr().out == "".join(
        f"topic:0:{line}\n" for line in expected_lines
    )


@pytest.mark.usefixtures("spark")
def test_fetches_broker_offsets_and_reads_only_non_empty_ranges():
    session = MagicMock()
    kafka = session._jvm.org.apache.kafka
    kafka.common.TopicPartition = lambda *args: args
    client = kafka.clients.consumer.KafkaConsumer()
    client.partitionsFor.return_value = [
        SimpleNamespace(partition=lambda: 0),
        SimpleNamespace(partition=lambda: 1),
    ]
    client.beginningOffsets.return_value = {("a", 0): 5, ("a", 1): 7}
    client.endOffsets.return_value = {("a", 0): 9, ("a", 1): 7}
    read_ranges(
        session, "kafka://one:9092", get_offset_ranges(session, "kafka://one:9092", "a")
    )
    assert session.read.format("kafka").options.call_args.kwargs == {
        "kafka.bootstrap.servers": "one:9092",
        "assign": '{"a": [0]}',
        "startingOffsets": '{"a": {"0": 5}}',
        "endingOffsets": '{"a": {"0": 9}}',
    }


def test_flattening_stays_active_with_processing_time_trigger(spark, tmp_path):
    source = add_parquet_file(tmp_path / "topic", messages([invoice("1")], "invoices"))
    output = tmp_path / "output"
    query = start_invoice_flattening(
        spark, source, str(output), str(tmp_path / "checkpoint"), trigger="1 second"
    )
    query.processAllAvailable()
    add_parquet_file(tmp_path / "topic", messages([invoice("2")], "invoices"))
    wait_until(lambda: read_flattened_lines(spark, str(output)).count() == 2)
    assert (query.name, query.isActive) == ("invoice_flattening", True)
    assert all(
        "City" not in json.loads(path.read_text()) for path in output.glob("*.json")
    )


def test_relay_runs_in_continuous_mode_and_resumes_from_committed_offsets(
    spark, tmp_path
):
    # Simulate Kafka with the rate source, the only continuous-mode source that needs no server.
    kafka_df = stream_rate_per_second(spark, 50, partitions=1).selectExpr(
        "'order' AS topic",
        "0 AS partition",
        "value AS offset",
        "binary(NULL) AS key",
        "binary(string(value)) AS value",
        "timestamp",
    )
    assert from_kafka(kafka_df).schema.simpleString() == schemas.MESSAGES.simpleString()
    trigger = tail.get_lowest_latency_trigger("kafka://one:9092", "kafka://two:9092")

    def read_committed_offsets() -> list[int]:
        epochs = sorted(int(path.name) for path in tmp_path.glob("commits/[0-9]*"))
        entries = (
            (tmp_path / "offsets" / str(epoch)).read_text().splitlines()[-1]
            for epoch in epochs
        )
        return [json.loads(entry)["0"]["value"] for entry in entries]

    def relay_until(offset: int) -> list[int]:
        # Every sink that can resume in continuous mode needs a server, so record payloads as JVM system properties.
        key_prefix = f"relayed until {offset}: "
        set_property_expr = f"reflect('java.lang.System', 'setProperty', '{key_prefix}' || string(value), topic)"
        writer = (
            tail.relay_text(from_kafka(kafka_df), "copy")
            .selectExpr(set_property_expr)
            .writeStream.format("noop")
        )
        query = Run("relay", str(tmp_path), trigger).start(spark, writer)
        wait_until(
            lambda: max(read_committed_offsets(), default=0) >= offset
            or query.exception()
        )
        query.stop()
        property_names = (
            spark._jvm.System.getProperties().stringPropertyNames().toString()
        )
        return sorted(map(int, re.findall(rf"{key_prefix}(\d+)", property_names)))

    before_restart = relay_until(150)
    committed_offset = read_committed_offsets()[-1]
    after_restart = relay_until(committed_offset + 50)
    assert (
        before_restart == list(range(len(before_restart)))
        and before_restart[-1] >= committed_offset
    )
    assert (
        after_restart
        == list(range(committed_offset + 1, committed_offset + 1 + len(after_restart)))
        and len(after_restart) >= 50
    )
    assert read_committed_offsets() == sorted(read_committed_offsets())
    assert trigger.startswith("continuous")
    assert tail.get_lowest_latency_trigger("kafka://one:9092", "folder") == ASAP


def test_rejects_mismatched_checkpoint_and_output(spark, tmp_path):
    source = add_parquet_file(tmp_path / "topic", messages([invoice("1")], "invoices"))

    def run_flattening(output: str, checkpoint: str):
        paths = str(tmp_path / output), str(tmp_path / checkpoint)
        start_invoice_flattening(
            spark, source, *paths, trigger=DRAIN
        ).awaitTermination()

    run_flattening("output", "checkpoint")
    for mismatch in (("output", "new checkpoint"), ("new output", "checkpoint")):
        with pytest.raises(ValueError, match="don't belong together"):
            run_flattening(*mismatch)
    run_flattening("output", "checkpoint")


def test_batch_and_stream_publishers_cannot_share_output_directory(spark, tmp_path):
    source = add_parquet_file(
        tmp_path / "lines.parquet", [("text",)], "line_text string"
    )
    batch_df = as_messages(spark.read.parquet(source), "simple", "line_text")
    batch_output = str(tmp_path / "topic")
    with pytest.raises(ValueError, match="belongs to a stream"):
        publish(
            batch_df, drain(start_text_publishing, spark, source, into="destination")
        )
    publish(batch_df, batch_output)
    with pytest.raises(ValueError, match="already holds rows"):
        start_text_publishing(spark, source, batch_output, str(tmp_path / "checkpoint"))


def test_lines_can_be_keyed_by_any_column(spark, tmp_path):
    source = add_parquet_file(
        tmp_path / "lines.parquet",
        [(7, "on"), (None, "off")],
        "device int, line_text string",
    )
    output_dir = drain(
        start_text_publishing, spark, source, into="destination", key_column="device"
    )
    expected = [("simple", "7", "on"), ("simple", None, "off")]
    assert_same_rows(
        read_published(spark, output_dir, key="text", value="text"), expected
    )


def test_ingests_files_with_old_modification_times(spark, tmp_path):
    input_dir = tmp_path / "lines"
    destination = str(tmp_path / "topic")
    input_dir.mkdir()
    for name, age_days in (("fresh", 0), ("stale", 30)):
        (input_dir / name).write_text(name)
        os.utime(input_dir / name, (time.time() - age_days * 86400,) * 2)
        query = start_text_publishing(
            spark,
            str(input_dir),
            destination,
            str(tmp_path / "checkpoint"),
            trigger=DRAIN,
        )
        query.awaitTermination()
    assert read_published(spark, destination).count() == 2


def test_rate_source_emits_configured_rows_per_batch(spark, tmp_path):
    run_config = Run("counter", str(tmp_path / "checkpoint"), DRAIN)
    write_to_files(
        stream_rate_per_batch(spark, 7), str(tmp_path / "output"), run_config
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output")).select("value"), zip(range(7))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("horizon", "windows_with_alerts"), [(None, 6), ("1 hour", 4)])
def test_late_rows_are_counted_unless_older_than_watermark(
    spark, tmp_path, horizon, windows_with_alerts
):
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "checkpoint")
    for start_times in ([86_400], [86_400], [0, 84_600]):
        probes = [
            flow(start_time, tcp_flags=2, port_dst=port)
            for start_time in start_times
            for port in range(20)
        ]
        source = add_parquet_file(
            tmp_path / "spool",
            add_row_numbers(probes, "record_id"),
            schemas.FLOW_RECORDS,
        )
        start_port_scan_alerts(
            spark, source, output, checkpoint, horizon=horizon, trigger=DRAIN
        ).awaitTermination()
    assert read_port_scan_alerts(spark, output).count() == windows_with_alerts
