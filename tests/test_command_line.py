"""Test the CLI commands for jobs, readers and reports."""

import signal
import threading
import time

import pytest

from millrace import cli
from millrace.sources.topics import stream_topic
from millrace.streaming.runs import Run
from millrace.streaming.sinks import for_each_batch
from millrace.streaming.supervision import stop_signals, supervise
from tests.support.builders import add_parquet_file, invoice, item, messages


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


def test_invoice_pipeline_flattens_text_file_to_json(run, tmp_path, capsys):
    (tmp_path / "till").mkdir()
    (tmp_path / "till" / "day.json").write_bytes(
        invoice("1", InvoiceLineItems=[item("first"), item("second")])
    )
    topic_path = tmp_path / "topic"
    output = tmp_path / "lines"
    stream_args = f"--trigger drain --checkpoint {tmp_path}"
    run(
        f"start-text-publishing --source {tmp_path}/till --destination {topic_path} --topic invoices {stream_args}/one"
    )
    run(
        f"start-invoice-flattening --source published:{topic_path} --output {output} {stream_args}/two"
    )
    run(f"read-flattened-lines --output {output} --rows 0")
    stdout_lines = capsys.readouterr().out.splitlines()
    assert len(stdout_lines) == 2 and '"ItemCode": "second"' in stdout_lines[1]


def test_report_accepts_options_and_saves_output(run, spark, data_dir, tmp_path):
    run(
        f"flow-top-talkers --data-dir {data_dir} --per-hour 2 --save-to {tmp_path}/report"
    )
    assert {row.rank for row in spark.read.parquet(f"{tmp_path}/report").collect()} == {
        1,
        2,
    }


def test_sigterm_lets_running_batch_finish(spark, tmp_path, caplog):
    batch_started = threading.Event()

    def process_batch_slowly(batch_df, _batch_id):
        batch_started.set()
        time.sleep(2)
        batch_df.count()

    source_df = stream_topic(
        spark, add_parquet_file(tmp_path / "topic", messages([b"payload"]))
    )
    query = for_each_batch(
        source_df, process_batch_slowly, Run("slow", str(tmp_path / "checkpoint"))
    )
    assert batch_started.wait(60)
    with caplog.at_level("INFO", "millrace"), stop_signals() as stop_requested:
        signal.raise_signal(signal.SIGTERM)
        supervise(query, stop_requested)
    assert not query.isActive
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
    assert "slow: batch 0, 1 rows" in caplog.text


def test_options_match_function_signature():
    parse_args = cli.build_parser().parse_args
    archive_args = parse_args(
        "start-person-archive --source s --output o --checkpoint c --batch-size 7".split()
    )
    assert (archive_args.topic, archive_args.trigger) == ("avro_topic", "20 seconds")
    assert (archive_args.tolerant, archive_args.batch_size) == (False, 7)
    assert (
        parse_args(
            "start-invoice-flattening --source s --output o --checkpoint c".split()
        ).trigger
        == "1 minute"
    )
    assert parse_args("list-topics --source s --topics a b".split()).topics == [
        "a",
        "b",
    ]


def test_every_command_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.load_commands():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: millrace {name}" in capsys.readouterr().out
