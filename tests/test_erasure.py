"""Test that deleted persons are erased from the archive and its data files. All person records are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace import storage
from millrace.plans.persons.erasure import (
    ARCHIVE_SCHEMA,
    erase_deleted,
    person_records,
    update_erasable_archive,
)
from millrace.streaming.listed_tables import ErasableTable
from tests.support.builders import (
    add_parquet_file,
    make_message_df,
    messages,
    encode_person_datum,
)
from tests.support.compare import assert_same_rows

PERSON_1_TOMBSTONE = {"msg_key": b"1"}
INPUT_MESSAGES = [
    encode_person_datum(1, "gone"),
    encode_person_datum(2, "other"),
    PERSON_1_TOMBSTONE,
    encode_person_datum(1, "back"),
    encode_person_datum(None, None),
]
REMAINING_ROWS = [(2, "other"), (1, "back"), (None, None)]


def read_rows_from_all_files(directory: Path) -> list[tuple]:
    rows = (
        row
        for file in directory.rglob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    )
    return [(row["id"], row["firstname"]) for row in rows]


@pytest.mark.parametrize("stopped_at", ["write_text", "remove"])
def test_retry_after_failure_erases_deleted_records_from_all_files(
    spark, tmp_path, monkeypatch, stopped_at
):
    archive = ErasableTable(spark, str(tmp_path), ARCHIVE_SCHEMA)
    messages_df = make_message_df(spark, [*INPUT_MESSAGES, b"\x00"]).coalesce(1)
    archive.write(
        person_records(make_message_df(spark, [encode_person_datum(3, "elsewhere")]))
    )
    unaffected_files = set(tmp_path.glob("*.parquet"))
    original_method = getattr(storage.OwnPath, stopped_at)
    archive.write(person_records(messages_df))

    def fail_outside_staging(path, *args):
        if "/_staged-" not in path.path:
            raise OSError("storage went away")
        original_method(path, *args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(storage.OwnPath, stopped_at, fail_outside_staging)
        erase_deleted(archive, messages_df)
    assert erase_deleted(archive, messages_df) == []
    assert_same_rows(
        read_rows_from_all_files(tmp_path), [*REMAINING_ROWS, (3, "elsewhere")]
    )
    assert_same_rows(
        archive.read().select("id", "firstname"), read_rows_from_all_files(tmp_path)
    )
    assert unaffected_files <= set(tmp_path.glob("*.parquet"))


def test_incremental_run_adds_records_once_and_reports_files_it_cannot_delete(
    spark, tmp_path
):
    topic_messages = messages(INPUT_MESSAGES)
    output = tmp_path / "archive"

    def update_archive(new_messages):
        obsolete_files_df = update_erasable_archive(
            spark,
            add_parquet_file(tmp_path / "topic", new_messages),
            str(output),
            topic=None,
        )
        return {
            Path(path.removeprefix("file:")) for (path,) in obsolete_files_df.collect()
        }

    assert update_archive(topic_messages[:2]) == set()
    first_run_files = set(output.glob("*.parquet"))
    assert update_archive(topic_messages[2:]) == update_archive([]) == first_run_files
    assert all(file.exists() for file in first_run_files)
    assert_same_rows(
        spark.read.parquet(str(output)).select("id", "firstname"), REMAINING_ROWS
    )


def test_erase_rejects_non_archive_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ErasableTable(spark, str(tmp_path), ARCHIVE_SCHEMA).erase(lambda df: df)
