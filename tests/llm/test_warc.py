"""Tests for WARC archives of synthetic pages: record format, indexing and round trips through range reads."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from millrace import storage
from millrace.llm import warc
from tests.llm.support import generate_text
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
COMMON, SHORT = "é" * 50, "x" * 99
HTML_SAMPLES = [
    None,
    "",
    SHORT,
    SHORT,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    generate_text(1, 400_000),
]
ROWS = [
    *(
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate([*HTML_SAMPLES, *[COMMON] * 40])
    ),
    (6, "http://example.org/6", COMMON),
    (None, None, COMMON),
    (-1, "http://example.org/ü", "negative id"),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    pages = (
        make_df(spark, ROWS, PAGE_SCHEMA)
        .withColumns({"payload": F.lit(1), "digest": F.lit(1)})
        .coalesce(2)
    )
    return warc.write_archives(
        pages, str(tmp_path_factory.mktemp("warc") / "a crawl"), archive_bytes=3000
    )


def _read_record_bytes(entry) -> bytes:
    return Path(entry.file.removeprefix("file:")).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]


def test_pages_round_trip_and_only_long_duplicates_become_revisits(index):
    records = warc.resolve_revisits(storage.stage(warc.read_records(index)))
    expected = [
        (
            page_id,
            url,
            (html or "").encode(),
            *(("revisit", 6) if (page_id or 0) > 6 else ("response", None)),
        )
        for page_id, url, html in ROWS
    ]
    assert_same_rows(
        records.select("page_id", "url", "payload", "record_type", "refers_to"),
        expected,
    )


def test_index_entries_point_to_matching_gzip_members(index):
    entries = index.collect()
    assert len({entry.file for entry in entries}) > 2
    for entry in entries:
        header, _, body = gzip.decompress(_read_record_bytes(entry)).partition(
            b"\r\n\r\n"
        )
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (fields["WARC-Record-ID"], fields.get("WARC-Target-URI")) == (
            entry.record_id,
            entry.url,
        )


def test_with_originals_adds_only_the_referenced_record(index):
    records = warc.read_records(
        warc.with_originals(index.where("url LIKE '%/17'"), index)
    )
    assert_same_rows(
        warc.resolve_revisits(records).select("page_id", "payload"),
        zip([6, 17], [COMMON.encode()] * 2),
    )


def test_coalesces_nearby_ranges_into_one_request():
    ranges = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 10),
        ("a", 41, 10),
        ("b", 51, warc.MAX_REQUEST_BYTES),
    ]
    ranges.append(("b", 51 + warc.MAX_REQUEST_BYTES, 1))
    assert list(warc.coalesce_ranges(ranges, max_gap=5)) == [
        ranges[:3],
        [ranges[3]],
        [ranges[4]],
        [ranges[5]],
    ]


def test_indexes_external_archives_and_detects_corruption(spark, tmp_path):
    members = [
        gzip.compress(
            b"WARC/1.0\r\nwarc-type: %b\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
            % record_type
        )
        for record_type in (b"warcinfo", b"resource")
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    index = storage.stage(warc.index_archives(spark, str(tmp_path / "*.warc.gz")))
    expected = [("warcinfo", 0, len(members[0])), ("resource", *map(len, members))]
    assert_same_rows(index.select("record_type", "offset", "length"), expected)
    assert index.first().digest == hashlib.sha256(b"body").hexdigest()
    # Deliberately corrupt the checksum of the last gzip member.
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members)[:-8] + bytes(8))
    assert warc.read_records(index.where("offset = 0")).first().payload == b"body"
    with pytest.raises(PythonException, match="incorrect data check"):
        warc.read_records(index).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        warc.read_records(
            warc.write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path))
        ).count()
        == 0
    )
