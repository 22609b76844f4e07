"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 64 * 1024
_GZIP = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record. A revisit stores no payload and references the original record by ``original_id``."""

    record_id: str
    record_type: str
    original_id: str | None
    page_id: int | None
    url: str | None
    payload: bytes


def encode_record(record: Record, digest: bytes, date: str) -> bytes:
    """Encode a response or revisit record as a gzip member.

    ``digest`` is the SHA-256 of the full payload. Spaces and control characters in the URL are percent-encoded.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + _BLANK_LINE
        + record.payload
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": record.url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), record.url),
        "WARC-Refers-To": record.original_id,
        "WARC-Profile": record.original_id and REVISIT_PROFILE,
        "WARC-Payload-Digest": "sha256:" + base64.b32encode(digest).decode(),
        "WARC-Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(3, wbits=_GZIP)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def parse_record(content: bytes) -> Record:
    """Parse one uncompressed record of any type. For HTTP messages, the payload is the raw body as sent."""
    header, _, rest = content.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    fields = {
        name.lower(): value.strip(" \t\r\n")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", 0))
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get("warc-page-id", "")
    return Record(
        record_id=fields.get("warc-record-id"),
        record_type=fields.get("warc-type"),
        original_id=fields.get("warc-refers-to"),
        page_id=int(page_id) if re.fullmatch(r"-?\d+", page_id) else None,
        url=fields.get("warc-target-uri"),
        payload=rest[:length].partition(_BLANK_LINE)[2] if is_http else rest[:length],
    )


def decode_record(gzip_member: bytes) -> Record:
    """Decompress and parse one record, verifying its gzip checksum."""
    return parse_record(zlib.decompress(gzip_member, _GZIP))


def scan_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) tuples from an archive, holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at {offset}")
            parts.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, parse_record(b"".join(parts))
        offset += length
