"""Parser for the legacy ARC web archive format, versions 1 and 2.

A file starts with a version block. Each record has a header line of space-separated fields ending in the content
length in bytes, followed by the content and a line feed.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

# The zlib `wbits` value for reading and writing gzip members.
GZIP_WBITS = 31

# Header fields for each version. Old crawlers left spaces in URLs and content types, so the date anchors the match.
_COMMON_FIELDS = (
    rb"(?P<url>.+?) (?P<address>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.+?)"
)
_VERSION_2_FIELDS = rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<file_name>\S+)"
_LENGTH_FIELD = rb" (?P<length>\d{1,10})\r?\n"
_HEADERS = {
    b"1": re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    b"2": re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
_VERSION_BLOCK = b"filedesc://"
_READ_BYTES = 2**22


class ArcRecord(NamedTuple):
    """A parsed ARC record. `offset` is in uncompressed bytes; `date` is an ISO 8601 timestamp in UTC."""

    offset: int
    url: bytes
    address: bytes
    date: str
    content_type: bytes
    content: bytes


class CorruptRecord(NamedTuple):
    offset: int
    problem: str


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. Avoids `gzip`, which would parse one member header per record in Python."""

    def __init__(self, content: bytes):
        self._rest = memoryview(content)
        self._inflater = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (self._rest or self._inflater):
            inflater = self._inflater or zlib.decompressobj(GZIP_WBITS)
            chunk = self._rest[: io.DEFAULT_BUFFER_SIZE]
            data = inflater.decompress(chunk, len(buffer))
            if not (chunk or data or inflater.eof):
                raise EOFError("The last gzip member is cut short.")
            unconsumed = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self._rest, self._inflater = self._rest[len(chunk) - len(unconsumed) :], (
                None if inflater.eof else inflater
            )
        buffer[: len(data)] = data
        return len(data)


def open_archive(content: bytes) -> BinaryIO:
    """Open an archive as an uncompressed byte stream. Supports plain files, whole-file gzip and per-record gzip."""
    return (
        io.BufferedReader(_MultiMemberGzipReader(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid over-allocating when `length` exceeds the available data."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def parse_arc(content: bytes) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield a file's records, with a `CorruptRecord` for each corrupt section. Parsing resumes at the next header."""
    stream = open_archive(content)
    header_pattern = None
    offset = 0
    is_resyncing = False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            is_version_block = line.startswith(_VERSION_BLOCK)
            pattern = _HEADERS[b"1"] if is_version_block else header_pattern
            fields = pattern and pattern.fullmatch(line)
            if not fields:
                if line.strip() and not is_resyncing:
                    is_resyncing = True
                    yield CorruptRecord(
                        start,
                        "not a header line" if header_pattern else "no version block",
                    )
                continue
            body = read_up_to(stream, int(fields["length"]))
            # ARC writers differ on whether the version block's length includes its trailing line feed.
            terminator = b"" if is_version_block else stream.readline()
            offset += len(body) + len(terminator)
            date, error = _parse_arc_date(fields["date"].decode()), None
            if is_version_block:
                header_pattern = _HEADERS.get(body.partition(b" ")[0])
                error = None if header_pattern else "unknown version"
            elif len(body) < int(fields["length"]) or terminator.strip():
                error = "wrong length"
            elif date is None:
                error = "impossible date"
            else:
                yield ArcRecord(
                    start,
                    fields["url"],
                    fields["address"],
                    date,
                    fields["content_type"],
                    body,
                )
            if is_resyncing := error is not None:
                yield CorruptRecord(start, error)
    except (EOFError, zlib.error):
        yield CorruptRecord(offset, "broken compression")


def _parse_arc_date(digits: str) -> str | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}").isoformat() + "Z"
    except ValueError:
        return None
