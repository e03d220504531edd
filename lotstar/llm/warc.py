"""Build and parse WARC 1.1 (ISO 28500) records, and read and write folders of WARC files."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from lotstar.llm.arc import GZIP_WBITS, open_archive, read_up_to
from lotstar.llm.steps import map_rows
from lotstar.sources.folders import Folder

HTTP_RESPONSE = "application/http; msgtype=response"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP head (including the blank line) and payload. A non-HTTP block has an empty head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def build_gzip_member(data: bytes, level: int) -> bytes:
    """Gzip `data` so that the output ends in a NUL byte, as `write_members` requires.

    A member ends with the high byte of its uncompressed size, so only inputs of 16 MiB or more need an empty member appended.
    """
    member = zlib.compress(data, level, GZIP_WBITS)
    return (
        member
        if member.endswith(b"\0")
        else member + zlib.compress(b"", level, GZIP_WBITS)
    )


def build_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length and omitting headers that are None."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def write_members(members: DataFrame, output_dir: str, extension: str) -> None:
    """Concatenate each partition's `member` values (from `build_gzip_member`) into one file in a new `output_dir`.

    Spark has no raw binary writer, but its text writer passes bytes through and can supply the trailing NUL as the line
    separator. This works on any file system, and a retried task leaves no duplicate file.
    """
    members.selectExpr("string(substring(member, 1, length(member) - 1))").write.text(
        output_dir, "none", lineSep="\0"
    )
    folder = Folder(members.sparkSession, output_dir)
    for name in folder.names("part-*.txt"):
        folder.move(name, name.removesuffix(".txt") + extension)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as `file_name` and `content`. A task holds one file at a time, not decompressed."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr("_metadata.file_name", "content")
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped WARC files as one row per record: main headers, `http_head` and `payload`.

    A truncated record or a SHA-1 block digest mismatch fails the job.
    """
    columns = ", ".join(f"{name} string" for name in ("file_name", *_HEADER_COLUMNS))
    return map_rows(
        read_archive_files(spark, folder),
        _parse_warc,
        f"{columns}, http_head binary, payload binary",
    )


def _parse_warc(file_name: str, content: bytes) -> Iterator[tuple]:
    stream = open_archive(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{file_name} has no WARC record at byte {stream.tell() - len(line)}."
            )
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers["content-length"])
        expected = headers.get("warc-block-digest", "")
        block = read_up_to(stream, length)
        actual = digest(block)
        if (
            len(block) < length
            or (expected[:5], len(expected)) == (actual[:5], len(actual))
            and expected != actual
        ):
            raise ValueError(
                f"Record {headers.get('warc-record-id')} of {file_name} is damaged."
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        yield file_name, *map(headers.get, _HEADER_COLUMNS.values()), *(
            split_http(block) if is_http else (b"", block)
        )
