"""Convert legacy ARC web archives to WARC with payload deduplication.

The first pass indexes the records and their payload digests. Only this index is shuffled to select the original record
for each payload. The second pass rewrites each file, replacing duplicates with revisit records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from lotstar.llm.arc import ArcRecord, CorruptRecord, parse_arc
from lotstar.llm.steps import map_rows, materialize_step
from lotstar.llm.warc import (
    HTTP_RESPONSE,
    read_archive_files,
    digest,
    build_gzip_member,
    split_http,
    build_warc_record,
    write_members,
)
from lotstar.operators.joins import lookup
from lotstar.sources.scratch import scratch_scope

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MISSING_IP_ADDRESSES = (b"-", b"0", b"0.0.0.0")
_PRINTABLE = bytes(range(33, 127))
_LISTING_SCHEMA = """file_name string, offset long, problem string, record_id string, url string, date string,
    http_head binary, payload_digest string, payload_bytes long"""


def convert_arc(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    order_by: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> DataFrame:
    """Convert the ARC files in `source_dir` to WARC files, gzipped per record, in the new directory `target_dir`.

    HTTP captures become `response` records and all others `resource` records. Record ids are derived from file name,
    offset and content, so they are stable across runs. Responses with payloads of at least `min_revisit_bytes` are
    deduplicated: the first by `order_by` keeps its payload and the duplicates become `revisit` records referencing it.
    `order_by` is an expression over the returned columns and defaults to `date`; the lowest record id breaks ties.

    Returns one row per ARC record: `file_name`, `offset`, `record_id`, `url`, `date`, `http_head`, `payload_digest` and
    `payload_bytes`. Corrupt sections are skipped and reported with only `file_name`, `offset` and `problem`. Empty
    payloads compare equal, payloads are never truncated, and a directory without records produces no records.
    """
    files_df = read_archive_files(spark, source_dir)
    index_df = materialize_step(
        map_rows(files_df, _list_records, _LISTING_SCHEMA), lasting=True
    )
    responses_df = index_df.filter(
        f"length(http_head) > 0 AND payload_bytes >= {min_revisit_bytes}"
    )
    dedup_key = ["payload_digest", "payload_bytes"]
    sort_key = col("date") if order_by is None else order_by
    with scratch_scope():
        original = F.min(
            struct(sort_key.alias("order"), "record_id", "url", "date")
        ).dropFields("order")
        originals_df = responses_df.groupBy(*dedup_key).agg(
            original.alias("original"), count("*").alias("copies")
        )
        revisits_df = lookup(
            responses_df, materialize_step(originals_df.filter("copies > 1")), dedup_key
        )
        revisits_df = revisits_df.filter("record_id != original.record_id").groupBy(
            "file_name"
        )
        revisits_df = materialize_step(
            revisits_df.agg(
                expr("collect_list(struct(offset, original.*)) AS revisits")
            )
        )
        convert = partial(_convert_file, compression_level)
        members_df = map_rows(
            files_df.join(revisits_df, "file_name", "left"), convert, "member binary"
        )
        write_members(members_df, target_dir, ".warc.gz")
    return index_df


def _list_records(file_name: str, content: bytes) -> Iterator[tuple]:
    for record in parse_arc(content):
        if isinstance(record, CorruptRecord):
            yield file_name, *record, None, None, None, None, None, None
        else:
            http_head, payload = split_http(record.content)
            payload_digest = digest(payload)
            identifiers = (
                _make_record_id(file_name, record, payload_digest),
                _percent_encode(record.url),
                record.date,
            )
            yield file_name, record.offset, None, *identifiers, http_head, payload_digest, len(
                payload
            )


def _convert_file(
    level: int, file_name: str, content: bytes, revisits: list[dict] | None
) -> Iterator[tuple[bytes]]:
    originals_by_offset = {revisit["offset"]: revisit for revisit in revisits or ()}
    warcinfo_id = None
    for record in parse_arc(content):
        if isinstance(record, ArcRecord):
            if warcinfo_id is None:
                warcinfo_id = _make_record_id(file_name, record, "warcinfo")
                yield (
                    build_gzip_member(
                        _build_warcinfo_record(warcinfo_id, file_name, record.date),
                        level,
                    ),
                )
            yield (
                build_gzip_member(
                    _build_capture_record(
                        file_name,
                        record,
                        warcinfo_id,
                        originals_by_offset.get(record.offset),
                    ),
                    level,
                ),
            )


def _build_warcinfo_record(record_id: str, file_name: str, date: str) -> bytes:
    """Build the `warcinfo` record that replaces an ARC file's version block."""
    fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    block = f"software: lotstar\r\nformat: WARC File Format 1.1\r\ndescription: converted from {file_name}\r\n"
    return build_warc_record(
        {**fields, "Content-Type": "application/warc-fields"}, block.encode()
    )


def _build_capture_record(
    file_name: str, record: ArcRecord, warcinfo_id: str, original: dict | None
) -> bytes:
    http_head, payload = split_http(record.content)
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response" if http_head else "resource",
        "WARC-Record-ID": _make_record_id(file_name, record, payload_digest),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": _percent_encode(record.url),
        "WARC-IP-Address": (
            None
            if record.address in _MISSING_IP_ADDRESSES
            else _percent_encode(record.address)
        ),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": (
            HTTP_RESPONSE
            if http_head
            else quote(record.content_type, _PRINTABLE + b" ")
        ),
    }
    if not original:
        return build_warc_record(fields, record.content)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return build_warc_record(fields | revisit_fields, http_head)


def _make_record_id(file_name: str, record: ArcRecord, content: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file_name}#{record.offset} {record.date} {content}').urn}>"


def _percent_encode(value: bytes) -> str:
    return (
        quote(value, _PRINTABLE)
        if value.translate(None, _PRINTABLE)
        else value.decode()
    )
