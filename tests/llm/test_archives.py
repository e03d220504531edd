"""Tests for ARC parsing and conversion to WARC. All captures, including the corrupt ones, are synthetic."""

import gzip
import zlib

import pytest
from pyspark.sql.functions import col

from lotstar.llm.arc import CorruptRecord, parse_arc
from lotstar.llm.archives import convert_arc
from lotstar.llm.warc import build_gzip_member, read_warc
from tests.support import collect_dicts, collect_sorted_tuples

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAYLOAD_WITH_FAKE_HEADERS = b"\nhttp://trap.example/ 1.1.1.1 19990101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n\xff\0"


def build_arc_records(version, *captures):
    v2_fields = b" 200 - - 0 old.arc" * (version - 1)
    version_block = (
        b"filedesc://old.arc",
        b"19960923142103",
        b"%d 0 Example\nURL IP-address\n" % version,
    )
    template = b"%s 192.0.2.1 %s text/html%s %d\n%s\n"
    return [
        template % (url, date, v2_fields, len(body), body)
        for url, date, body in (version_block, *captures)
    ]


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize(
    "pack", [b"".join, lambda records: b"".join(map(gzip.compress, records))]
)
def test_splits_records_by_declared_length(version, pack):
    records = build_arc_records(
        version,
        (b"http://a.example/a b", b"199611041421", PAYLOAD_WITH_FAKE_HEADERS),
        (b"dns:a", b"20000229235959", b""),
    )
    parsed = parse_arc(pack(records))
    assert [
        (record.offset, record.url, record.date, record.content_type, record.content)
        for record in parsed
    ] == [
        (
            len(records[0]),
            b"http://a.example/a b",
            "1996-11-04T14:21:00Z",
            b"text/html",
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
        (
            len(records[0] + records[1]),
            b"dns:a",
            "2000-02-29T23:59:59Z",
            b"text/html",
            b"",
        ),
    ]


def test_reports_corrupt_records_and_continues_parsing():
    def parse_outcomes(*parts):
        parsed = parse_arc(b"".join(parts))
        return [
            record.problem if isinstance(record, CorruptRecord) else record.content
            for record in parsed
        ]

    version_block, valid = build_arc_records(
        1, (b"http://a.example/", b"19990101000000", b"fine")
    )
    wrong_length = valid.replace(b" 4\n", b" 2\n")
    invalid_date = valid.replace(b"19990101", b"19990230")
    assert parse_outcomes(
        version_block,
        b"junk\nmore\n",
        valid,
        wrong_length,
        invalid_date,
        valid,
        valid[:-3],
    ) == [
        *(
            "not a header line",
            b"fine",
            "wrong length",
            "impossible date",
            b"fine",
            "wrong length",
        )
    ]
    assert parse_outcomes(valid, valid) == ["no version block"]
    assert parse_outcomes(version_block.replace(b"\n1 0", b"\n3 0"), valid) == [
        "unknown version"
    ]
    assert parse_outcomes(
        gzip.compress(version_block + valid), gzip.compress(valid)[:-12]
    ) == [b"fine", "broken compression"]


def test_gzip_member_of_any_size_ends_with_zero_byte():
    for data in (b"", b"x" * (2**24 + 5)):
        member = build_gzip_member(data, 1)
        assert member.endswith(b"\0") and gzip.decompress(member) == data


@pytest.fixture
def legacy(tmp_path):
    ftp_capture = (b"ftp://c.example/", b"20020101000000", PAYLOAD_WITH_FAKE_HEADERS)
    v1_records = build_arc_records(
        1,
        (
            b"http://b.example/\xfc x",
            b"20010101000000",
            HTTP_HEADERS + PAYLOAD_WITH_FAKE_HEADERS,
        ),
        ftp_capture,
    )
    empty_capture = (b"http://e.example/", b"20030101000000", HTTP_HEADERS)
    v2_records = build_arc_records(
        2,
        (
            b"http://a.example/",
            b"19990101000000",
            HTTP_HEADERS + PAYLOAD_WITH_FAKE_HEADERS,
        ),
        empty_capture,
        empty_capture,
    )
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "first.arc").write_bytes(b"".join(v1_records) + b"junk\n")
    (tmp_path / "arc" / "second.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return str(tmp_path / "arc")


def test_converts_captures_to_warc_with_duplicates_as_revisits_of_earliest(
    spark, legacy, tmp_path
):
    manifest_df = convert_arc(spark, legacy, str(tmp_path / "warc"))
    assert collect_sorted_tuples(
        manifest_df.select("file_name", "problem").dropna()
    ) == [("first.arc", "not a header line")]
    warc_df = read_warc(spark, str(tmp_path / "warc"))
    assert collect_sorted_tuples(
        warc_df.filter("url IS NOT NULL").select(
            "url", "date", "record_type", "http_head", "payload"
        )
    ) == [
        (
            "ftp://c.example/",
            "2002-01-01T00:00:00Z",
            "resource",
            b"",
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
        (
            "http://a.example/",
            "1999-01-01T00:00:00Z",
            "response",
            HTTP_HEADERS,
            PAYLOAD_WITH_FAKE_HEADERS,
        ),
        (
            "http://b.example/%FC%20x",
            "2001-01-01T00:00:00Z",
            "revisit",
            HTTP_HEADERS,
            b"",
        ),
        ("http://e.example/", "2003-01-01T00:00:00Z", "response", HTTP_HEADERS, b""),
        ("http://e.example/", "2003-01-01T00:00:00Z", "revisit", HTTP_HEADERS, b""),
    ]
    records_by_id = {record["record_id"]: record for record in collect_dicts(warc_df)}
    assert len(records_by_id) == 7
    revisits = [record for record in records_by_id.values() if record["refers_to"]]
    assert all(
        records_by_id[record["refers_to"]]["payload_digest"] == record["payload_digest"]
        for record in revisits
    )
    assert "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" in {
        record["payload_digest"] for record in revisits
    }

    members = []
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "warc").glob("part-*.warc.gz")
    )
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 7


def test_custom_ordering_and_min_revisit_bytes_change_revisits_but_not_ids(
    spark, legacy, tmp_path
):
    default_ids = collect_sorted_tuples(
        convert_arc(spark, legacy, str(tmp_path / "default"))
        .select("record_id")
        .dropna()
    )
    convert_arc(
        spark, legacy, str(tmp_path / "chosen"), col("file_name"), min_revisit_bytes=1
    )
    warc_df = read_warc(spark, str(tmp_path / "chosen")).filter(
        "record_type != 'warcinfo'"
    )
    assert collect_sorted_tuples(
        warc_df.filter("record_type = 'revisit'").select("url")
    ) == [("http://a.example/",)]
    assert collect_sorted_tuples(warc_df.select("record_id")) == default_ids


def test_read_warc_raises_on_digest_mismatch(spark, tmp_path):
    header = b"WARC/1.0\r\nWARC-Block-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\nContent-Length: 1\r\n\r\n"
    (tmp_path / "bad.warc").write_bytes(header + b"x\r\n\r\n")
    with pytest.raises(Exception, match="bad.warc is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_folder_returns_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []
