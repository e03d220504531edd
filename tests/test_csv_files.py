"""Test strict CSV reading and lossless writing. The malformed files are synthetic."""

import gzip
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import AnalysisException

from lotstar.plans.export import publish_csv, read_export
from lotstar.schema import EXTRACT_FILES, RAW_EXTRACT
from lotstar.session import session_settings
from lotstar.sources import csv_files, landing
from tests.rows import csv_line, raw_row
from tests.support import create_df, sort_rows, collect_sorted_tuples

RECEIVED_AT = datetime(2026, 1, 2)
COLUMNS = ("a", "b", "c")
FIELD_FRAGMENTS = [
    "x",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "é",
    "🍪",
    "\x00",
    "\ufeff",
]

BAD_FILES = {
    "h\n1,2\n": "not 3 fields",
    "h\n1,2,3,4\n": "not 3 fields",
    "h\n1,2,3\n\n4,5,6\n": "not 3 fields",
    "h\n1,2,3\n\r\n": "not 3 fields",
    'h\n1,"2\n2"\n': "not 3 fields",
    'h\n1,2"x,3\n': "broken quoting",
    'h\n1,2"x,3\n4,5"y,6\n': "broken quoting",
    'h\n1,"2"x,3\n': "broken quoting",
    'h\n1, "2",3\n': "broken quoting",
    'h\n1,2,3\n4,5,"6\n7,8,9\n': "broken quoting",
    "h\n1,2\r,3\n": "broken quoting",
    "h\n1,2,3\n4,5,6\r": "broken quoting",
    "﻿h\n4,5,6\r": "broken quoting",
}


def generate_records(seed, count, nulls=True):
    rng = Random(seed)

    def generate_field():
        return (
            None
            if nulls and rng.random() < 0.1
            else "".join(rng.choices(FIELD_FRAGMENTS, k=rng.randrange(5)))
        )

    return [
        (generate_field(), generate_field(), generate_field()) for _ in range(count)
    ]


def write_files(folder, contents):
    folder.mkdir()
    for i, content in enumerate(contents):
        (folder / f"{i}.csv").write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def collect_loaded_records(parsed_df):
    return collect_sorted_tuples(parsed_df.filter("status IS NULL").select(*COLUMNS))


def collect_file_statuses(parsed_df):
    status_df = parsed_df.filter("status IS NOT NULL").select(
        "file_name", "status", "reason", "records"
    )
    return {
        int(name.rsplit("/", 1)[1].removesuffix(".csv")): tuple(status_fields)
        for name, *status_fields in collect_sorted_tuples(status_df)
    }


@pytest.fixture(params=["whole", "split"])
def read(spark, request):
    """Yield a reader that either reads files whole or forces the large-file path with splits of a few lines."""
    size_limit = csv_files.WHOLE_FILE_BYTES if request.param == "whole" else 0
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield lambda folder: csv_files.read_folder(
            spark, folder, COLUMNS, whole_file_bytes=size_limit
        )


def test_read_preserves_values_exactly(read, tmp_path):
    lf_records = [*generate_records(1, 300), ("long", "line\n" * 400, None)]
    crlf_records = generate_records(2, 100)
    contents = [
        "\n".join(['odd " header', *map(csv_line, lf_records)]) + "\n",
        "\r\n".join(["\ufeffa,b,c", *map(csv_line, crlf_records)]),
        "only a header",
    ]
    parsed_df = read(write_files(tmp_path / "in", contents))
    assert collect_loaded_records(parsed_df) == sort_rows(lf_records + crlf_records)
    assert collect_file_statuses(parsed_df) == {
        0: ("good", None, 301),
        1: ("good", None, 100),
        2: ("good", None, 0),
    }


def test_malformed_file_is_rejected_with_reason(read, tmp_path):
    parsed_df = read(write_files(tmp_path / "in", [*BAD_FILES, "h\nkept,,\n"]))
    assert collect_loaded_records(parsed_df) == [("kept", None, None)]
    expected = {i: ("bad", reason, None) for i, reason in enumerate(BAD_FILES.values())}
    assert collect_file_statuses(parsed_df) == expected | {
        len(BAD_FILES): ("good", None, 1)
    }


def test_non_utf8_file_is_rejected(read, tmp_path):
    (tmp_path / "0.csv").write_bytes("h\nSüd,2,3\n".encode("latin-1"))
    assert collect_file_statuses(read(str(tmp_path))) == {0: ("bad", "bad UTF-8", None)}


def test_reports_status_for_empty_hidden_and_compressed_files(read, tmp_path):
    compressed = gzip.compress(b"h\n" + b"1,2,3\n" * 3000, mtime=0)
    files = {
        "a b.csv": b"",
        "_late.csv": b"h\n1,2,3",
        ".held/x.csv": b"h",
        "_SUCCESS": b"",
        "full.csv.gz": compressed,
    }
    for name, content in (
        files
        | {"tiny.csv": gzip.compress(b"h", mtime=0), "_day=1/a b%.csv": b"h\n1,2,3"}
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    parsed_df = read(str(tmp_path))
    status_df = parsed_df.filter("status IS NOT NULL")
    assert collect_sorted_tuples(
        status_df.selectExpr("split_part(file_name, '/', -1)", "status", "reason")
    ) == [
        ("_late.csv", "bad", "a name that hides it from Spark"),
        ("a%20b%25.csv", "good", None),
        ("a%20b.csv", "empty", None),
        ("full.csv.gz", "bad", "a compressed file"),
        ("tiny.csv", "bad", "a compressed file"),
        ("x.csv", "bad", "a name that hides it from Spark"),
    ]
    assert collect_loaded_records(parsed_df) == [("1", "2", "3")]


def test_whole_and_split_reads_match_on_randomly_corrupted_files(spark, tmp_path):
    rng = Random(6)

    def generate_corrupted_csv(seed):
        line_end = rng.choice(["\n", "\r\n"])
        content = (
            line_end.join(["h", *map(csv_line, generate_records(seed, 12))]) + line_end
        ).encode()
        offset = rng.choice([len(content) - 1, rng.randrange(len(content))])
        injected_bytes = rng.choice(
            [b"", b"", b'"', b"\r", b"\n", b",", b"\xc3", b"\xff"]
        )
        return (
            content[:offset]
            + injected_bytes
            + content[offset + rng.choice([0, 1, 1, 1000]) :]
        )

    folder = write_files(tmp_path / "in", map(generate_corrupted_csv, range(120)))
    whole_file_rows = collect_sorted_tuples(
        csv_files.read_folder(spark, folder, COLUMNS)
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert (
            collect_sorted_tuples(
                csv_files.read_folder(spark, folder, COLUMNS, whole_file_bytes=0)
            )
            == whole_file_rows
        )


def test_small_and_large_files_load_together(spark, tmp_path):
    large_file_records = generate_records(3, 50)
    folder = write_files(
        tmp_path / "in",
        ["h\n1,2,3", "\n".join(["h", *map(csv_line, large_file_records)])],
    )
    parsed_df = csv_files.read_folder(spark, folder, COLUMNS, whole_file_bytes=100)
    assert collect_loaded_records(parsed_df) == sort_rows(
        [("1", "2", "3"), *large_file_records]
    )


def test_long_field_is_not_truncated(spark):
    record = ('a""b' * 100_000, "x" * 300_000, None)
    files_df = create_df(
        spark, EXTRACT_FILES, [(1, "f", RECEIVED_AT, "h\n" + csv_line(record))]
    )
    assert collect_loaded_records(csv_files.parse_files(files_df, COLUMNS)) == [record]


def test_landing_preserves_parse_results_and_file_names(spark, tmp_path):
    contents = [*BAD_FILES, "h\n1,2,é", "h\r\n1,2,3\r\n", "h\n1,2,3\r", "\n", "", None]
    deliveries = [
        (-i, f"plant/{i % 5}.csv", RECEIVED_AT, content)
        for i, content in enumerate(contents)
    ]
    files_df = create_df(spark, EXTRACT_FILES, deliveries)
    landing.land_files(files_df, str(tmp_path / "landed"))
    landed_df = landing.read_deliveries(spark, str(tmp_path / "landed"), COLUMNS)
    assert collect_sorted_tuples(landed_df) == collect_sorted_tuples(
        csv_files.parse_files(files_df, COLUMNS)
    )
    assert len(list(tmp_path.glob("landed/**/"))) == 3


def test_writes_strict_csv_and_distinguishes_nulls_from_empty_strings(spark, tmp_path):
    rows = [*generate_records(4, 500), (None, None, None)]
    csv_files.write_csv(
        create_df(spark, "a string, b string, c string", rows), str(tmp_path / "out")
    )
    assert collect_loaded_records(
        csv_files.read_folder(spark, str(tmp_path / "out"), COLUMNS)
    ) == sort_rows(rows)
    assert {
        path.read_text().split("\n")[0] for path in (tmp_path / "out").glob("*.csv")
    } == {"a,b,c"}


def test_exported_extract_round_trips(spark, warehouse):
    rows = [record * 7 for record in generate_records(5, 500, nulls=False)]
    folder = publish_csv(warehouse, "trial", create_df(spark, RAW_EXTRACT, rows))
    assert collect_sorted_tuples(read_export(spark, folder)) == sort_rows(rows)


def test_export_writes_to_target_path_and_counts_rows_on_write(
    spark, warehouse, tmp_path, caplog, monkeypatch
):
    extract_df = create_df(spark, RAW_EXTRACT, [raw_row()] * 5)
    target = str(tmp_path / "for finance")
    monkeypatch.delattr(csv_files, "read_folder")
    with caplog.at_level("INFO", "lotstar"):
        assert publish_csv(warehouse, "trial", extract_df, target) == f"file:{target}"
    assert "for finance: 5 rows" in caplog.text
    assert caplog.text.count("Oat Thins") == 3
    with pytest.raises(AnalysisException, match="already exists"):
        publish_csv(warehouse, "trial", extract_df, target)


def test_identify_callback_receives_one_row_per_file(spark, tmp_path):
    input_row_counts = []

    def identify(df):
        input_row_counts.append(df.count())
        return df.withColumn("file_name", df.file_name.substr(-5, 5))

    folder = write_files(tmp_path / "in", ["h\n" + "1,2,3\n" * 50] * 2)
    parsed_df = csv_files.read_folder(spark, folder, COLUMNS, identify=identify)
    assert collect_sorted_tuples(
        parsed_df.filter(csv_files.IS_RECORD).groupBy("file_name").count()
    ) == [("0.csv", 50), ("1.csv", 50)]
    assert input_row_counts == [2]


@pytest.mark.parametrize("last", ["h\n4,5,6", ""])
def test_file_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch, last):
    folder = write_files(tmp_path / "in", ["h\n1,2,3", last])
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        lambda df: pytest.fail("one JVM call for each file"),
    )
    statuses = collect_file_statuses(csv_files.read_folder(spark, folder, COLUMNS))
    assert statuses == {
        0: ("good", None, 1),
        1: ("good", None, 1) if last else ("empty", None, None),
    }
