"""Test writing multiple deliveries to the landing zone. The file contents are synthetic."""

from datetime import datetime

import pytest

from lotstar.schema import EXTRACT_FILES
from lotstar.sources import csv_files, landing
from tests.support import create_df, collect_sorted_tuples

COLUMNS = ("a", "b", "c")
FILE_CONTENTS = ["h\n1,2,é", "h\r\n1,2,3\r\n", "h\n1,2,3\r", 'h\n1,"2\n",3\n', "\n"]


@pytest.fixture
def files(spark):
    contents = enumerate([*FILE_CONTENTS, "", None])
    return create_df(
        spark,
        EXTRACT_FILES,
        [(i, "a.csv", datetime(2026, 1, 2), text) for i, text in contents],
    )


def test_each_non_empty_delivery_lands_as_one_byte_identical_file(files, tmp_path):
    landing_path = tmp_path / "in box%"
    landing.land_files(files, str(landing_path))
    assert sorted(
        path.read_bytes().decode() for path in landing_path.glob("files/part-*")
    ) == sorted(FILE_CONTENTS)
    assert len(list(landing_path.glob("files/*"))) == len(FILE_CONTENTS)
    assert sorted(path.name for path in landing_path.iterdir()) == [
        "deliveries.parquet",
        "files",
    ]


def test_landing_supports_hadoop_only_file_systems(spark, files, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./in", tmp_path.as_uri()
    )
    landing.land_files(files, "viewfs://landing/in/landed")
    landed_df = landing.read_deliveries(spark, "viewfs://landing/in/landed", COLUMNS)
    assert collect_sorted_tuples(landed_df) == collect_sorted_tuples(
        csv_files.parse_files(files, COLUMNS)
    )
