"""Test that every query handles empty input, such as a day without deliveries or a warehouse before its first load."""

from pathlib import Path

import pytest

from lotstar.catalog import QUERIES
from tests.awkward import build_edge_case_tables
from tests.support import write_tables

# The output schema that each query's consumers rely on.
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
# These queries report on every column, constraint or dimension, even when the input is empty.
FIXED_ROW_COUNTS = {
    "profile_raw_extract": 21,
    "check_text_lengths": 13,
    "check_column_constraints": 11,
    "check_star_constraints": 61,
    "report_placeholder_facts": 4,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    folder = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(build_edge_case_tables(), ())
    )

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return len(result_df.collect()), ", ".join(map(" ".join, result_df.dtypes))

    return run_ahead(
        test_empty_tables_give_an_empty_result_with_the_usual_columns, run_query
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_an_empty_result_with_the_usual_columns(results, name):
    assert results[name].result() == (
        FIXED_ROW_COUNTS.get(name, 0),
        EXPECTED_COLUMNS[name],
    )
