"""Test that each query with reference SQL matches the DuckDB result on every column that the SQL selects."""

import pytest

from lotstar.catalog import QUERIES
from lotstar.expected import load_expected_sql, has_expected_sql
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_tuples

QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if has_expected_sql(name)]


def assert_matches_sql(spark, name, folder):
    expected = connect_duckdb(folder).sql(load_expected_sql(name))
    expected_rows = expected.fetchall()
    assert expected_rows, "the tables give this query nothing to find"
    assert_same_rows(
        collect_sorted_tuples(QUERIES[name](spark, folder).select(expected.columns)),
        expected_rows,
    )


@pytest.fixture(scope="module")
def sample_checks(spark, sample_folder, run_ahead):
    return run_ahead(
        test_on_sample_tables,
        lambda name: assert_matches_sql(spark, name, sample_folder),
    )


@pytest.fixture(scope="module")
def awkward_checks(spark, awkward_folder, run_ahead):
    """Run the edge-case checks with auto-broadcast disabled, so join strategies match a full-size warehouse."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return run_ahead(
        test_on_awkward_tables,
        lambda name: assert_matches_sql(session, name, awkward_folder),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_on_awkward_tables(awkward_checks, name):
    awkward_checks[name].result()
