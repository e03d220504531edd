"""Helpers for building small test tables and comparing results."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotstar.schema import Table


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, using a Table or a DDL string as the schema."""
    spark_schema = StructType.fromDDL(
        schema.ddl if isinstance(schema, Table) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows),
        schema.ddl if isinstance(schema, Table) else schema,
    )


def write_tables(folder, tables):
    for table, rows in tables.items():
        pq.write_table(
            create_arrow_table(table, rows), Path(folder) / f"{table.name}.parquet"
        )
    return str(folder)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(record.values()) for record in collect_dicts(df))


def sort_rows(rows):
    """Sort rows with nulls first, comparing floats last because they may differ by rounding error."""

    def sort_key(row):
        exact_key = [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(expected)


def connect_duckdb(folder):
    """Return an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
