"""Locate and read a job's input tables.

The input folder either contains each table as `<name>.parquet` or is a warehouse in which the table is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotstar.operators.name_rules import NameRules
from lotstar.schema import DIMENSIONS, NAME_RULES, RAW_EXTRACT, STAR, Table
from lotstar.sources.scratch import scratch_folder
from lotstar.sources.warehouse import Release, Warehouse, read_parquet


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas from a consistent snapshot."""
    release = Warehouse(spark, folder).current()
    return [
        read_parquet(spark, table, _resolve_paths(release, table)) for table in tables
    ]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return read_tables(spark, folder, table)[0]


def read_extract(spark: SparkSession, folder: str) -> tuple[DataFrame, NameRules]:
    """Read the raw extract and the name rules used to clean it."""
    raw_df, rules_df = read_tables(spark, folder, RAW_EXTRACT, NAME_RULES)
    return raw_df, NameRules(rules_df)


def read_star(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    """Read the fact table and its four dimensions."""
    return dict(zip(STAR, read_tables(spark, folder, *STAR)))


def read_dimensions(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    return dict(zip(DIMENSIONS, read_tables(spark, folder, *DIMENSIONS)))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse for a dry run."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def copy_tables(folder: str, target: Warehouse, *tables: Table) -> Warehouse:
    """Create writable shallow clones of tables in `target`. Sharing files is safe because loads never modify them."""
    release = Warehouse(target.spark, folder).current()
    load = target.begin()
    load.truncate(*tables)
    for table in tables:
        load.attach(table, _resolve_paths(release, table))
    load.publish()
    return target


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Publish `df` as a table, overwriting any existing table of that name, and return the written data."""
    load = warehouse.begin()
    written_df = load.replace(Table.like(name, df), df)
    load.publish()
    return written_df


def _resolve_paths(release: Release, table: Table) -> list[str]:
    return (
        release.paths(table)
        if release.has(table)
        else [release.warehouse.folder / f"{table.name}.parquet"]
    )
