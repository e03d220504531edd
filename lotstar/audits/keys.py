"""Report constraint violations in stored and incoming fact rows, with enough detail to fix them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from lotstar.functions.numbers import overflows
from lotstar.functions.text import literal
from lotstar.operators.cleansing import MAX_SCORE
from lotstar.operators.constraints import find_orphans
from lotstar.operators.joins import prefilter_by_keys
from lotstar.operators.reshape import aggregate_and_stack, union_all
from lotstar.schema import FACT_BACKFILL, FACT_KEY, FACTS, MEASURES, Table
from lotstar.sources.warehouse import conform_to_schema

_UPPER_BOUNDS = {"quality_test_score": MAX_SCORE, "units_rejected": "units_produced"}


def count_column_violations(incoming: DataFrame) -> DataFrame:
    """Count values per column that are null, overflow the fact table's type, would be rounded or are out of range."""

    def build_count_exprs(column: str, sql_type: str) -> dict[str, str]:
        out_of_range = f"{column} < 0 OR {column} > {_UPPER_BOUNDS.get(column, 'NULL')}"
        return {
            "null_rows": f"count_if({column} IS NULL)",
            "overflow_rows": f"count_if({overflows(column, sql_type)})",
            "rounded_rows": f"count_if(try_cast({column} AS {sql_type}) != {column})",
            "out_of_range_rows": (
                f"count_if({out_of_range})" if column in MEASURES else "0L"
            ),
        }

    entries = {
        column: build_count_exprs(column, sql_type)
        for column, sql_type in FACTS.types.items()
    }
    return aggregate_and_stack(incoming, [], "column_name", entries)


def find_primary_key_violations(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """Find keys that would violate the primary key constraint if the incoming rows were appended as is."""
    stored = conform_to_schema(
        prefilter_by_keys(facts, incoming, FACT_KEY), FACT_BACKFILL
    )
    combined = (
        conform_to_schema(incoming, FACT_BACKFILL)
        .selectExpr("*", "false AS stored")
        .union(stored.selectExpr("*", "true"))
    )
    violation_expr = f"""CASE
        WHEN {" OR ".join(f"{column} IS NULL" for column in FACT_KEY)} THEN 'null_key'
        WHEN stored_rows > 0 AND offered_rows > 0 THEN 'already_stored'
        WHEN offered_rows > 1 THEN 'repeated' END"""
    return (
        combined.groupBy(*FACT_KEY)
        .agg(
            expr("count_if(stored) AS stored_rows"),
            expr("count_if(NOT stored) AS offered_rows"),
            expr(f"count(DISTINCT struct({', '.join(MEASURES)})) AS versions"),
        )
        .selectExpr(
            *FACT_KEY,
            f"{violation_expr} AS violation",
            "stored_rows",
            "offered_rows",
            "versions",
        )
        .filter("violation IS NOT NULL")
    )


def find_foreign_key_violations(
    fact_tables: Mapping[str, DataFrame], dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Find orphaned foreign keys in each named fact table, with a row count per key."""
    facts = union_all(
        df.select(lit(name).alias("table_name"), *FACT_KEY)
        for name, df in fact_tables.items()
    )
    orphans = (
        find_orphans(
            facts.select("table_name", dimension.id_column),
            members,
            dimension.id_column,
        ).selectExpr(
            "table_name",
            f"{literal(dimension.id_column)} AS column_name",
            f"{dimension.id_column} AS orphan_id",
        )
        for dimension, members in dimensions.items()
    )
    return (
        union_all(orphans)
        .groupBy("table_name", "column_name", "orphan_id")
        .agg(count("*").alias("row_count"))
    )
