"""Merge an unvalidated data mart, which has its own surrogate ids, into the warehouse by natural key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from lotstar.functions.text import concat_matching_labels
from lotstar.operators.constraints import column_checks, foreign_key_name
from lotstar.operators.dedup import deduplicate
from lotstar.operators.dimensions import new_members, with_dimension_ids
from lotstar.operators.joins import exclude_existing_keys, lookup, lookup_all
from lotstar.plans.star import verify_load
from lotstar.schema import DATES, DIMENSIONS, FACT_KEY, FACTS, MEASURES, Table
from lotstar.session import map_concurrently
from lotstar.sources.scratch import materialize, scratch_scope
from lotstar.sources.warehouse import Load, Warehouse

_IS_VALID = "broken_constraints = ''"


def mart_table(table: Table) -> Table:
    """Return the mart's counterpart of a warehouse table."""
    return Table(table.name.replace("dw_", "mart_"), table.types)


def mart_quarantine_table(table: Table) -> Table:
    """Return the table holding the last merge's invalid source rows, unchanged, with the constraints they violate."""
    return Table(
        f"stg_{mart_table(table).name}_quarantine",
        {**table.types, "broken_constraints": "string"},
    )


def id_map_table(dimension: Table) -> Table:
    """Return the table mapping each valid dimension member's `mart_id` to its `warehouse_id`."""
    return Table(
        f"{mart_table(dimension).name}_ids",
        {"mart_id": "bigint", "warehouse_id": "bigint"},
        ("mart_id",),
    )


# Valid facts from the last merge, with both mart and warehouse ids.
MAPPED_FACTS = Table(
    "stg_mart_fact",
    {**FACTS.types, **{f"warehouse_{column}": "bigint" for column in FACT_KEY}},
)


def merge_star(warehouse: Warehouse, mart: Mapping[Table, DataFrame]) -> Load:
    """Insert the mart's valid dimension members and facts missing from the warehouse. Existing rows are never updated.

    A member is invalid if it has a null or over-length string, or shares its id with a different row. A fact is invalid
    if it has a null or references a missing or invalid member. Facts are deduplicated by key, keeping the row with the
    smallest measures. Nothing is published unless every constraint holds, and a rerun inserts nothing.
    """
    load = warehouse.begin()
    with scratch_scope():
        id_maps = map_concurrently(
            load.spark,
            lambda table: _merge_dimension(load, table, mart[table]),
            DIMENSIONS,
        )
        source_df = rekey_facts(
            _quarantine_invalid_rows(
                load, _map_fact_ids(mart[FACTS], id_maps), FACTS, MAPPED_FACTS
            )
        )
        load.touch(source_df, FACTS)
        load.append(
            FACTS,
            exclude_existing_keys(
                deduplicate(source_df, FACT_KEY), load.touched(FACTS), FACT_KEY
            ),
        )
        verify_load(load)
    load.publish()
    return load


def rekey_facts(mapped_facts_df: DataFrame) -> DataFrame:
    """Replace the mart ids of mapped facts with their warehouse ids."""
    return mapped_facts_df.selectExpr(
        *(f"warehouse_{column} AS {column}" for column in FACT_KEY), *MEASURES
    )


def _merge_dimension(load: Load, dimension: Table, source_df: DataFrame) -> DataFrame:
    """Insert a dimension's new members and return its mart-to-warehouse id map."""
    id_column = dimension.id_column
    staging_table = Table(f"stg_{mart_table(dimension).name}", dimension.types)
    valid_df = _quarantine_invalid_rows(
        load, _validate_members(source_df, dimension), dimension, staging_table
    )
    load.touch(valid_df, dimension)
    existing_df = load.touched(dimension)
    if dimension is DATES:
        load.append(
            DATES, exclude_existing_keys(valid_df, existing_df, DATES.primary_key)
        )
        return load.replace(
            id_map_table(DATES),
            valid_df.selectExpr("date_id AS mart_id", "date_id AS warehouse_id"),
        )
    new_members_df = new_members(
        valid_df.withColumn("copies", lit(1)),
        dimension,
        existing_df,
        load.highest_id(dimension),
    )
    load.append(dimension, new_members_df)
    mapped_df = with_dimension_ids(
        valid_df.withColumnRenamed(id_column, "mart_id"),
        {dimension: load.touched(dimension)},
    )
    return load.replace(
        id_map_table(dimension), mapped_df.withColumnRenamed(id_column, "warehouse_id")
    )


def _validate_members(source_df: DataFrame, dimension: Table) -> DataFrame:
    """Return the distinct source rows, with any violations listed in `broken_constraints`."""
    id_column = dimension.id_column
    distinct_df = materialize(source_df.select(*dimension.columns).distinct())
    duplicate_ids_df = materialize(
        distinct_df.groupBy(id_column)
        .agg(count("*").alias("claims"))
        .filter("claims > 1")
    )
    checks = column_checks(distinct_df, dimension) | {
        f"primary_key({id_column})": "claims > 1"
    }
    joined_df = lookup(distinct_df, duplicate_ids_df, [id_column], "left")
    return joined_df.selectExpr(
        *dimension.columns, f"{concat_matching_labels(checks)} AS broken_constraints"
    )


def _map_fact_ids(facts_df: DataFrame, id_maps: list[DataFrame]) -> DataFrame:
    """Look up warehouse ids and validate foreign keys with a single join per dimension."""
    checks = column_checks(facts_df, FACTS)
    lookups = []
    for dimension, id_map_df in zip(DIMENSIONS, id_maps):
        column = dimension.id_column
        lookups.append((id_map_df.toDF(column, f"warehouse_{column}"), [column]))
        checks[foreign_key_name(dimension)] = (
            f"{column} IS NOT NULL AND warehouse_{column} IS NULL"
        )
    return lookup_all(facts_df, lookups, "left").selectExpr(
        "*", f"{concat_matching_labels(checks)} AS broken_constraints"
    )


def _quarantine_invalid_rows(
    load: Load, checked_df: DataFrame, table: Table, staging_table: Table
) -> DataFrame:
    load.truncate(staging_table, mart_quarantine_table(table))
    valid_df, _ = load.route(
        checked_df, {staging_table: _IS_VALID, mart_quarantine_table(table): "true"}
    )
    return valid_df
