"""Derive dimension members and keyed facts from cleaned rows. Loads are insert-only: existing rows never change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from lotstar.functions.dates import calendar_attributes
from lotstar.operators.cleansing import clean_extract
from lotstar.operators.dedup import get_rows_to_insert
from lotstar.operators.joins import exclude_existing_keys, lookup_all
from lotstar.operators.name_rules import NameRules
from lotstar.operators.numbering import assign_ids
from lotstar.operators.reshape import alias_exprs
from lotstar.schema import BATCHES, DATES, FACT_KEY, MEASURES, PLANTS, PRODUCTS, Table


def source_columns(dimension: Table) -> tuple[str, ...]:
    """Return the extract columns that a dimension is built from."""
    return (
        ("production_date",)
        if dimension is DATES
        else (*dimension.natural_key, *dimension.attributes)
    )


def clean_dimension_source(
    raw_df: DataFrame, dimension: Table, rules: NameRules | None
) -> DataFrame:
    """Clean a dimension's source columns and add `copies`, the number of raw rows that each row represents.

    Dates, plants and products have low cardinality, so they are aggregated first to clean each distinct row once.
    """
    columns = source_columns(dimension)
    if dimension is BATCHES:
        return clean_extract(raw_df.selectExpr(*columns, "1L AS copies"))
    return clean_extract(
        raw_df.groupBy(*columns).agg(count("*").alias("copies")), rules
    )


def new_members(
    staged: DataFrame,
    dimension: Table,
    stored: DataFrame,
    highest_id: int,
    priority: Sequence[str] = (),
) -> DataFrame:
    """Build one member for each staged natural key missing from `stored`, with a surrogate key above `highest_id`.

    Attributes come from the rows that sort first by the `priority` columns.
    """
    if dimension is DATES:
        dates_df = staged.select("production_date").distinct()
        return exclude_existing_keys(
            dates_df.selectExpr(*alias_exprs(calendar_attributes("production_date"))),
            stored,
            DATES.primary_key,
        )
    key = dimension.natural_key
    candidates_df, order_by = _get_candidate_members(staged, dimension, priority)
    new_df = get_rows_to_insert(candidates_df, stored, key, order_by).select(
        *key, *dimension.attributes
    )
    return assign_ids(new_df, key, highest_id, dimension.id_column)


def with_dimension_ids(
    df: DataFrame, dimensions: Mapping[Table, DataFrame], how: str = "inner"
) -> DataFrame:
    """Look up each dimension's surrogate key by natural key. Duplicate natural keys resolve to the lowest id."""
    id_lookups = [
        (
            dim_df.select(*dimension.natural_key, dimension.id_column),
            dimension.natural_key,
        )
        for dimension, dim_df in dimensions.items()
    ]
    return lookup_all(df, id_lookups, how, lowest=True)


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Inner join facts to their dimensions by id, dropping facts with a missing member."""
    return lookup_all(
        facts,
        [(dim_df, dimension.primary_key) for dimension, dim_df in dimensions.items()],
    )


def new_facts(
    staged: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    stored: DataFrame,
    priority: Sequence[str] = (),
) -> DataFrame:
    """Return one fact per new (batch, plant, product, date) key, keeping the first by `priority`, then by measures.

    The small dimensions are joined first, so their text columns are pruned before the batch lookup's shuffle.
    The lookups are left joins so that a missing member fails the not-null check instead of silently dropping a fact.
    """
    keyed_df = with_dimension_ids(
        staged,
        {table: dimensions[table] for table in (PLANTS, PRODUCTS, BATCHES)},
        "left",
    )
    source_df = keyed_df.selectExpr(
        *(f"bigint({column}) AS {column}" for column in FACT_KEY), *priority, *MEASURES
    )
    return get_rows_to_insert(source_df, stored, FACT_KEY)


def _get_candidate_members(
    staged: DataFrame, dimension: Table, priority: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the candidate attribute sets for each natural key, and the columns to rank them by.

    Plants and products use the most frequent set, so a one-off typo does not become a member's permanent name.
    Batches have about one row each, so they skip the frequency count, which saves a shuffle of the largest dimension.
    """
    key = dimension.natural_key
    columns = [*key, *dimension.attributes]
    if dimension is BATCHES:
        return staged.select(*priority, *columns), list(priority)
    variants_df = staged.groupBy(*priority, *columns).agg(
        expr("-sum(copies) AS _rarity")
    )
    return variants_df, [*priority, "_rarity"]
