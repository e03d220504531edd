"""Reconcile an extract with the star schema: surrogate key lookups, load outcomes and changed measures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, trunc

from lotstar.operators.cleansing import clean_extract, cleaned_text
from lotstar.operators.constraints import too_long
from lotstar.operators.dedup import deduplicate
from lotstar.operators.dimensions import with_dimension_ids, join_dimensions
from lotstar.operators.joins import lookup
from lotstar.operators.name_rules import NameRules
from lotstar.operators.reshape import rewrite, stack, sum_columns
from lotstar.schema import (
    BATCHES,
    DIMENSIONS,
    FACT_KEY,
    FACTS,
    GRAIN,
    MEASURES,
    STAGED_CLEAN,
    TEXT_COLUMNS,
    Table,
)
from lotstar.sources.scratch import materialize

_NATURAL_KEYS = (
    "production_date",
    "batch_number",
    "plant_name",
    "city",
    "country",
    "sku_code",
)


def resolve_surrogate_keys(
    raw: DataFrame, rules: NameRules, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Look up surrogate keys for each distinct natural key in the extract, returning null where there is no match."""
    cleaned = clean_extract(raw.select(*_NATURAL_KEYS), rules)
    is_resolved = " AND ".join(f"{column} IS NOT NULL" for column in FACT_KEY)
    return (
        with_dimension_ids(
            cleaned.selectExpr(*_NATURAL_KEYS, "production_date AS full_date"),
            dimensions,
            "left",
        )
        .groupBy(*_NATURAL_KEYS, *FACT_KEY)
        .agg(expr(f"{is_resolved} AS resolved"), count("*").alias("row_count"))
    )


def count_load_outcomes(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Count the raw rows that are quarantined, deduplicated, collapsed or loaded as facts, by production month."""
    per_grain = (
        clean_extract(raw.select("production_date", *TEXT_COLUMNS), rules)
        .selectExpr(
            *GRAIN,
            "city",
            "country",
            f"{' OR '.join(too_long(STAGED_CLEAN).values())} AS too_long",
        )
        .groupBy(*GRAIN)
        .agg(
            count("*").alias("raw_rows"),
            count_if("too_long").alias("too_long_rows"),
            expr("min(if(too_long, NULL, struct(city, country))) AS staged_place"),
        )
    )
    per_fact = per_grain.groupBy(
        "production_date", "batch_number", "plant_name", "sku_code", "staged_place"
    ).agg(
        *sum_columns("raw_rows", "too_long_rows"),
        count("staged_place").alias("staged_rows"),
    )
    return per_fact.groupBy(trunc("production_date", "month").alias("month")).agg(
        *sum_columns("raw_rows", "too_long_rows"),
        expr("sum(raw_rows - too_long_rows - staged_rows) AS duplicate_rows"),
        *sum_columns("staged_rows"),
        expr("sum(staged_rows) - count(staged_place) AS collapsed_rows"),
        count("staged_place").alias("fact_rows"),
    )


def diff_resent_facts(
    raw: DataFrame, rules: NameRules, star: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the measures that differ between each stored fact and its latest re-sent row.

    Few extract rows belong to a stored batch, and few stored batches are re-sent, so both sides are filtered
    to the overlapping batches before the join.
    """
    normalized = rewrite(
        raw.select(*_NATURAL_KEYS, *MEASURES, "received_at"),
        ["batch_number"],
        cleaned_text,
    )
    matched = lookup(
        normalized, star[BATCHES].select("batch_number"), ["batch_number"], "left_semi"
    )
    resent = clean_extract(matched, rules).drop("date_id")
    with_age = resent.selectExpr("*", "TIMESTAMP_NTZ '1970-01-01' - received_at AS age")
    latest = materialize(deduplicate(with_age, _NATURAL_KEYS, ["age"]))

    dimensions = {
        table: star[table].select(table.id_column, *table.natural_key)
        for table in DIMENSIONS
    }
    dimensions[BATCHES] = materialize(
        dimensions[BATCHES].join(
            latest.select("batch_number").distinct(), "batch_number"
        )
    )
    stored = star[FACTS].withColumnsRenamed(
        {measure: f"stored_{measure}" for measure in MEASURES}
    )
    denormalized = join_dimensions(stored, dimensions).withColumnRenamed(
        "full_date", "production_date"
    )
    joined = denormalized.join(latest, list(_NATURAL_KEYS))
    entries = {
        measure: {"stored_value": f"stored_{measure}", "resent_value": measure}
        for measure in MEASURES
    }
    return (
        stack(joined, [*FACT_KEY, "received_at"], "measure", entries)
        .filter("stored_value != resent_value")
        .select(*FACT_KEY, "measure", "stored_value", "resent_value", "received_at")
    )
