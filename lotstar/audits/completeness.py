"""Completeness audits: invalid rows per plant, and the share of production assigned to placeholder members."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from lotstar.functions.dates import UNKNOWN_DATE
from lotstar.functions.numbers import ratio
from lotstar.functions.text import literal
from lotstar.operators.cleansing import (
    HAS_MISSING_KEY,
    TEXT_FORMATS,
    TYPED_COLUMNS,
    clamp_measure,
    clean_extract,
    parsed,
)
from lotstar.operators.joins import lookup_all
from lotstar.operators.name_rules import NameRules
from lotstar.operators.reshape import (
    aggregate_and_stack,
    rewrite,
    sum_columns,
    union_all,
)
from lotstar.operators.sizing import repartition_small_input
from lotstar.schema import DATES, DIMENSIONS, FACTS, KEY_COLUMNS, MEASURES, Table
from lotstar.sources.scratch import materialize

# Evaluated after the date and measures are parsed, but before they are defaulted or clamped.
_QUALITY_ISSUE_CONDITIONS = {
    "bad_date_rows": "production_date IS NULL",
    "missing_key_rows": HAS_MISSING_KEY,
    "repaired_measure_rows": " OR ".join(
        f"{measure} IS DISTINCT FROM {clamp_measure(measure)}" for measure in MEASURES
    ),
}


def summarize_delivery_quality(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Count rows in which cleaning defaults or corrects a value, by plant name and delivery month."""
    checks = {
        **_QUALITY_ISSUE_CONDITIONS,
        "faulty_rows": " OR ".join(_QUALITY_ISSUE_CONDITIONS.values()),
    }
    typed = rewrite(
        repartition_small_input(
            raw.select(*KEY_COLUMNS, *TYPED_COLUMNS, "received_at")
        ),
        TYPED_COLUMNS,
        parsed,
    )
    counts_by_spelling = typed.groupBy(
        "plant_name", expr("trunc(date(received_at), 'month') AS month")
    ).agg(
        count("*").alias("row_count"),
        *(expr(f"count_if({check}) AS {name}") for name, check in checks.items()),
    )
    return (
        clean_extract(counts_by_spelling, rules)
        .groupBy("plant_name", "month")
        .agg(*sum_columns("row_count", *checks))
        .selectExpr("*", "faulty_rows / row_count AS faulty_share")
    )


def compute_placeholder_shares(star: Mapping[Table, DataFrame]) -> DataFrame:
    """Count each dimension's facts with a placeholder in the natural key, and their share of units and emissions.

    The few placeholder members are materialized first so they are broadcast even when the dimension is very large.
    """
    unknown_ids = materialize(
        union_all(
            _get_placeholder_ids(dimension, star[dimension]) for dimension in DIMENSIONS
        )
    )

    def build_flag_lookup(dimension: Table) -> tuple[DataFrame, tuple[str, ...]]:
        dimension_ids = unknown_ids.select(dimension.id_column).dropna()
        return (
            dimension_ids.selectExpr("*", f"true AS unknown_{dimension.name}"),
            dimension.primary_key,
        )

    def build_metrics(flag_column: str) -> dict[str, str]:
        def build_share_expr(measure: str) -> str:
            return ratio(f"sum(if({flag_column}, {measure}, 0))", f"sum({measure})")

        return {
            "facts": f"count_if({flag_column})",
            "units_share": build_share_expr("units_produced"),
            "emissions_share": build_share_expr("carbon_emissions_kg_co2e"),
        }

    flagged_facts = lookup_all(
        star[FACTS], [build_flag_lookup(dimension) for dimension in DIMENSIONS], "left"
    )
    entries = {
        dimension.name: build_metrics(f"unknown_{dimension.name}")
        for dimension in DIMENSIONS
    }
    return aggregate_and_stack(flagged_facts, [], "dimension", entries)


def _get_placeholder_ids(dimension: Table, members: DataFrame) -> DataFrame:
    def get_placeholder(column: str) -> str:
        return (
            UNKNOWN_DATE
            if dimension is DATES
            else literal(TEXT_FORMATS[column].default)
        )

    has_placeholder = " OR ".join(
        f"{column} = {get_placeholder(column)}" for column in dimension.natural_key
    )
    return members.filter(has_placeholder).select(dimension.id_column)
