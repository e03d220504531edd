"""Audit how well the name standardization rules cover incoming spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from lotstar.functions.text import capitalized, literal, normalize_name
from lotstar.operators.cleansing import TEXT_FORMATS
from lotstar.operators.fuzzy import with_nearest_name
from lotstar.operators.name_rules import NAME_RULE_COLUMNS, with_matching_rules
from lotstar.operators.reshape import stack, sum_columns


def match_spellings_to_rules(
    raw: DataFrame, rules: DataFrame, columns: Sequence[str] = NAME_RULE_COLUMNS
) -> DataFrame:
    """Return each column's distinct spellings with their `row_count` and matching `rules` in priority order."""
    spellings = (
        stack(
            raw,
            [],
            "column_name",
            {column: {"spelling": normalize_name(column)} for column in columns},
        )
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    return with_matching_rules(spellings, rules)


def build_spelling_map(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each spelling to its cleaned value and the rule applied, if any."""
    defaults = ", ".join(
        f"{literal(column)}, {literal(TEXT_FORMATS[column].default)}"
        for column in NAME_RULE_COLUMNS
    )
    fallback_expr = (
        f"if(spelling = '', map({defaults})[column_name], {capitalized('spelling')})"
    )
    return match_spellings_to_rules(raw, rules).selectExpr(
        "column_name",
        "spelling",
        f"coalesce(get(rules, 0).canonical, {fallback_expr}) AS clean_value",
        "get(rules, 0).rule_id AS rule_id",
        "row_count",
    )


def compute_rule_coverage(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the rows each rule matches and is applied to, and classify the rule as active, shadowed or unused."""
    matches = (
        match_spellings_to_rules(raw, rules)
        .selectExpr("posexplode(rules.rule_id) AS (place, rule_id)", "row_count")
        .selectExpr(
            "rule_id",
            "row_count AS matched_rows",
            "if(place = 0, row_count, 0) AS won_rows",
        )
    )
    status_expr = "CASE WHEN matched_rows = 0 THEN 'unused' WHEN won_rows = 0 THEN 'shadowed' ELSE 'active' END"
    return (
        matches.union(rules.selectExpr("rule_id", "0", "0"))
        .groupBy("rule_id")
        .agg(*sum_columns("matched_rows", "won_rows"))
        .selectExpr("*", f"{status_expr} AS status")
    )


def suggest_plant_names(
    raw: DataFrame, rules: DataFrame, plants: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy match plant spellings that would create new dimension members against the stored plant names."""
    candidates = plants.selectExpr("plant_name AS name", "lower(plant_name) AS form")
    unmatched = (
        match_spellings_to_rules(raw, rules, ["plant_name"])
        .filter("spelling != '' AND size(rules) = 0")
        .select("spelling", "row_count")
    )
    return with_nearest_name(unmatched, "spelling", candidates, max_distance).filter(
        "distance IS DISTINCT FROM 0"
    )
