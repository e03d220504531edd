"""Deterministically inject realistic data quality defects into clean rows at configurable rates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotstar.functions.draws import RandomDraws
from lotstar.functions.text import alternating_case, title_cased
from lotstar.operators.joins import lookup
from lotstar.operators.reshape import rewrite
from lotstar.plans.export import as_text
from lotstar.schema import MEASURES, TEXT_COLUMNS

DEFAULT_SEED = 42
OUT_OF_RANGE_SCORE = 150


@dataclass(frozen=True)
class DefectRates:
    """The probability of each defect type: per row for `repeated`, and per value for the rest."""

    region_synonym: float = 0.20
    missing_text: float = 0.0
    missing_number: float = 0.0
    padded: float = 0.12
    recased: float = 0.18
    bad_number: float = 0.01
    repeated: float = 0.01


def inject_defects(
    df: DataFrame,
    key_columns: Sequence[str],
    rules_df: DataFrame,
    rates: DefectRates = DefectRates(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert typed rows to a dirty extract with `key_columns`, the 21 text columns and a `copies` count per row.

    Each value's defects are sampled independently, seeded by `key_columns`, which must not be extract columns. Regions
    are replaced only with synonyms that `rules_df` maps back to them, and dates are left intact.
    """
    draws = RandomDraws(seed, key_columns)

    def inject_synonym(column: str) -> str:
        should_replace = f"_synonyms IS NOT NULL AND {draws.happens('synonym', rates.region_synonym)}"
        return f"if({should_replace}, {draws.choice('which synonym', '_synonyms')}, {column})"

    def inject_invalid_number(column: str) -> str:
        invalid_value = (
            OUT_OF_RANGE_SCORE if column == "quality_test_score" else f"-1L * {column}"
        )
        return f"if({draws.happens(f'bad {column}', rates.bad_number)}, {invalid_value}, {column})"

    def inject_missing_value(column: str) -> str:
        rate = rates.missing_number if column in MEASURES else rates.missing_text
        return f"if({draws.happens(f'missing {column}', rate)}, '', {column})"

    def inject_whitespace(column: str) -> str:
        return f"if({draws.happens(f'padded {column}', rates.padded)}, '  ' || {column} || '   ', {column})"

    def randomize_case(column: str) -> str:
        variants = (
            f"lower({column})",
            f"upper({column})",
            title_cased(column),
            alternating_case(column),
        )
        branches = " ".join(
            f"WHEN {index} THEN {variant}" for index, variant in enumerate(variants, 1)
        )
        random_case_expr = f"CASE {draws.integer(f'case of {column}', 1, len(variants))} {branches} END"
        return f"if({draws.happens(f'recased {column}', rates.recased)}, {random_case_expr}, {column})"

    return (
        lookup(df, _get_region_synonyms(rules_df), ["region"], "left")
        .transform(rewrite, ["region"], inject_synonym)
        .transform(rewrite, MEASURES, inject_invalid_number)
        .transform(as_text, keep=key_columns)
        .transform(rewrite, (*TEXT_COLUMNS, *MEASURES), inject_missing_value)
        .transform(rewrite, TEXT_COLUMNS, randomize_case)
        .transform(rewrite, TEXT_COLUMNS, inject_whitespace)
        .selectExpr(
            "*", f"if({draws.happens('repeated', rates.repeated)}, 2, 1) AS copies"
        )
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and drop the `copies` column."""
    return df.selectExpr("*", "explode(sequence(1, copies)) AS _copy").drop(
        "copies", "_copy"
    )


def _get_region_synonyms(rules_df: DataFrame) -> DataFrame:
    return (
        rules_df.filter("column_name = 'region' AND match_kind = 'equals'")
        .groupBy(col("canonical").alias("region"))
        .agg(expr("sort_array(collect_list(pattern)) AS _synonyms"))
    )
