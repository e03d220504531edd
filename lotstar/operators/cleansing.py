"""Convert raw string extracts into typed, standardized rows without nulls."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from lotstar.functions.dates import UNKNOWN_DATE, date_key, is_iso_shaped, parse_date
from lotstar.functions.numbers import clamp, is_number, parse_number
from lotstar.functions.text import capitalized, is_blank, literal, normalize_name
from lotstar.operators.name_rules import NAME_RULE_COLUMNS, NameRules
from lotstar.operators.reshape import alias_exprs
from lotstar.operators.sizing import repartition_small_input
from lotstar.schema import KEY_COLUMNS, MEASURE_TYPES, MEASURES

MAX_SCORE = 100
TYPED_COLUMNS = ("production_date", *MEASURES)
# True if any key column of a raw row is blank.
HAS_MISSING_KEY = " OR ".join(map(is_blank, KEY_COLUMNS))


@dataclass(frozen=True)
class TextFormat:
    """The case conversion for a text column and its default value for blanks."""

    case: Callable[[str], str]
    default: str


def as_written(text: str) -> str:
    return text


def upper_cased(text: str) -> str:
    return f"upper({text})"


# The warehouse's casing and default value for each text column.
TEXT_FORMATS = {
    "batch_number": TextFormat(as_written, "B-UNKNOWN"),
    "shift": TextFormat(upper_cased, "A"),
    "line_number": TextFormat(upper_cased, "L1"),
    "plant_name": TextFormat(capitalized, "Unknown Plant"),
    "city": TextFormat(capitalized, "Unknown City"),
    "country": TextFormat(capitalized, "Unknown Country"),
    "region": TextFormat(capitalized, "Unknown Region"),
    "continent": TextFormat(capitalized, "Unknown Continent"),
    "sku_code": TextFormat(upper_cased, "UNKNOWN_SKU"),
    "product_name": TextFormat(capitalized, "Unknown Product"),
    "product_line": TextFormat(capitalized, "Unknown Line"),
    "category": TextFormat(capitalized, "Unknown Category"),
    "packaging_type": TextFormat(capitalized, "Unknown Packaging"),
}
# Variant that uppercases batch numbers, so `b-1` and `B-1` identify the same batch.
UPPERCASE_BATCH_FORMATS = {
    **TEXT_FORMATS,
    "batch_number": replace(TEXT_FORMATS["batch_number"], case=upper_cased),
}

# Upper bounds for measures, evaluated against the parsed row. The lower bound is always 0.
UPPER_BOUNDS = {
    "units_rejected": clamp("units_produced", 0),
    "quality_test_score": MAX_SCORE,
}


def clean_extract(
    raw_df: DataFrame,
    rules: NameRules | None = None,
    *,
    strict: bool = False,
    styles: Mapping[str, TextFormat] = TEXT_FORMATS,
) -> DataFrame:
    """Clean the extract columns present in `raw_df`, keeping every row and passing other columns through.

    Text is trimmed, mapped by `rules` or else case-normalized, and defaulted when blank. Unparseable dates become
    2000-01-01, and `date_id` is added after the date column. Unparseable or negative numbers become 0; the score
    is capped at 100 and rejected units at produced units.

    With `strict`, a well-formed but out-of-range value (30 February, a numeric overflow) fails the job instead.
    """
    rule_cols = [
        column for column in raw_df.columns if rules and column in NAME_RULE_COLUMNS
    ]

    def parse_column(column: str) -> str:
        if column in TYPED_COLUMNS:
            return _parse_or_fail(column) if strict else parsed(column)
        if column in rule_cols:
            return normalize_name(column)
        return f"trim({column})" if column in styles else column

    df = repartition_small_input(raw_df).selectExpr(
        *alias_exprs({column: parse_column(column) for column in raw_df.columns})
    )
    if rule_cols:
        df = rules.with_standard_names(df, rule_cols)

    exprs = {}
    for column in raw_df.columns:
        if column == "production_date":
            exprs[column] = f"coalesce({column}, {UNKNOWN_DATE})"
            exprs["date_id"] = date_key(exprs[column])
        elif column in MEASURES:
            exprs[column] = clamp_measure(column)
        elif column in styles:
            exprs[column] = _standardize_text(
                column,
                styles[column],
                f"standard_{column}" if column in rule_cols else "NULL",
            )
        else:
            exprs[column] = column
    return df.selectExpr(*alias_exprs(exprs))


def cleaned_text(column: str) -> str:
    """Return SQL that cleans a raw text column without applying name rules."""
    return _standardize_text(f"trim({column})", TEXT_FORMATS[column])


def parsed(column: str) -> str:
    """Return SQL that parses a raw date or measure, yielding null if it is unparseable."""
    return (
        parse_date(column)
        if column == "production_date"
        else parse_number(column, MEASURE_TYPES[column])
    )


def is_well_formed(column: str) -> str:
    """Return a SQL predicate that checks the format of a raw date or measure, regardless of its range."""
    return (
        is_iso_shaped(column)
        if column == "production_date"
        else is_number(column, MEASURE_TYPES[column])
    )


def is_out_of_range(column: str) -> str:
    """Return a SQL predicate for a well-formed raw value that is an invalid calendar date or overflows its type."""
    return f"({parsed(column)} IS NULL AND {is_well_formed(column)})"


def clamp_measure(measure: str) -> str:
    """Return SQL that clamps a parsed measure to its bounds and casts it to its declared type."""
    return f"cast({clamp(measure, 0, UPPER_BOUNDS.get(measure))} AS {MEASURE_TYPES[measure]})"


def _parse_or_fail(column: str) -> str:
    return f"if({is_out_of_range(column)}, raise_error('Impossible {column}: ' || trim({column})), {parsed(column)})"


def _standardize_text(
    text: str, text_format: TextFormat, standard_name: str = "NULL"
) -> str:
    return f"coalesce({standard_name}, if({text} = '', NULL, {text_format.case(text)}), {literal(text_format.default)})"
