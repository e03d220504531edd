"""SCD Type 2 product dimension, for reporting by the name and packaging in effect on the production date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from lotstar.functions.dates import UNKNOWN_DATE
from lotstar.functions.text import literal
from lotstar.operators.cleansing import TEXT_FORMATS, clean_extract
from lotstar.operators.constraints import too_long
from lotstar.operators.dedup import deduplicate
from lotstar.operators.joins import lookup
from lotstar.schema import PRODUCTS

_TRACKED_ATTRIBUTES = PRODUCTS.attributes
_HISTORY_WINDOW = "OVER (PARTITION BY sku_code ORDER BY valid_from)"


def product_history(raw_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Collapse each SKU's consecutive identical daily snapshots into versions with `valid_from` and `valid_to` dates.

    A daily snapshot is the SKU's most frequent attribute combination that day. Existing dimension rows serve as the
    snapshot for the unknown date. Window functions see one row per SKU and day, however skewed the input.
    """
    baseline_df = products_df.selectExpr(
        "sku_code", f"{UNKNOWN_DATE} AS valid_from", *_TRACKED_ATTRIBUTES
    )
    state_expr = f"struct({', '.join(_TRACKED_ATTRIBUTES)})"
    snapshots_df = _get_daily_snapshots(raw_df).unionByName(baseline_df)
    changes_df = snapshots_df.selectExpr(
        "*", f"NOT {state_expr} <=> lag({state_expr}) {_HISTORY_WINDOW} AS is_change"
    ).filter("is_change")
    numbered_df = changes_df.selectExpr(
        "*", f"row_number() {_HISTORY_WINDOW} AS version"
    )
    versions_df = numbered_df.selectExpr(
        "*", f"lead(valid_from) {_HISTORY_WINDOW} AS valid_to"
    )
    history_df = lookup(
        versions_df, products_df.select("sku_code", "product_id"), ["sku_code"], "left"
    )
    return history_df.select(
        "sku_code",
        "version",
        "product_id",
        *_TRACKED_ATTRIBUTES,
        "valid_from",
        "valid_to",
    )


def _get_daily_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the most frequent attribute combination per SKU and day.

    Rows with placeholders or over-length strings carry no usable product data and are ignored. Rows are grouped first,
    so each distinct raw combination is cleaned only once.
    """
    columns = ("production_date", "sku_code", *_TRACKED_ATTRIBUTES)
    invalid_conditions = [
        f"production_date = {UNKNOWN_DATE}",
        *too_long(PRODUCTS).values(),
    ]
    invalid_conditions += [
        f"{column} = {literal(TEXT_FORMATS[column].default)}" for column in columns[1:]
    ]
    cleaned_df = clean_extract(raw_df.groupBy(*columns).agg(count("*").alias("copies")))
    scored_df = cleaned_df.groupBy(*columns).agg(
        expr(f"if({' OR '.join(invalid_conditions)}, 0, -sum(copies)) AS rarity")
    )
    most_frequent_df = deduplicate(
        scored_df.filter("rarity < 0"), ["sku_code", "production_date"], ["rarity"]
    )
    return most_frequent_df.withColumnRenamed("production_date", "valid_from").drop(
        "rarity"
    )
