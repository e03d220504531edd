"""Batch number audits: typos, sequence gaps and batches re-sent under a new number."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, upper

from lotstar.functions.dates import parse_date
from lotstar.operators.cleansing import (
    UPPERCASE_BATCH_FORMATS,
    TEXT_FORMATS,
    clean_extract,
)
from lotstar.operators.components import connected_components, build_edges
from lotstar.operators.gaps import find_missing_ranges
from lotstar.operators.joins import lookup
from lotstar.operators.name_rules import NameRules
from lotstar.operators.reshape import with_fenced_column
from lotstar.operators.sizing import repartition_small_input
from lotstar.schema import MEASURES
from lotstar.sources.scratch import materialize

# Rows that match on all of these columns describe the same batch, regardless of batch number.
FINGERPRINT_COLUMNS = ("production_date", "plant_name", "sku_code", *MEASURES)


def find_case_variants(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Find batch numbers that differ only in case, which the case-sensitive key treats as separate members."""
    incoming = raw.selectExpr(
        "trim(batch_number) AS spelling", "false AS stored"
    ).filter("spelling != ''")
    return (
        incoming.union(batches.selectExpr("batch_number", "true"))
        .groupBy(upper("spelling").alias("batch_key"))
        .agg(
            expr("sort_array(collect_set(spelling)) AS spellings"),
            expr("count_if(stored) AS stored_members"),
            expr("count_if(NOT stored) AS raw_rows"),
        )
        .filter("size(spellings) > 1")
    )


def find_invalid_batch_numbers(raw: DataFrame) -> DataFrame:
    """Find batch numbers that do not match B-yyyymmdd-counter or whose date is not the row's production date."""
    date_expr = r"regexp_replace(batch_number, r'(?s)\A(?:B-(\d{4})(\d\d)(\d\d)-\d{7,}+\z|.*)', '$1-$2-$3')"
    problem_expr = """CASE
        WHEN number_date IS NULL THEN 'malformed'
        WHEN production_date IS NULL THEN 'date_missing'
        ELSE 'date_differs' END"""
    return (
        repartition_small_input(raw.select("batch_number", "production_date"))
        .selectExpr(
            "upper(trim(batch_number)) AS batch_number",
            f"{parse_date('production_date')} AS production_date",
        )
        .selectExpr("*", f"{date_expr} AS embedded")
        .transform(with_fenced_column, "number_date", parse_date("embedded"))
        .filter("batch_number != '' AND (number_date = production_date) IS NOT TRUE")
        .groupBy(
            "batch_number",
            "production_date",
            expr(f"{problem_expr} AS problem"),
            "number_date",
        )
        .agg(count("*").alias("row_count"))
    )


def find_sequence_gaps(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Find batch counter ranges missing from both the batch dimension and the extract."""
    counter_expr = r"regexp_extract(trim(batch_number), r'\A[Bb]-\d{8}-(\d{7,18})\z')"
    numbers = raw.select("batch_number").union(batches.select("batch_number"))
    return find_missing_ranges(
        numbers.selectExpr(f"bigint(nullif({counter_expr}, '')) AS counter"), "counter"
    )


def group_renumbered_batches(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Group batch numbers linked by shared fingerprints, directly or transitively, into connected components."""
    cleaned = clean_extract(
        raw.select("batch_number", *FINGERPRINT_COLUMNS),
        rules,
        styles=UPPERCASE_BATCH_FORMATS,
    )
    rows = materialize(cleaned.drop("date_id")).filter(
        col("batch_number") != TEXT_FORMATS["batch_number"].default
    )
    components = connected_components(
        build_edges(rows, "batch_number", FINGERPRINT_COLUMNS)
    )
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    return lookup(components, component_sizes, ["component"]).selectExpr(
        "node AS batch_number", "component AS group_number", "group_size"
    )
