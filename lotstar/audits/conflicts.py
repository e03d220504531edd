"""Audits for conflicts that deduplication and insert-only loading would silently ignore."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lotstar.functions.text import capitalized, literal
from lotstar.operators.cleansing import clean_extract
from lotstar.operators.dedup import deduplicate
from lotstar.operators.dimensions import clean_dimension_source
from lotstar.operators.joins import lookup
from lotstar.operators.name_rules import NameRules
from lotstar.operators.numbering import number_rows_within_groups
from lotstar.operators.reshape import alias_exprs, stack, union_all
from lotstar.schema import (
    BATCHES,
    FACT_NATURAL_KEY,
    GRAIN,
    MEASURES,
    PLANTS,
    PRODUCTS,
    Table,
)
from lotstar.sources.scratch import materialize


def find_conflicting_versions(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Find conflicting sets of measures for the same grain key, numbered in arrival order."""
    versions = materialize(
        clean_extract(raw.select(*GRAIN, *MEASURES, "received_at"), rules)
        .groupBy(*GRAIN, *MEASURES)
        .agg(
            F.min("received_at").alias("first_received"), count("*").alias("row_count")
        )
    )
    conflicting_keys = materialize(
        versions.groupBy(*GRAIN).count().filter("count > 1").select(*GRAIN)
    )
    conflicts = lookup(versions, conflicting_keys, GRAIN, "left_semi")
    return number_rows_within_groups(
        conflicts, GRAIN, ["first_received", *MEASURES], "version_no"
    ).selectExpr(
        *GRAIN,
        "int(version_no) AS version_no",
        *MEASURES,
        "first_received",
        "row_count",
    )


def find_dimension_conflicts(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Find natural keys with multiple incoming values for an attribute, and report the most frequent value."""

    def unpivot_attributes(name: str, dimension: Table) -> DataFrame:
        member = {"dimension": literal(name), "member": dimension.natural_key[0]}
        location = {
            column: column if column in dimension.natural_key else "''"
            for column in ("city", "country")
        }
        entries = {
            attribute: {"value": attribute} for attribute in dimension.attributes
        }
        return stack(
            clean_dimension_source(raw, dimension, rules),
            [*alias_exprs(member | location), "copies"],
            "attribute",
            entries,
        )

    group_keys = ["dimension", "member", "city", "country", "attribute"]
    return (
        union_all(
            [
                unpivot_attributes("product", PRODUCTS),
                unpivot_attributes("plant", PLANTS),
                unpivot_attributes("batch", BATCHES),
            ]
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("copies").alias("row_count"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("value_count"),
            expr("min(struct(-row_count, value)).value AS top_value"),
            F.max("row_count").alias("top_rows"),
            F.sum("row_count").alias("total_rows"),
        )
        .filter("value_count > 1")
    )


def find_stale_product_attributes(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Find incoming product attributes that differ from the stored values, with first and last arrival times.

    Raw values are aggregated first so only the few distinct values need case normalization and a lookup.
    """
    entries = {
        attribute: {"written": f"trim({attribute})"}
        for attribute in PRODUCTS.attributes
    }
    incoming = (
        stack(
            raw,
            ["upper(trim(sku_code)) AS sku_code", "received_at"],
            "attribute",
            entries,
        )
        .filter("sku_code != '' AND written != ''")
        .groupBy("sku_code", "attribute", "written")
        .agg(
            count("*").alias("rows"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    members = deduplicate(products, PRODUCTS.natural_key)
    stored = stack(
        members,
        ["sku_code"],
        "attribute",
        {name: {"stored_value": name} for name in PRODUCTS.attributes},
    )
    return (
        lookup(incoming, stored, ["sku_code", "attribute"])
        .selectExpr("*", f"{capitalized('written')} AS offered_value")
        .filter("offered_value != stored_value")
        .groupBy("sku_code", "attribute", "offered_value", "stored_value")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
    )


def find_grain_collisions(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Find facts reported for multiple shifts or lines, and the units lost because the fact table keeps only one."""
    return (
        clean_extract(raw.select(*GRAIN, "city", "country", "units_produced"), rules)
        .groupBy(*FACT_NATURAL_KEY, "shift", "line_number")
        .agg(F.max("units_produced").alias("units"))
        .groupBy(*FACT_NATURAL_KEY)
        .agg(
            count("*").alias("slots"),
            F.sum("units").alias("reported_units"),
            expr("sum(units) - max(units) AS least_units_lost"),
            expr("sum(units) - min(units) AS most_units_lost"),
        )
        .filter("slots > 1")
    )
