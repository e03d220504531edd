"""Staging: load source files as raw string rows, then clean and deduplicate them to one row per grain."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from lotstar.functions.text import concat_matching_labels
from lotstar.operators import constraints
from lotstar.operators.cleansing import clean_extract
from lotstar.operators.dedup import deduplicate
from lotstar.operators.joins import lookup
from lotstar.operators.name_rules import NameRules
from lotstar.operators.reshape import with_fenced_column
from lotstar.plans.preview import log_preview
from lotstar.schema import (
    EXTRACT_COLUMNS,
    FILE_LOG,
    GRAIN,
    LOADED_FILES,
    MEASURES,
    STAGED_CLEAN,
    STAGED_RAW,
    Table,
)
from lotstar.sources import csv_files
from lotstar.sources.landing import read_deliveries
from lotstar.sources.warehouse import Load, Warehouse, conform_to_schema

# Sort order for rows with the same key: resolve the plant location first, then prefer the smallest measures.
DEDUP_ORDER = ("city", "country", *MEASURES)
IS_TOO_LONG = "too_long != ''"


def staging_table(name: str, columns: Sequence[str], grain: Sequence[str]) -> Table:
    """Define a clean staging table keyed by `grain`, with each key's raw row count in `copies`."""
    column_definitions = {column: STAGED_CLEAN.columns[column] for column in columns}
    return Table(
        name, {**column_definitions, "copies": "bigint"}, primary_key=tuple(grain)
    )


def quarantine_table(staging: Table) -> Table:
    """Define the quarantine table for a staging table's over-length rows. `too_long` lists the offending columns."""
    return Table(f"{staging.name}_quarantine", {**staging.types, "too_long": "string"})


STAGING = staging_table(STAGED_CLEAN.name, STAGED_CLEAN.columns, GRAIN)
QUARANTINE = quarantine_table(STAGING)


def stage_records(load: Load, parsed: DataFrame) -> DataFrame:
    """Append records from valid files to raw staging, log each file's status, and return the records."""
    records, _ = load.route(parsed, {STAGED_RAW: csv_files.IS_RECORD, FILE_LOG: "true"})
    return records


def exclude_logged_files(load: Load, df: DataFrame) -> DataFrame:
    """Return the rows whose `file_id` is not yet in the file log."""
    return lookup(df, load.read(FILE_LOG).select("file_id"), ["file_id"], "left_anti")


def deduplicate_for_staging(cleaned: DataFrame, staging: Table) -> DataFrame:
    """Deduplicate on the staging table's primary key and list each row's over-length columns in `too_long`.

    Both happen in a single pass. An over-length row is grouped only with its exact duplicates, so it neither
    replaces a valid row nor gets dropped.
    """
    row_columns_sql = ", ".join(
        column for column in cleaned.columns if column != "copies"
    )
    flagged = cleaned.selectExpr(
        "*",
        f"{concat_matching_labels(constraints.too_long(staging))} AS too_long",
        f"if({IS_TOO_LONG}, sha2(to_json(struct({row_columns_sql})), 256), NULL) AS _own_group",
    )
    order_by = [column for column in DEDUP_ORDER if column in staging.columns]
    return deduplicate(
        flagged, [*staging.primary_key, "_own_group"], order_by, count_as="copies"
    ).drop("_own_group")


def find_over_length_rows(raw: DataFrame, rules: NameRules) -> DataFrame:
    """Return the rows that staging would quarantine. Rows within the limits are filtered out before any shuffle."""
    cleaned = clean_extract(raw.select(*EXTRACT_COLUMNS), rules)
    flagged = with_fenced_column(
        cleaned, "_is_too_long", " OR ".join(constraints.too_long(STAGING).values())
    )
    return conform_to_schema(
        deduplicate_for_staging(
            flagged.filter("_is_too_long").drop("_is_too_long"), STAGING
        ),
        QUARANTINE,
    )


def stage_rows(load: Load, cleaned: DataFrame, staging: Table = STAGING) -> DataFrame:
    """Overwrite a staging table with deduplicated rows and append over-length rows to its quarantine table."""
    load.truncate(staging)
    _, staged = load.route(
        deduplicate_for_staging(cleaned, staging),
        {quarantine_table(staging): IS_TOO_LONG, staging: "true"},
    )
    return staged


def stage_extract(
    load: Load,
    raw: DataFrame,
    rules: NameRules,
    *,
    grain: Sequence[str] = GRAIN,
    strict: bool = False,
) -> DataFrame:
    """Clean raw rows and write them to the clean staging table."""
    cleaned = clean_extract(raw.select(*EXTRACT_COLUMNS), rules, strict=strict)
    return stage_rows(load, cleaned, replace(STAGING, primary_key=tuple(grain)))


def load_csv_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Overwrite raw staging with a folder's valid CSV files. The file log records why other files were rejected."""
    load = warehouse.begin()
    load.truncate(STAGED_RAW, FILE_LOG, LOADED_FILES)
    records = stage_records(
        load, read_deliveries(warehouse.spark, folder, EXTRACT_COLUMNS)
    )
    load.publish()
    log_preview(STAGED_RAW.name, records.count(), records)
    return records


def build_clean_staging(
    warehouse: Warehouse, raw: DataFrame, rules: NameRules, *, strict: bool = False
) -> DataFrame:
    """Overwrite the clean staging table and its quarantine table, checking for nulls before publishing."""
    load = warehouse.begin()
    load.truncate(QUARANTINE)
    staged = stage_extract(load, raw, rules, strict=strict)
    constraints.raise_on_violations(
        constraints.violations(staged, Table(STAGING.name, STAGING.types), parents={})
    )
    load.publish()
    return staged
