"""Entry points that run the load jobs on a folder of input tables.

Each loads a scratch warehouse, leaving the folder untouched, and returns what it wrote in readable form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lotstar.operators.cleansing import clean_extract
from lotstar.operators.dedup import deduplicate
from lotstar.operators.joins import lookup
from lotstar.operators.name_rules import NameRules
from lotstar.operators.numbering import number_rows
from lotstar.operators.reshape import union_all
from lotstar.plans import backfill, backlog, deliveries, export, merge, staging, star
from lotstar.plans.product_history import product_history
from lotstar.schema import (
    BATCHES,
    DATES,
    DIMENSIONS,
    EXTRACT_COLUMNS,
    EXTRACT_FILES,
    FACT_BACKFILL,
    FACT_KEY,
    FACT_NATURAL_KEY,
    FACTS,
    FILE_LOG,
    GRAIN,
    MEASURES,
    NAME_RULES,
    PLANTS,
    PRODUCTS,
    RAW_EXTRACT,
    STAR,
    SURROGATE_IDS,
    Table,
)
from lotstar.sources.landing import land_files
from lotstar.sources.scratch import scratch_folder
from lotstar.sources.tables import (
    copy_tables,
    publish_table,
    read_extract,
    read_star,
    read_table,
    read_tables,
    create_scratch_warehouse,
)
from lotstar.sources.warehouse import Load, Release


def load_csv_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the delivered CSV files into all-string staging, atomically per file."""
    return staging.load_csv_folder(
        create_scratch_warehouse(spark), _land_deliveries(spark, folder)
    )


def clean_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every extract row to a typed, standardised row without nulls or invalid values."""
    raw_df, rules = read_extract(spark, folder)
    return clean_extract(raw_df.select(*EXTRACT_COLUMNS), rules)


def stage_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the clean staging table with one row per grain key, quarantining over-length rows."""
    return staging.build_clean_staging(
        create_scratch_warehouse(spark), *read_extract(spark, folder)
    ).drop("copies")


def list_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List the rows that staging quarantines for exceeding length limits, with the offending columns."""
    return staging.find_over_length_rows(*read_extract(spark, folder))


def dedup_first_received(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by grain key, keeping the earliest received row and the key's row count as `copies`."""
    return deduplicate(
        clean_extract(*read_extract(spark, folder)),
        GRAIN,
        ["received_at"],
        count_as="copies",
    )


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract into an empty star schema; return its facts with their ids and natural keys."""
    load = star.load_extract(
        create_scratch_warehouse(spark), *read_extract(spark, folder)
    )
    return _denormalize_release_facts(load.read(FACTS), load).select(
        *FACT_NATURAL_KEY, "season", *SURROGATE_IDS, *MEASURES
    )


def refresh_warehouse_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild staging and the star schema from the delivered CSV files; return the facts with their natural keys."""
    rules = NameRules(read_table(spark, folder, NAME_RULES))
    load = star.refresh_from_csv(
        create_scratch_warehouse(spark), _land_deliveries(spark, folder), rules
    )
    return _denormalize_release_facts(load.read(FACTS), load).select(
        *FACT_NATURAL_KEY, "season", *MEASURES
    )


def load_warehouse_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract into a copy of the star schema; return the inserted facts, flagging new dimension members."""
    load = star.load_extract(
        copy_tables(folder, create_scratch_warehouse(spark), *STAR),
        *read_extract(spark, folder),
    )
    return star.denormalize_inserted_facts(load.before, load)


def load_csv_into_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered CSV files into a copy of the star schema; return each inserted fact with its source file."""
    warehouse = copy_tables(folder, create_scratch_warehouse(spark), *STAR)
    rules = NameRules(read_table(spark, folder, NAME_RULES))
    load = deliveries.load_deliveries(warehouse, _land_deliveries(spark, folder), rules)
    inserted_df = star.denormalize_inserted_facts(
        load.before, load, deliveries.FACTS_WITH_LINEAGE
    ).drop("received_at")
    file_names_df = load.read(FILE_LOG).select("file_id", "file_name")
    return lookup(inserted_df, file_names_df, ["file_id"]).select(
        *inserted_df.columns, "file_name"
    )


def merge_mart_into_star(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the unvalidated mart into a copy of the star schema; return the inserted facts with source row counts."""
    mart = dict(zip(STAR, read_tables(spark, folder, *map(merge.mart_table, STAR))))
    load = merge.merge_star(
        copy_tables(folder, create_scratch_warehouse(spark), *STAR), mart
    )
    inserted_df = star.denormalize_inserted_facts(load.before, load, date_type="bigint")
    source_df = merge.rekey_facts(load.read(merge.MAPPED_FACTS))
    return _with_source_counts(inserted_df, source_df, FACT_KEY, "offered_rows").select(
        *inserted_df.columns, "offered_rows"
    )


def build_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 product history from the daily names and packaging in the extract."""
    history_df = product_history(*read_tables(spark, folder, RAW_EXTRACT, PRODUCTS))
    return publish_table(
        create_scratch_warehouse(spark), "dw_product_history", history_df
    )


def resume_stopped_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract by quarter, stop between the middle quarter's dimension and fact loads, and resume."""
    raw_df, rules = read_extract(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    quarters = backlog.get_received_quarters(raw_df)
    backlog.load_backlog(
        warehouse,
        raw_df,
        rules,
        should_stop=lambda quarter: quarter == quarters[len(quarters) // 2],
    )
    backlog.load_backlog(warehouse, raw_df, rules)
    release = warehouse.current()
    star.verify_star(release)
    return _denormalize_release_facts(
        backlog.read_backlog_facts(release), release
    ).select(*FACT_NATURAL_KEY, *MEASURES, "load_quarter")


def append_fact_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the valid backfill rows into a copy of the fact table; return the table with source row counts."""
    warehouse = copy_tables(folder, create_scratch_warehouse(spark), *STAR)
    load = backfill.append_backfill(warehouse, read_table(spark, folder, FACT_BACKFILL))
    return _with_source_counts(
        _flag_inserted_rows(load, FACTS),
        load.read(backfill.VALID_BACKFILL),
        FACT_KEY,
        "offered_rows",
    )


def export_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as a flat CSV extract; return the records as read back."""
    return export.read_export(
        spark,
        export.export_star(create_scratch_warehouse(spark), read_star(spark, folder)),
    )


def load_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing production dates into the date dimension."""
    return _flag_inserted_rows(_load_dimension(spark, folder, DATES), DATES)


def load_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new product codes; return the dimension with the number of source variants per member."""
    return _with_variant_counts(_load_dimension(spark, folder, PRODUCTS), PRODUCTS)


def load_plant_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new plants keyed by name, city and country; return the dimension with source variant counts."""
    rules = NameRules(read_table(spark, folder, NAME_RULES))
    return _with_variant_counts(_load_dimension(spark, folder, PLANTS, rules), PLANTS)


def load_batch_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new batch numbers; return the dimension with the number of source variants per member."""
    return _with_variant_counts(_load_dimension(spark, folder, BATCHES), BATCHES)


def number_batches_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive ids to existing and incoming batches in batch number order, alongside their stored ids."""
    raw_df, batches_df = read_tables(spark, folder, RAW_EXTRACT, BATCHES)
    batch_numbers_df = union_all(
        [
            batches_df.select("batch_number", "batch_id"),
            clean_extract(raw_df.select("batch_number")),
        ]
    )
    members_df = batch_numbers_df.groupBy("batch_number").agg(
        F.min("batch_id").alias("stored_id")
    )
    return number_rows(members_df, ["batch_number"], "dense_id").select(
        "batch_number", "dense_id", "stored_id"
    )


def _land_deliveries(spark: SparkSession, folder: str) -> str:
    landing_path = f"{scratch_folder(spark, 'landing')}/deliveries"
    land_files(read_table(spark, folder, EXTRACT_FILES), landing_path)
    return landing_path


def _load_dimension(
    spark: SparkSession, folder: str, dimension: Table, rules: NameRules | None = None
) -> Load:
    warehouse = copy_tables(folder, create_scratch_warehouse(spark), dimension)
    return star.load_dimension(
        warehouse, dimension, read_table(spark, folder, RAW_EXTRACT), rules
    )


def _denormalize_release_facts(facts: DataFrame, release: Release) -> DataFrame:
    return star.denormalize_facts(
        facts, {dimension: release.read(dimension) for dimension in DIMENSIONS}
    )


def _flag_inserted_rows(load: Load, table: Table) -> DataFrame:
    return star.flag_inserted_rows(load.before, load, table)


def _with_variant_counts(load: Load, dimension: Table) -> DataFrame:
    variants_df = load.read(star.variants_table(dimension))
    return _with_source_counts(
        _flag_inserted_rows(load, dimension),
        variants_df,
        dimension.natural_key,
        "variants",
    )


def _with_source_counts(
    rows: DataFrame, source_df: DataFrame, key: tuple[str, ...], name: str
) -> DataFrame:
    """Add the number of source rows matching each row's key. The join key is unique on both sides."""
    counts_df = source_df.groupBy(*key).agg(count("*").alias(name))
    return rows.join(counts_df, list(key), "left").fillna({name: 0})
