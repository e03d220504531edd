"""Entry points that run the audits on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from lotstar.audits import (
    batch_numbers,
    completeness,
    conflicts,
    extract,
    files,
    keys,
    names,
    reconciliation,
)
from lotstar.operators.constraints import build_constraint_report
from lotstar.schema import (
    BATCHES,
    EXTRACT_FILES,
    FACT_BACKFILL,
    FACTS,
    NAME_RULES,
    PLANTS,
    PRODUCTS,
    RAW_EXTRACT,
)
from lotstar.sources.tables import (
    read_dimensions,
    read_extract,
    read_star,
    read_table,
    read_tables,
)


def preview_raw_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Show the extract's row count and its first three rows."""
    return extract.preview_extract(read_table(spark, folder, RAW_EXTRACT))


def profile_raw_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every extract column for missing, padded and inconsistently spelled values."""
    return extract.profile_columns(read_table(spark, folder, RAW_EXTRACT))


def audit_measure_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Show how often parsing and clamping replace each measure, and why."""
    return extract.summarize_measure_repairs(read_table(spark, folder, RAW_EXTRACT))


def audit_text_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Show how often each text column is trimmed, case-normalized, standardized by a rule or defaulted."""
    return extract.summarize_text_repairs(*read_extract(spark, folder))


def find_strict_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """List the impossible dates and oversized numbers that would stop a strict load."""
    return extract.find_unparseable_values(read_table(spark, folder, RAW_EXTRACT))


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Check cleaned text against the star schema's length limits."""
    return extract.text_lengths(*read_extract(spark, folder))


def report_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Show how late each month's rows arrive, to decide when a month can be closed."""
    return extract.summarize_arrival_lag(read_table(spark, folder, RAW_EXTRACT))


def report_delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid rows by plant and month so data quality issues can be fixed at the source."""
    return completeness.summarize_delivery_quality(*read_extract(spark, folder))


def report_placeholder_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the share of stored production and emissions assigned to an unknown batch, plant, product or date."""
    return completeness.compute_placeholder_shares(read_star(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters in the extract's key columns, which indicate data skew or placeholder values."""
    return extract.find_heavy_hitters(read_table(spark, folder, RAW_EXTRACT))


def check_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each incoming file's structure and header, and detect duplicate files."""
    return files.check_files(read_table(spark, folder, EXTRACT_FILES))


def map_name_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map every spelling of a plant, country, region or continent to its canonical name."""
    return names.build_spelling_map(
        *read_tables(spark, folder, RAW_EXTRACT, NAME_RULES)
    )


def name_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find name rules that never match or are always shadowed by a higher-priority rule."""
    return names.compute_rule_coverage(
        *read_tables(spark, folder, RAW_EXTRACT, NAME_RULES)
    )


def suggest_plant_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the intended plant for misspelled names that match no rule."""
    return names.suggest_plant_names(
        *read_tables(spark, folder, RAW_EXTRACT, NAME_RULES, PLANTS)
    )


def find_batch_case_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches split across multiple dimension members because their numbers differ in case."""
    return batch_numbers.find_case_variants(
        *read_tables(spark, folder, RAW_EXTRACT, BATCHES)
    )


def check_batch_number_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find batch numbers that are malformed or do not match their production date."""
    return batch_numbers.find_invalid_batch_numbers(
        read_table(spark, folder, RAW_EXTRACT)
    )


def find_batch_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the batch counter sequence, which may indicate lost rows."""
    return batch_numbers.find_sequence_gaps(
        *read_tables(spark, folder, RAW_EXTRACT, BATCHES)
    )


def link_renumbered_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Group batch numbers that refer to the same batch."""
    return batch_numbers.group_renumbered_batches(*read_extract(spark, folder))


def number_conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Number the conflicting versions that deduplication would collapse, so corrections can be reviewed."""
    return conflicts.find_conflicting_versions(*read_extract(spark, folder))


def report_dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List natural keys with conflicting attribute values in the extract."""
    return conflicts.find_dimension_conflicts(*read_extract(spark, folder))


def report_stale_product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Show renamed or repackaged products whose attributes are stale in the dimension."""
    return conflicts.find_stale_product_attributes(
        *read_tables(spark, folder, RAW_EXTRACT, PRODUCTS)
    )


def audit_fact_grain_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the production lost because the fact key excludes shift and line."""
    return conflicts.find_grain_collisions(*read_extract(spark, folder))


def lookup_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up surrogate keys for extract rows, keeping unmatched rows that inner joins would drop."""
    return reconciliation.resolve_surrogate_keys(
        *read_extract(spark, folder), read_dimensions(spark, folder)
    )


def reconcile_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts through each load step from extract to fact table, by production month."""
    return reconciliation.count_load_outcomes(*read_extract(spark, folder))


def reconcile_resent_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Show the corrections to stored facts that an insert-only load ignores."""
    return reconciliation.diff_resent_facts(
        *read_extract(spark, folder), read_star(spark, folder)
    )


def check_star_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each declared constraint in the stored star schema, since Parquet does not enforce them."""
    return build_constraint_report(read_star(spark, folder))


def check_column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, precision and range violations per column of the backfill."""
    return keys.count_column_violations(read_table(spark, folder, FACT_BACKFILL))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """List the primary key violations that appending the backfill as is would cause."""
    return keys.find_primary_key_violations(
        *read_tables(spark, folder, FACT_BACKFILL, FACTS)
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored and backfill facts that reference a missing batch, plant, product or date."""
    facts, backfill = read_tables(spark, folder, FACTS, FACT_BACKFILL)
    fact_tables = {FACTS.name: facts, FACT_BACKFILL.name: backfill}
    return keys.find_foreign_key_violations(fact_tables, read_dimensions(spark, folder))
