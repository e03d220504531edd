"""Load the star schema: insert new dimension members, insert new facts, validate constraints, then publish."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotstar.operators import constraints
from lotstar.operators.dimensions import (
    new_facts,
    new_members,
    clean_dimension_source,
    source_columns,
    join_dimensions,
)
from lotstar.operators.name_rules import NameRules
from lotstar.plans.staging import (
    stage_extract,
    stage_records,
    stage_rows,
    staging_table,
)
from lotstar.schema import (
    BATCHES,
    DIMENSIONS,
    EXTRACT_COLUMNS,
    FACT_NATURAL_KEY,
    FACTS,
    PLANTS,
    PRODUCTS,
    STAR,
    SURROGATE_IDS,
    Table,
)
from lotstar.session import map_concurrently, run_concurrently
from lotstar.sources.landing import read_deliveries
from lotstar.sources.warehouse import Load, Release, Warehouse


def insert_members(
    load: Load,
    staged: DataFrame,
    dimensions: Sequence[Table] = DIMENSIONS,
    priority: Sequence[str] = (),
) -> None:
    """Insert missing dimension members, taking their attributes from the first staged row in `priority` order."""

    def insert_into_dimension(dimension: Table) -> None:
        load.touch(staged, dimension)
        max_id = load.highest_id(dimension) if dimension.has_surrogate_key else 0
        members = new_members(
            staged, dimension, load.touched(dimension), max_id, priority
        )
        load.append(dimension, members, load.rows_by_month(dimension))

    map_concurrently(load.spark, insert_into_dimension, dimensions)


def insert_facts(load: Load, staged: DataFrame, traced: Table = FACTS) -> None:
    """Insert the staged facts that do not exist yet. Their dimension members must be inserted first.

    A `traced` table has additional lineage columns, which determine precedence among duplicates. They are written
    to the same data files as the facts, and those files are registered with both tables.
    """
    load.touch(staged, BATCHES, FACTS)
    dimensions = {
        dimension: load.touched(dimension) for dimension in (PLANTS, PRODUCTS, BATCHES)
    }
    lineage_columns = [
        column for column in traced.columns if column not in FACTS.columns
    ]
    load.append(
        traced,
        new_facts(staged, dimensions, load.touched(FACTS), lineage_columns),
        load.rows_by_month(FACTS),
    )
    if traced is not FACTS:
        load.attach(FACTS, load.paths(traced, added_by=load.name))


def verify_load(load: Load, tables: Sequence[Table] = STAR) -> None:
    """Raise `ConstraintViolation` if a load's new rows violate a constraint, on their own or against existing rows.

    The fast path reads only the affected month partitions and compares keys by hash. Any suspected violation is
    rechecked with exact keys and the full parent tables.
    """

    def verify_table(table: Table) -> None:
        inserted = load.added(table)

        def get_conflict_candidates(key: tuple[str, ...]) -> DataFrame | None:
            if table.month_from is None or table.month_from in key:
                return load.kept(table)
            if load.generation == load.number or not load.before.has(table):
                return None
            reused_ids = inserted.filter(
                col(table.id_column) <= load.before.highest_id(table)
            )
            return load.before.read(table) if reused_ids.count() else None

        def check_constraints(
            read_parent: Callable[[Table], DataFrame], by_hash: bool
        ) -> None:
            parents = {parent: read_parent(parent) for parent in table.parents}
            constraints.raise_on_violations(
                constraints.violations(
                    inserted, table, parents, get_conflict_candidates, by_hash
                )
            )

        try:
            check_constraints(load.touched, by_hash=True)
        except constraints.ConstraintViolation:
            check_constraints(load.read, by_hash=False)

    map_concurrently(load.spark, verify_table, tables)


def insert_and_verify(load: Load, staged: DataFrame) -> None:
    """Insert and validate dimension members, then facts. Dimensions are validated while the facts are written."""

    def insert_and_verify_facts() -> None:
        insert_facts(load, staged)
        verify_load(load, [FACTS])

    run_concurrently(
        load.spark,
        lambda: insert_members(load, staged),
        lambda: load.touch(staged, FACTS),
    )
    run_concurrently(
        load.spark, lambda: verify_load(load, DIMENSIONS), insert_and_verify_facts
    )


def verify_star(release: Release) -> None:
    """Raise `ConstraintViolation` if any row in the five star schema tables violates a constraint."""
    star = {table: release.read(table) for table in STAR}

    def verify_table(table: Table) -> None:
        try:
            constraints.raise_on_violations(
                constraints.violations(star[table], table, star, by_hash=True)
            )
        except constraints.ConstraintViolation:
            constraints.raise_on_violations(
                constraints.violations(star[table], table, star)
            )

    map_concurrently(release.spark, verify_table, STAR)


def load_extract(
    warehouse: Warehouse, raw: DataFrame, rules: NameRules, *, strict: bool = False
) -> Load:
    """Load an extract into a new or existing warehouse. Idempotent: reloading the same extract inserts nothing."""
    return _load_and_publish(warehouse.begin(), raw, rules, strict)


def refresh_from_csv(
    warehouse: Warehouse, folder: str, rules: NameRules, *, strict: bool = False
) -> Load:
    """Drop all existing tables and rebuild staging and the star schema from a folder of CSV files."""
    load = warehouse.begin()
    load.drop_all()
    raw = stage_records(load, read_deliveries(warehouse.spark, folder, EXTRACT_COLUMNS))
    return _load_and_publish(load, raw, rules, strict)


def variants_table(dimension: Table) -> Table:
    """Define the staging table for a standalone dimension load, with one row per distinct source row."""
    columns = source_columns(dimension)
    return staging_table(f"stg_{dimension.name}", columns, grain=columns)


def load_dimension(
    warehouse: Warehouse,
    dimension: Table,
    raw: DataFrame,
    rules: NameRules | None = None,
) -> Load:
    """Insert an extract's new members into one dimension. Only its columns are read, cleaned and length-checked."""
    staging = variants_table(dimension)
    load = warehouse.begin()
    staged = stage_rows(load, clean_dimension_source(raw, dimension, rules), staging)
    insert_members(load, staged, [dimension])
    verify_load(load, [dimension])
    load.publish()
    return load


def denormalize_facts(
    facts: DataFrame, dimensions: Mapping[Table, DataFrame], date_type: str = "int"
) -> DataFrame:
    """Join facts to their dimensions and cast `date_id` to `date_type`, which defaults to its staging type."""
    return join_dimensions(facts, dimensions).withColumn(
        "date_id", col("date_id").cast(date_type)
    )


def flag_inserted_rows(
    before: Release, after: Release, table: Table, flag_column: str = "inserted"
) -> DataFrame:
    """Read an append-only table with a boolean column marking the rows inserted between two releases."""
    inserted = after.added_since(before, table)
    return (
        before.read(table)
        .selectExpr("*", f"false AS {flag_column}")
        .union(inserted.selectExpr("*", "true"))
    )


def denormalize_inserted_facts(
    before: Release, after: Release, facts: Table = FACTS, date_type: str = "int"
) -> DataFrame:
    """Return the facts inserted between two releases, with natural keys and flags for new dimension members."""
    flags = {BATCHES: "new_batch", PLANTS: "new_plant", PRODUCTS: "new_product"}
    dimensions = {
        dimension: flag_inserted_rows(before, after, dimension, flag)
        for dimension, flag in flags.items()
    }
    inserted = denormalize_facts(
        after.added_since(before, facts), dimensions, date_type
    )
    return inserted.select(
        *FACT_NATURAL_KEY, *SURROGATE_IDS, *flags.values(), *facts.attributes
    )


def _load_and_publish(
    load: Load, raw: DataFrame, rules: NameRules, strict: bool
) -> Load:
    insert_and_verify(load, stage_extract(load, raw, rules, strict=strict))
    load.publish()
    return load
