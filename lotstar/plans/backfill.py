"""Backfill fact rows that another system has already keyed but not validated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotstar.operators.constraints import find_orphans, with_broken_constraints
from lotstar.operators.dedup import get_rows_to_insert
from lotstar.operators.joins import lookup
from lotstar.schema import (
    BATCHES,
    DATES,
    FACT_BACKFILL,
    FACT_KEY,
    FACTS,
    PLANTS,
    PRODUCTS,
    Table,
)
from lotstar.sources.months import DEFAULT_PARTITION, count_rows_by_month
from lotstar.sources.scratch import materialize, scratch_scope
from lotstar.sources.warehouse import Load, Warehouse, conform_to_schema

VALID_BACKFILL = Table("stg_backfill", FACT_BACKFILL.columns)
BACKFILL_QUARANTINE = Table(
    "stg_backfill_quarantine", {**FACT_BACKFILL.columns, "broken_constraints": "string"}
)


def append_backfill(warehouse: Warehouse, source_df: DataFrame) -> Load:
    """Insert one valid source row for each key missing from the fact table.

    Rows with a null, a measure that overflows its type or an orphaned foreign key are quarantined unchanged,
    with the constraints they violate. Implausible measures are accepted because the table has no range constraints.
    """
    load = warehouse.begin()
    source_df = conform_to_schema(source_df, FACT_BACKFILL)
    with scratch_scope():
        parent_dfs = {parent: load.read(parent) for parent in (PLANTS, PRODUCTS, DATES)}
        checked_df = with_broken_constraints(
            source_df,
            FACTS,
            {BATCHES: _lookup_batch_ids(load, source_df), **parent_dfs},
        )
        load.truncate(VALID_BACKFILL)
        valid_df, _ = load.route(
            checked_df,
            {VALID_BACKFILL: "broken_constraints = ''", BACKFILL_QUARANTINE: "true"},
        )
    load.touch(valid_df, FACTS)
    load.append(
        FACTS,
        get_rows_to_insert(
            conform_to_schema(valid_df, FACTS), load.touched(FACTS), FACT_KEY
        ),
    )
    load.publish()
    return load


def _lookup_batch_ids(load: Load, source_df: DataFrame) -> DataFrame:
    """Return existing batch ids, including at least those referenced by `source_df`.

    A batch is nearly always numbered in the month of its facts, so other partitions are scanned only for unmatched ids.
    """
    candidates_df = load.read(
        BATCHES,
        months={*count_rows_by_month(source_df, FACTS)[FACTS], DEFAULT_PARTITION},
    ).select("batch_id")
    unmatched_df = materialize(
        find_orphans(source_df.select("batch_id").distinct(), candidates_df, "batch_id")
    )
    if unmatched_df.isEmpty():
        return candidates_df
    return candidates_df.union(
        lookup(
            load.read(BATCHES).select("batch_id"),
            unmatched_df,
            ["batch_id"],
            "left_semi",
        )
    )
