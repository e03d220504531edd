"""Load delivered CSV files through raw staging into the star schema, with file-level lineage for each fact."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from lotstar.operators.cleansing import clean_extract
from lotstar.operators.joins import exclude_existing_keys, lookup
from lotstar.operators.name_rules import NameRules
from lotstar.plans.staging import (
    STAGING,
    exclude_logged_files,
    stage_records,
    stage_rows,
)
from lotstar.plans.star import insert_facts, insert_members, verify_load
from lotstar.schema import (
    EXTRACT_COLUMNS,
    FACTS,
    FILE_LOG,
    GRAIN,
    LOADED_FILES,
    STAGED_RAW,
    Table,
)
from lotstar.sources.landing import read_deliveries
from lotstar.sources.scratch import scratch_scope
from lotstar.sources.warehouse import Load, Warehouse, read_parquet

# When files conflict, the first in this sort order takes precedence.
_FILE_ORDER = {"received_at": "timestamp_ntz", "file_id": "bigint"}

STAGED_BY_FILE = Table(
    "stg_clean_by_file",
    {**STAGING.columns, **_FILE_ORDER},
    primary_key=(*GRAIN, "file_id"),
)
# Facts loaded from files, each with its source file. Shares its Parquet files with the fact table.
FACTS_WITH_LINEAGE = replace(
    FACTS, name="dw_fact_source", columns={**FACTS.columns, **_FILE_ORDER}
)
# Raw staging paths that are already loaded into the star schema and need not be read again.
_LOADED_RAW = replace(STAGED_RAW, name="stg_raw_loaded")


def load_deliveries(
    warehouse: Warehouse, folder: str | None, rules: NameRules, *, strict: bool = False
) -> Load:
    """Stage the files in `folder` that are not yet logged, then load all pending raw staging rows into the star schema.

    This includes rows staged by a stream; without a folder, only those are loaded. The result matches loading the files
    one by one in arrival order, but takes a single pass. Bad files stay in the file log and over-length rows in
    quarantine. Nothing is published unless every constraint holds, and a rerun inserts nothing.
    """
    load = warehouse.begin()
    with scratch_scope():
        if folder is not None:
            stage_records(
                load,
                exclude_logged_files(
                    load, read_deliveries(warehouse.spark, folder, EXTRACT_COLUMNS)
                ),
            )
        staged_df = stage_rows(
            load,
            clean_extract(_consume_pending_rows(load), rules, strict=strict),
            STAGED_BY_FILE,
        )
        insert_members(load, staged_df, priority=tuple(_FILE_ORDER))
        insert_facts(load, staged_df, traced=FACTS_WITH_LINEAGE)
        verify_load(load)
    load.publish()
    return load


def _consume_pending_rows(load: Load) -> DataFrame:
    """Return the staged records of good files that are not yet loaded, and mark those files as loaded."""
    good_files_df = load.read(FILE_LOG).filter("status = 'good'")
    pending_files_df = load.append(
        LOADED_FILES,
        exclude_existing_keys(good_files_df, load.read(LOADED_FILES), ["file_id"]),
    )
    pending_paths = sorted(set(load.paths(STAGED_RAW)) - set(load.paths(_LOADED_RAW)))
    load.truncate(_LOADED_RAW)
    load.attach(_LOADED_RAW, load.paths(STAGED_RAW))
    return lookup(
        read_parquet(load.spark, STAGED_RAW, pending_paths),
        pending_files_df,
        ["file_id"],
    )
