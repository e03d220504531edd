"""Streaming ingestion into the staging tables and the star schema."""

from pyspark.sql import DataFrame

from lotstar.operators.cleansing import clean_extract
from lotstar.operators.dedup import deduplicate, get_rows_to_insert
from lotstar.operators.dimensions import clean_dimension_source
from lotstar.operators.name_rules import NameRules
from lotstar.plans.staging import exclude_logged_files, stage_extract, stage_records
from lotstar.plans.star import insert_and_verify
from lotstar.schema import (
    DATES,
    EXTRACT_COLUMNS,
    FACT_NATURAL_KEY,
    GRAIN,
    STAGED_CLEAN,
    Table,
)
from lotstar.sources.csv_files import (
    FILE_METADATA_COLUMNS,
    WHOLE_FILE_BYTES,
    parse_files,
    read_folder,
    watch_folder,
)
from lotstar.sources.warehouse import Load, Warehouse
from lotstar.streaming.sink import MicroBatchLoadJob

# Unlike the batch staging table, this table is append-only and has no length limits.
CLEAN_FEED = Table(
    "stg_clean_feed",
    STAGED_CLEAN.types,
    primary_key=GRAIN,
    month_from="production_date",
)


def ingest_files(files_df: DataFrame, warehouse: Warehouse) -> MicroBatchLoadJob:
    """Append the records of each valid file to raw staging, and log every file with its status.

    Each `file_id` is processed only the first time it arrives.
    """

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        new_files_df = exclude_logged_files(
            load, deduplicate(batch_df, ["file_id"], ["received_at"])
        )
        stage_records(load, parse_files(new_files_df, EXTRACT_COLUMNS))

    return MicroBatchLoadJob(
        "ingest_files",
        files_df.select(*FILE_METADATA_COLUMNS, "content"),
        warehouse,
        write_batch,
    )


def ingest_folder(
    folder: str, warehouse: Warehouse, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> MicroBatchLoadJob:
    """Like `ingest_files`, but for files arriving under a folder. Streams only paths, so large files can be split."""

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        paths = [row.path for row in batch_df.collect()]
        stage_records(
            load,
            exclude_logged_files(
                load,
                read_folder(
                    load.spark, folder, EXTRACT_COLUMNS, whole_file_bytes, paths
                ),
            ),
        )

    return MicroBatchLoadJob(
        "ingest_folder", watch_folder(warehouse.spark, folder), warehouse, write_batch
    )


def feed_clean_rows(
    raw: DataFrame, warehouse: Warehouse, rules: NameRules
) -> MicroBatchLoadJob:
    """Append one clean row per grain key, deduplicating against the target table to catch even very late duplicates."""

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        load.touch(clean_dimension_source(batch_df, DATES, rules), CLEAN_FEED)
        load.append(
            CLEAN_FEED,
            get_rows_to_insert(
                clean_extract(batch_df, rules), load.touched(CLEAN_FEED), GRAIN
            ),
        )

    return MicroBatchLoadJob(
        "feed_clean_rows", raw.select(*EXTRACT_COLUMNS), warehouse, write_batch
    )


def load_star_continuously(
    raw: DataFrame, warehouse: Warehouse, rules: NameRules
) -> MicroBatchLoadJob:
    """Insert new dimension members and facts, quarantine over-length rows, and validate each batch before publishing.

    Rows are deduplicated on the fact's natural key rather than the staging grain, so the set of facts does not depend
    on micro-batch boundaries.
    """

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        insert_and_verify(
            load, stage_extract(load, batch_df, rules, grain=FACT_NATURAL_KEY)
        )

    return MicroBatchLoadJob(
        "keep_star_current", raw.select(*EXTRACT_COLUMNS), warehouse, write_batch
    )
