"""Entry points that run the streaming jobs on a folder of tables.

Each replays its entire input table as a stream into a scratch warehouse, restarting once partway through, and
returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from lotstar.plans.star import denormalize_inserted_facts
from lotstar.schema import (
    EXTRACT_COLUMNS,
    EXTRACT_FILES,
    FACTS,
    FILE_LOG,
    PLANTS,
    PRODUCTS,
    RAW_EXTRACT,
    STAGED_RAW,
    STAR,
)
from lotstar.sources.scratch import materialize
from lotstar.sources.tables import (
    copy_tables,
    read_extract,
    read_table,
    read_tables,
    create_scratch_warehouse,
)
from lotstar.streaming import loading, monitors, totals
from lotstar.streaming.replay import replay


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each CSV file into raw staging exactly once; return its status, staged row count and null count."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        read_table(spark, folder, EXTRACT_FILES),
        lambda files_df: loading.ingest_files(files_df, warehouse),
    )
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in EXTRACT_COLUMNS)
    file_stats_df = (
        warehouse.read(STAGED_RAW)
        .groupBy("file_id")
        .agg(
            count("*").alias("staged_rows"),
            expr(f"sum({null_count_expr}) AS null_fields"),
        )
    )
    status_df = (
        warehouse.read(FILE_LOG)
        .select("file_id", "status")
        .replace({"good": "loaded", "bad": "rejected"})
    )
    return status_df.join(file_stats_df, "file_id", "left").fillna(0)


def stream_clean_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incoming rows and deduplicate them on the grain, however late the duplicates arrive."""
    raw_df, rules = read_extract(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    replay(raw_df, lambda df: loading.feed_clean_rows(df, warehouse, rules))
    return warehouse.read(loading.CLEAN_FEED)


def stream_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load incoming rows into a copy of the stored star schema; return the inserted facts."""
    raw_df, rules = read_extract(spark, folder)
    warehouse = copy_tables(folder, create_scratch_warehouse(spark), *STAR)
    base_release = warehouse.current()
    replay(raw_df, lambda df: loading.load_star_continuously(df, warehouse, rules))
    return denormalize_inserted_facts(base_release, warehouse.current()).drop(
        "new_plant", "new_product"
    )


def stream_daily_plant_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily totals per plant, including late rows without double-counting duplicates."""
    raw_df, rules = read_extract(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    replay(
        raw_df.select(*totals.INPUT_COLUMNS),
        lambda df: totals.maintain_daily_totals(df, warehouse, rules),
    )
    return warehouse.read(totals.DAILY_TOTALS)


def stream_defect_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor defect rates in sliding windows to detect a broken feed before it is loaded."""
    raw_df = read_table(spark, folder, RAW_EXTRACT).select(
        *monitors.DEFECT_INPUT_COLUMNS
    )
    warehouse = create_scratch_warehouse(spark)
    replay(raw_df, lambda df: monitors.monitor_defects(df, warehouse))
    return warehouse.read(monitors.DEFECT_WINDOWS)


def stream_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert once per production batch and product when a score is far below the product's historical mean."""
    raw_df, facts_df, products_df = read_tables(
        spark, folder, RAW_EXTRACT, FACTS, PRODUCTS
    )
    limits_df = materialize(monitors.compute_score_limits(facts_df, products_df))
    warehouse = create_scratch_warehouse(spark)
    replay(
        raw_df.select(*monitors.ALERT_INPUT_COLUMNS),
        lambda df: monitors.alert_on_low_scores(df, warehouse, limits_df),
    )
    return warehouse.read(monitors.QUALITY_ALERTS)


def stream_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outages in which a known plant delivered no data for more than two days."""
    raw_df, rules = read_extract(spark, folder)
    plants_df = read_table(spark, folder, PLANTS)
    warehouse = create_scratch_warehouse(spark)
    replay(
        raw_df.select(*monitors.OUTAGE_INPUT_COLUMNS),
        lambda df: monitors.detect_outages(df, warehouse, rules, plants_df),
    )
    return warehouse.read(monitors.OUTAGES)
