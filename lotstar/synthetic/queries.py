"""Entry points that run the synthetic data jobs on a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotstar.operators.planning import NEUTRAL_FACTORS
from lotstar.plans.export import flatten_star, publish_csv, read_export
from lotstar.schema import FACT_KEY, NAME_RULES
from lotstar.sources.scratch import materialize
from lotstar.sources.tables import read_star, read_table, create_scratch_warehouse
from lotstar.synthetic.defects import inject_defects, explode_copies
from lotstar.synthetic.planned import build_planned_extract, build_planned_grid

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 1, 14)


def build_production_grid(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Build a period's production slots by day, plant, product and shift, with sequential batch numbers."""
    return build_planned_grid(spark, folder, first_day, last_day).select(
        "production_date",
        "plant_id",
        "product_id",
        "shift",
        "batch_number",
        "sku_code",
        *NEUTRAL_FACTORS,
    )


def generate_planned_extract(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Write a synthetic dirty CSV extract for a future period, to test loading it; return its records."""
    extract_df = build_planned_extract(spark, folder, first_day, last_day)
    return read_export(
        spark,
        publish_csv(create_scratch_warehouse(spark), "planned_extract_csv", extract_df),
    )


def build_dirty_test_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored facts as a CSV extract with seeded defects; return its rows with their fact keys."""
    rules_df = read_table(spark, folder, NAME_RULES)
    dirty_df = materialize(
        inject_defects(flatten_star(read_star(spark, folder)), FACT_KEY, rules_df)
    )
    publish_csv(
        create_scratch_warehouse(spark), "dirty_extract_csv", explode_copies(dirty_df)
    )
    return dirty_df
