"""Build a synthetic extract for a date range from the plants, products and planning factors in a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotstar.schema import FACTS, NAME_RULES, PLANT_RULES, PLANTS, PRODUCTS
from lotstar.sources.tables import read_table, read_tables
from lotstar.synthetic.defects import DEFAULT_SEED, inject_defects, explode_copies
from lotstar.synthetic.production import (
    get_plant_product_pairs,
    generate_measures,
    build_slot_grid,
)


def build_planned_grid(
    spark: SparkSession, folder: str, first_day: date, last_day: date
) -> DataFrame:
    """Build one production slot per day and shift for every plant-product pair in the fact table."""
    facts_df, plants_df, products_df, plant_rules_df = read_tables(
        spark, folder, FACTS, PLANTS, PRODUCTS, PLANT_RULES
    )
    return build_slot_grid(
        get_plant_product_pairs(facts_df, plants_df, products_df),
        plant_rules_df,
        first_day,
        last_day,
    )


def build_planned_extract(
    spark: SparkSession,
    folder: str,
    first_day: date,
    last_day: date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a dirty extract with one text row per production slot, plus a few duplicates."""
    measures_df = generate_measures(
        build_planned_grid(spark, folder, first_day, last_day),
        first_day,
        last_day,
        seed,
    )
    return explode_copies(
        inject_defects(
            measures_df, ["slot"], read_table(spark, folder, NAME_RULES), seed=seed
        )
    )
