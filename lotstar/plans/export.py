"""Export the star schema in the flat, all-string extract format that it is loaded from."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotstar.functions.numbers import fixed_point
from lotstar.operators.dimensions import join_dimensions
from lotstar.operators.sizing import repartition_small_input
from lotstar.plans.preview import log_preview
from lotstar.schema import DIMENSIONS, EXTRACT_COLUMNS, FACTS, TEXT_COLUMNS, Table
from lotstar.sources import csv_files
from lotstar.sources.warehouse import Warehouse

# Decimal places of each measure in an extract.
DECIMAL_PLACES = {
    "units_produced": 0,
    "units_rejected": 0,
    "quality_test_score": 2,
    "carbon_emissions_kg_co2e": 3,
    "waste_kg": 3,
    "energy_kwh": 3,
    "water_liters": 1,
}


def flatten_star(star: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one typed row per fact that matches all four dimensions, with its ids and the extract columns."""
    denormalized_df = join_dimensions(
        repartition_small_input(star[FACTS]),
        {dimension: star[dimension] for dimension in DIMENSIONS},
    )
    return denormalized_df.withColumnRenamed("full_date", "production_date").select(
        *FACTS.primary_key, *EXTRACT_COLUMNS
    )


def as_text(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format typed rows as the extract's 21 string columns, preceded by the `keep` columns."""
    measure_exprs = (
        f"{fixed_point(measure, scale)} AS {measure}"
        for measure, scale in DECIMAL_PLACES.items()
    )
    return rows.selectExpr(
        *keep,
        "string(production_date) AS production_date",
        *TEXT_COLUMNS,
        *measure_exprs,
    )


def publish_csv(
    warehouse: Warehouse,
    name: str,
    extract_df: DataFrame,
    output_path: str | None = None,
) -> str:
    """Publish string rows as the named CSV export, superseding any previous one, and return its folder.

    Writes to `output_path` if given. It must not exist yet, because jobs never delete data at a caller-supplied path.
    """
    load = warehouse.begin()
    folder = load.new_artifact(name, output_path)
    row_count = csv_files.write_csv(extract_df.select(*EXTRACT_COLUMNS), folder)
    log_preview(
        folder,
        row_count,
        csv_files.read_csv_preview(warehouse.spark, folder, EXTRACT_COLUMNS),
    )
    load.publish()
    return folder


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of an export exactly as a load would."""
    return (
        csv_files.read_folder(spark, folder, EXTRACT_COLUMNS)
        .filter(csv_files.IS_RECORD)
        .select(*EXTRACT_COLUMNS)
    )


def export_star(
    warehouse: Warehouse,
    star: Mapping[Table, DataFrame],
    output_path: str | None = None,
) -> str:
    """Export one CSV record per fact as the artifact `extract_csv`, and return its folder."""
    return publish_csv(
        warehouse, "extract_csv", as_text(flatten_star(star)), output_path
    )
