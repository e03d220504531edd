"""Production plan model: expected resource use and quality by batch size, season, time and plant."""

from pyspark.sql import DataFrame

from lotstar.functions.dates import season_factor
from lotstar.operators.joins import lookup

# Planning assumptions: units in a standard batch, and the improvements expected by the end of a period.
STANDARD_BATCH_UNITS = 1500
EMISSIONS_REDUCTION = 0.12
WASTE_REDUCTION = 0.10
SCORE_GAIN = 3.0

NEUTRAL_FACTORS = {"emission_mult": 1.0, "waste_mult": 1.0, "quality_bonus": 0.0}


def with_plant_factors(df: DataFrame, plant_rules_df: DataFrame) -> DataFrame:
    """Join planning factors on `plant_name`, defaulting to neutral factors for plants without a rule."""
    factor_exprs = (
        f"coalesce({factor}, {default}D) AS {factor}"
        for factor, default in NEUTRAL_FACTORS.items()
    )
    return lookup(df, plant_rules_df, ["plant_name"], "left").selectExpr(
        *df.columns, *factor_exprs
    )


def planned_weights(date: str, progress: str) -> dict[str, str]:
    """Return a SQL expression per resource for a row's planned use, as a multiple of a standard batch's use.

    Requires `units_produced` and the plant factor columns. `progress` runs from 0 to 1 over the period.
    """
    size_ratio = f"units_produced / {STANDARD_BATCH_UNITS}"
    seasonal_ratio = f"{size_ratio} * {season_factor(date)}"
    return {
        "carbon_emissions_kg_co2e": f"({seasonal_ratio} * (1 - {EMISSIONS_REDUCTION}D * {progress}) * emission_mult)",
        "waste_kg": f"({size_ratio} * (1 - {WASTE_REDUCTION}D * {progress}) * waste_mult)",
        "energy_kwh": f"({seasonal_ratio})",
        "water_liters": f"({seasonal_ratio})",
    }


def planned_score_lift(progress: str) -> str:
    """Return a SQL expression for the planned quality score increase from elapsed time and the plant's bonus."""
    return f"({SCORE_GAIN}D * {progress} + quality_bonus)"
