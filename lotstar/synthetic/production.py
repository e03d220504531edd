"""Generate a grid of production slots and populate it with realistic measures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lotstar.functions.dates import date_key, trend
from lotstar.functions.draws import RandomDraws
from lotstar.functions.numbers import clamp
from lotstar.functions.text import literal, zero_pad
from lotstar.operators.cleansing import MAX_SCORE
from lotstar.operators.dimensions import join_dimensions
from lotstar.operators.numbering import number_rows
from lotstar.operators.planning import (
    planned_score_lift,
    planned_weights,
    with_plant_factors,
)
from lotstar.operators.reshape import alias_exprs
from lotstar.schema import PLANTS, PRODUCTS
from lotstar.session import shuffle_partitions
from lotstar.synthetic.defects import DEFAULT_SEED

SHIFTS = ("A", "B")
LINES = ("L1", "L2")

# Sampling ranges for a production batch's measures, before planning factors are applied.
UNITS_RANGE = (800, 2200)
SCORE_RANGE = (72, 96)
RESOURCE_RANGES = {
    "carbon_emissions_kg_co2e": (25, 115),
    "waste_kg": (1.2, 13.0),
    "energy_kwh": (60, 340),
    "water_liters": (1200, 5600),
}

# The reject rate is capped at 6% for scores of 70 or less. The cap drops 0.1 percentage points per point above 70.
MAX_REJECT_RATE = 0.06
SCORE_AT_MAX_REJECT_RATE = 70
REJECT_RATE_PER_POINT = 0.001


def get_plant_product_pairs(
    facts_df: DataFrame, plants_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the distinct plant-product pairs in the fact table, with the attributes of both dimensions."""
    return join_dimensions(
        facts_df.select("plant_id", "product_id").distinct(),
        {PLANTS: plants_df, PRODUCTS: products_df},
    )


def build_slot_grid(
    pairs_df: DataFrame,
    plant_rules_df: DataFrame,
    first_day: date,
    last_day: date,
    shifts: Sequence[str] = SHIFTS,
) -> DataFrame:
    """Build one row per day, pair and shift, with a sequential `slot` and `batch_number` and the plant's factors.

    Slots are numbered by day, plant ID, product ID and shift. Only the pairs need ranking: slot numbers are computed
    from grid positions, which avoids sorting or shuffling the full grid.
    """
    if last_day < first_day:
        raise ValueError(
            f"The period ends on {last_day}, before it begins on {first_day}."
        )
    ranked_df = number_rows(pairs_df, ["plant_id", "product_id"], "_pair")
    pair_count = ranked_df.count()
    slot = f"(_day * {pair_count}L + _pair - 1) * {len(shifts)} + _shift + 1"
    batch_number = f"concat_ws('-', 'B', {zero_pad(date_key('production_date'), 8)}, {zero_pad('slot', 7)})"
    return (
        with_plant_factors(ranked_df, plant_rules_df)
        .repartition(min(pair_count, shuffle_partitions(pairs_df.sparkSession)) or 1)
        .selectExpr(
            "*",
            f"posexplode(sequence(DATE '{first_day}', DATE '{last_day}')) AS (_day, production_date)",
        )
        .selectExpr(
            "*", f"posexplode({_to_sql_array(sorted(shifts))}) AS (_shift, shift)"
        )
        .selectExpr(
            "* EXCEPT (_day, _pair, _shift)",
            f"{slot} AS slot",
            f"{batch_number} AS batch_number",
        )
    )


def generate_measures(
    grid_df: DataFrame, first_day: date, last_day: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a random production line and the seven measures, sampled within range and adjusted by planning factors."""
    draws = RandomDraws(seed, ["slot"])
    progress = trend("production_date", f"DATE '{first_day}'", f"DATE '{last_day}'")
    score = f"least({draws.between('score', *SCORE_RANGE)} + {planned_score_lift(progress)}, {MAX_SCORE})"
    reject_rate = f"{MAX_REJECT_RATE}D - (quality_test_score - {SCORE_AT_MAX_REJECT_RATE}) * {REJECT_RATE_PER_POINT}D"
    max_rejects = f"int(units_produced * {clamp(reject_rate, 0, MAX_REJECT_RATE)})"
    resource_exprs = {
        resource: f"{draws.between(resource, *RESOURCE_RANGES[resource])} * {weight}"
        for resource, weight in planned_weights("production_date", progress).items()
    }
    return grid_df.selectExpr(
        "*",
        f"{draws.choice('line', _to_sql_array(LINES))} AS line_number",
        f"{draws.integer('units', *UNITS_RANGE)} AS units_produced",
        f"{score} AS quality_test_score",
    ).selectExpr(
        "*",
        f"{draws.integer('rejects', 0, max_rejects)} AS units_rejected",
        *alias_exprs(resource_exprs),
    )


def _to_sql_array(values: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, values))})"
