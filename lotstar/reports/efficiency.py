"""Reports on resource use per unit: seasonality, trends, plant benchmarks and outlier batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, regr_intercept, regr_slope

from lotstar.functions.dates import DAYS_PER_YEAR, trend
from lotstar.functions.numbers import ratio
from lotstar.operators.dimensions import join_dimensions
from lotstar.operators.joins import lookup
from lotstar.operators.planning import (
    planned_score_lift,
    planned_weights,
    with_plant_factors,
)
from lotstar.operators.ranks import exact_quantiles
from lotstar.operators.reshape import aggregate_and_stack, sum_columns
from lotstar.reports.facts import (
    HAS_PRODUCTION,
    join_known_dates,
    unpivot_intensities,
    filter_known_dates,
    per_1000,
)
from lotstar.schema import DATES, FACT_KEY, PLANTS, PRODUCTS, RESOURCE_LABELS, RESOURCES
from lotstar.sources.scratch import materialize

_HAS_EMISSIONS = f"{HAS_PRODUCTION} AND carbon_emissions_kg_co2e > 0"


def seasonal_profile(
    facts: DataFrame, dates: DataFrame, plants: DataFrame
) -> DataFrame:
    """Compute each country's resource use per 1,000 units by season, and its ratio to the all-season rate."""
    aggregations = {
        resource: {
            "facts": f"count_if({resource} > 0)",
            "used": f"sum({resource}) FILTER (WHERE {resource} > 0)",
            "units_produced": f"sum(units_produced) FILTER (WHERE {resource} > 0)",
        }
        for resource in RESOURCES
    }
    enriched = join_dimensions(
        facts.filter(HAS_PRODUCTION), {DATES: filter_known_dates(dates), PLANTS: plants}
    )
    window = "OVER (PARTITION BY country, resource)"
    overall_rate = ratio(
        f"sum(used) {window}", f"sum(units_produced) {window}", per=1000
    )
    return (
        aggregate_and_stack(enriched, ["country", "season"], "resource", aggregations)
        .filter("facts > 0")
        .selectExpr("*", f"{per_1000('used')} AS per_1000")
        .selectExpr(
            "country",
            "resource",
            "season",
            "facts",
            "per_1000",
            f"per_1000 / {overall_rate} AS season_index",
        )
    )


def emission_trend(
    facts: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    origin: date = date(2023, 1, 1),
) -> DataFrame:
    """Fit a least-squares trend line to daily emissions per 1,000 units for each plant and product line."""
    return (
        join_dimensions(
            facts.filter(_HAS_EMISSIONS),
            {DATES: filter_known_dates(dates), PRODUCTS: products},
        )
        .groupBy("plant_id", "product_line", "full_date")
        .agg(*sum_columns("units_produced", "carbon_emissions_kg_co2e"))
        .selectExpr(
            "*",
            f"{per_1000('carbon_emissions_kg_co2e')} AS intensity",
            f"datediff(full_date, DATE '{origin}') / {DAYS_PER_YEAR}D AS years",
        )
        .groupBy("plant_id", "product_line")
        .agg(
            count("*").alias("days"),
            avg("intensity").alias("mean_intensity"),
            regr_slope("intensity", "years").alias("slope_per_year"),
            regr_intercept("intensity", "years").alias("intercept"),
        )
    )


def adjusted_performance(
    facts: DataFrame, dates: DataFrame, plants: DataFrame, plant_rules: DataFrame
) -> DataFrame:
    """Compute each plant's baseline resource use and score for a standard batch, adjusted for all planned effects."""
    daily_totals = materialize(
        join_known_dates(facts.filter(HAS_PRODUCTION), dates)
        .groupBy("plant_id", "full_date")
        .agg(
            count("*").alias("facts"),
            *sum_columns("units_produced", "quality_test_score", *RESOURCES),
        )
        .join(plants.select("plant_id", "plant_name"), "plant_id")
    )
    period = daily_totals.selectExpr(
        "struct(min(full_date) AS first, max(full_date) AS last)"
    ).scalar()
    progress = trend("full_date", "period.first", "period.last")
    resource_baselines = (
        expr(
            f"{ratio(f'sum({resource})', f'sum({weight})')} AS base_{RESOURCE_LABELS[resource]}"
        )
        for resource, weight in planned_weights("full_date", progress).items()
    )
    base_quality = (
        f"sum(quality_test_score - facts * {planned_score_lift(progress)}) / sum(facts)"
    )
    return (
        with_plant_factors(daily_totals, plant_rules)
        .withColumn("period", period)
        .groupBy("plant_id")
        .agg(
            *sum_columns("facts"),
            *resource_baselines,
            expr(f"{base_quality} AS base_quality"),
        )
    )


def best_plant_benchmark(facts: DataFrame) -> DataFrame:
    """Compute achievable emissions per plant and product, using the lowest rate of any plant for that product.

    Rates are compared as decimals so that equal rates tie exactly.
    """
    best_plant = (
        "min(struct(emissions / units_produced AS rate, plant_id, emissions_per_1000))"
    )
    return (
        facts.filter(_HAS_EMISSIONS)
        .groupBy("product_id", "plant_id")
        .agg(
            *sum_columns("units_produced"),
            F.sum("carbon_emissions_kg_co2e").alias("emissions"),
        )
        .selectExpr("*", f"{per_1000('emissions')} AS emissions_per_1000")
        .selectExpr("*", f"{best_plant} OVER (PARTITION BY product_id) AS best")
        .selectExpr(
            "* EXCEPT (best)",
            "best.plant_id AS best_plant_id",
            "units_produced * best.emissions_per_1000 / 1000 AS achievable_emissions",
        )
    )


def resource_outliers(facts: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Find facts whose resource use per unit exceeds their product's upper Tukey fence, Q3 + `iqr_multiplier` * IQR."""
    intensities = unpivot_intensities(facts, *FACT_KEY)
    group_keys = ["product_id", "resource"]
    quartiles = exact_quantiles(intensities, group_keys, {"first": 0.25, "third": 0.75})
    upper_fences = materialize(
        quartiles.selectExpr(
            *group_keys, f"third + {iqr_multiplier} * (third - first) AS fence"
        )
    )
    outliers = lookup(intensities, upper_fences, group_keys).filter("value > fence")
    return outliers.selectExpr(*FACT_KEY, "resource", "value AS per_unit", "fence")
