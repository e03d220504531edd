"""Emissions, waste, energy and water totals by plant, geography, product and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_distinct,
    expr,
    sort_array,
    struct,
)

from lotstar.functions.numbers import ratio
from lotstar.operators.joins import lookup
from lotstar.operators.reshape import aggregate_and_stack, sum_columns, union_all
from lotstar.reports.facts import (
    HAS_PRODUCTION,
    REJECT_RATE,
    join_known_dates,
    per_1000,
)
from lotstar.schema import MEASURES, RESOURCE_LABELS, RESOURCES

_GEOGRAPHY = ("continent", "country", "region", "plant_id")
_PRODUCT_FACETS = ("category", "product_line", "packaging_type")


def monthly_scorecard(
    facts: DataFrame, dates: DataFrame, plants: DataFrame
) -> DataFrame:
    """Aggregate production, quality and footprint metrics per plant and month.

    The distinct batch count shuffles nearly every fact, so it runs separately to keep the sums out of that shuffle.
    """
    group_keys = ["plant_id", "year", "month"]
    grouped = lookup(facts, dates, ["date_id"]).groupBy(*group_keys)
    totals = grouped.agg(count("*").alias("facts"), *sum_columns(*MEASURES))
    batch_counts = grouped.agg(count_distinct("batch_id").alias("batches"))
    return lookup(
        totals.join(batch_counts, group_keys), plants, ["plant_id"]
    ).selectExpr(
        *group_keys,
        "plant_name",
        "facts",
        "batches",
        "units_produced",
        "units_rejected",
        f"{REJECT_RATE} AS reject_rate",
        f"{ratio('quality_test_score', 'facts')} AS mean_quality",
        *RESOURCES,
        *(
            f"{per_1000(resource)} AS {label}_per_1000"
            for resource, label in RESOURCE_LABELS.items()
        ),
    )


def geography_rollup(
    facts: DataFrame, dates: DataFrame, plants: DataFrame
) -> DataFrame:
    """Roll up yearly totals to plant, region, country, continent and company level."""
    plant_totals = (
        lookup(facts, dates, ["date_id"])
        .groupBy("year", "plant_id")
        .agg(count("*").alias("facts"), *sum_columns("units_produced", *RESOURCES))
        .join(plants, "plant_id")
    )
    grouping_sets = [
        ["year", *_GEOGRAPHY[:depth]] for depth in range(len(_GEOGRAPHY) + 1)
    ]
    level = "array('plant', 'region', 'country', 'continent', 'total')[bit_count(grouping_id())]"
    company_emissions = "max(if(level = 'total', carbon_emissions_kg_co2e, NULL)) OVER (PARTITION BY year)"
    return (
        plant_totals.groupingSets(grouping_sets, "year", *_GEOGRAPHY)
        .agg(
            expr(f"{level} AS level"),
            *sum_columns("facts", "units_produced", *RESOURCES),
        )
        .selectExpr(
            "year",
            "level",
            *_GEOGRAPHY,
            "facts",
            "units_produced",
            *map(_cast_to_sum_type, RESOURCES),
            f"{ratio('carbon_emissions_kg_co2e', company_emissions)} AS emissions_share",
        )
    )


def packaging_cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate batch counts, waste and emissions for every combination of category, product line and packaging.

    A cube with a distinct count would shuffle every fact eight times. Instead each batch is reduced to its product
    mix (the set of attribute combinations it contains), and the cube is computed over the few distinct mixes.
    """
    enriched = lookup(
        facts, products.select("product_id", *_PRODUCT_FACETS), ["product_id"]
    )
    batch_counts = (
        enriched.groupBy("batch_id")
        .agg(sort_array(collect_set(struct(*_PRODUCT_FACETS))).alias("mix"))
        .groupBy("mix")
        .agg(count("*").alias("batches"), F.min("batch_id").alias("mix_id"))
        .selectExpr("mix_id", "batches", "inline(mix)")
        .cube("mix_id", *_PRODUCT_FACETS)
        .agg(F.max("batches").alias("batches"))
        .filter("mix_id IS NOT NULL")
    )
    measures = ("units_produced", "waste_kg", "carbon_emissions_kg_co2e")
    totals = (
        enriched.groupBy(*_PRODUCT_FACETS)
        .agg(*sum_columns(*measures))
        .cube(*_PRODUCT_FACETS)
        .agg(*sum_columns(*measures))
    )
    return (
        union_all([batch_counts, totals])
        .groupBy(*_PRODUCT_FACETS)
        .agg(*sum_columns("batches", *measures))
        .selectExpr(
            *_PRODUCT_FACETS,
            "batches",
            "units_produced",
            _cast_to_sum_type("waste_kg"),
            f"{per_1000('waste_kg')} AS waste_per_1000",
            f"{per_1000('carbon_emissions_kg_co2e')} AS emissions_per_1000",
        )
    )


def emissions_yoy(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare each plant's monthly and year-to-date emissions with the prior year.

    Each monthly total is also copied into the following year as its prior-year value. A single window then computes
    both running totals, even when a month has facts in only one of the two years.
    """
    ytd_window = "OVER (PARTITION BY plant_id, year ORDER BY month)"
    return (
        join_known_dates(facts, dates)
        .groupBy("plant_id", "year", "month")
        .agg(F.sum("carbon_emissions_kg_co2e").alias("total"))
        .selectExpr("*", "explode(array(0, 1)) AS years_on")
        .groupBy("plant_id", expr("year + years_on AS year"), "month")
        .agg(
            expr("sum(total) FILTER (WHERE years_on = 0) AS emissions"),
            expr("sum(total) FILTER (WHERE years_on = 1) AS prior_emissions"),
        )
        .selectExpr(
            "* EXCEPT (prior_emissions)",
            f"sum(emissions) {ytd_window} AS ytd_emissions",
            "prior_emissions",
            f"sum(prior_emissions) {ytd_window} AS prior_ytd_emissions",
        )
        .filter("emissions IS NOT NULL")
        .selectExpr(
            "*", f"{ratio('ytd_emissions', 'prior_ytd_emissions')} AS ytd_ratio"
        )
    )


def restated_resources(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Restate yearly totals per plant by imputing the readings that cleaning set to zero.

    Missing readings are imputed at the measured rate for the plant and product, falling back to the product's rate.
    """

    def build_aggregations(resource: str) -> dict[str, str]:
        zeroed_filter, measured_filter = (
            f"FILTER (WHERE {HAS_PRODUCTION} AND {resource} {op} 0)"
            for op in ("=", ">")
        )
        return {
            "reported": f"sum({resource})",
            "zeroed_facts": f"count(*) {zeroed_filter}",
            "zeroed_units": f"sum(units_produced) {zeroed_filter}",
            "measured": f"sum(double({resource})) {measured_filter}",
            "measured_units": f"sum(units_produced) {measured_filter}",
        }

    def build_rate_expr(keys: str) -> str:
        return f"sum(measured) OVER (PARTITION BY {keys}) / sum(measured_units) OVER (PARTITION BY {keys})"

    aggregations = {resource: build_aggregations(resource) for resource in RESOURCES}
    return (
        aggregate_and_stack(
            lookup(facts, dates, ["date_id"]),
            ["plant_id", "product_id", "year"],
            "resource",
            aggregations,
        )
        .selectExpr("*", f"{build_rate_expr('product_id, resource')} AS product_rate")
        .selectExpr(
            "*",
            f"coalesce({build_rate_expr('product_id, resource, plant_id')}, product_rate) AS rate",
        )
        .groupBy("plant_id", "year", "resource")
        .agg(
            *sum_columns("reported", "zeroed_facts"),
            expr("nvl(sum(zeroed_units * rate), 0) AS estimated"),
        )
        .selectExpr(
            "plant_id",
            "year",
            "resource",
            _cast_to_sum_type("reported"),
            "zeroed_facts",
            "reported + estimated AS restated",
        )
    )


def _cast_to_sum_type(column: str) -> str:
    """Cast a re-aggregated sum back to the decimal type of a single sum."""
    return f"cast({column} AS decimal(28,6)) AS {column}"
