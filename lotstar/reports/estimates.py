"""Approximate reports that use sketches and samples where an exact result would shuffle the whole fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hll_sketch_agg, xxhash64

from lotstar.functions.numbers import per_unit
from lotstar.operators.joins import lookup
from lotstar.operators.ranks import stratified_sample
from lotstar.operators.reshape import aggregate_and_stack, sum_columns
from lotstar.reports.facts import HAS_PRODUCTION
from lotstar.schema import FACT_KEY, RESOURCES

# 2**13 registers: a standard error of about 1.1%, in at most 4 kB per sketch.
_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def build_distinct_sketches(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of batches and product days for each plant and month."""
    return (
        lookup(facts, dates, ["date_id"])
        .groupBy("plant_id", "year", "month")
        .agg(
            count("*").alias("facts"),
            hll_sketch_agg("batch_id", _SKETCH_BITS).alias("batch_sketch"),
            hll_sketch_agg(xxhash64("product_id", "date_id"), _SKETCH_BITS).alias(
                "product_day_sketch"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct batches and product days per plant-month, plant-year and year.

    A plant-month may have several sketches, e.g. one per load. Values present in more than one are counted once.
    """
    grouping_sets = [["year", "plant_id", "month"], ["year", "plant_id"], ["year"]]
    return (
        sketches.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr(
                "array('plant_month', 'plant_year', 'year')[bit_count(grouping_id())] AS level"
            ),
            *sum_columns("facts"),
            expr("hll_sketch_estimate(hll_union_agg(batch_sketch)) AS batches"),
            expr(
                "hll_sketch_estimate(hll_union_agg(product_day_sketch)) AS product_days"
            ),
        )
        .select(
            "level", "plant_id", "year", "month", "facts", "batches", "product_days"
        )
    )


def intensity_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of each resource's use per unit, by product line."""

    def build_aggregations(resource: str) -> dict[str, str]:
        intensity = f"if({resource} > 0, {per_unit(resource)}, NULL)"
        return {
            "facts": f"count_if({resource} > 0)",
            "cuts": f"percentile_approx({intensity}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
        }

    enriched = lookup(facts.filter(HAS_PRODUCTION), products, ["product_id"])
    return (
        aggregate_and_stack(
            enriched,
            ["product_line"],
            "resource",
            {resource: build_aggregations(resource) for resource in RESOURCES},
        )
        .filter("facts > 0")
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p50", "cuts[1] AS p90", "cuts[2] AS p99"
        )
    )


def audit_sample(
    facts: DataFrame, products: DataFrame, sampling_interval: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a deterministic stratified sample of facts for re-testing, with at least one per plant and category."""
    enriched = lookup(facts, products, ["product_id"]).select(*FACT_KEY, "category")
    sample = stratified_sample(
        enriched, ["plant_id", "category"], FACT_KEY, sampling_interval, seed
    )
    return sample.withColumnRenamed("stratum_rows", "stratum_facts")
