"""Test sketches and samples against exact results."""

from math import ceil, floor, sqrt

import pytest

from lotstar.audits.extract import find_heavy_hitters
from lotstar.audits.queries import approx_heavy_keys
from lotstar.reports import estimates, queries
from lotstar.schema import DATES, FACTS
from lotstar.sources.tables import read_tables
from tests.support import connect_duckdb, collect_sorted_tuples


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_at_every_rollup_level(spark, folder):
    exact = connect_duckdb(folder).sql(
        """
        SELECT plant_id, year, month, count(*), count(DISTINCT batch_id), count(DISTINCT (product_id, date_id))
        FROM dw_fact JOIN dw_date USING (date_id) GROUP BY year, ROLLUP (plant_id, month)"""
    )
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    for (
        level,
        plant_id,
        year,
        month,
        fact_count,
        *estimated_counts,
    ) in collect_sorted_tuples(queries.approx_distinct_batches(spark, folder)):
        exact_fact_count, *exact_counts = expected.pop((plant_id, year, month))
        assert level == (
            "year"
            if plant_id is None
            else "plant_year" if month is None else "plant_month"
        )
        assert fact_count == exact_fact_count
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not expected


def test_overlapping_sketches_merge_without_double_counting(spark, awkward_folder):
    sketches_df = estimates.build_distinct_sketches(
        *read_tables(spark, awkward_folder, FACTS, DATES)
    )
    expected_df, merged_df = (
        estimates.estimate_distinct_counts(df).drop("facts")
        for df in (sketches_df, sketches_df.union(sketches_df))
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(expected_df)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = connect_duckdb(folder).sql(
        """
        SELECT product_line, resource, list_sort(list(amount / units_produced))
        FROM dw_fact UNPIVOT (amount FOR resource IN (carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters))
        JOIN dw_product USING (product_id) WHERE amount > 0 AND units_produced > 0 GROUP BY ALL"""
    )
    expected = {
        (product_line, resource): values
        for product_line, resource, values in exact.fetchall()
    }
    for product_line, resource, fact_count, *quantiles in collect_sorted_tuples(
        queries.approx_intensity_quantiles(spark, folder)
    ):
        values = expected.pop((product_line, resource))
        assert fact_count == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(floor((probability - 0.005) * fact_count), 1)
            max_rank = min(ceil((probability + 0.005) * fact_count) + 1, fact_count)
            assert (
                values[min_rank - 1] * (1 - 1e-12)
                <= quantile
                <= values[max_rank - 1] * (1 + 1e-12)
            )
    assert not expected


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, folder):
    connection = connect_duckdb(folder)
    (row_count,) = connection.sql("SELECT count(*) FROM batch_data_raw").fetchall()[0]
    exact = connection.sql("""
        SELECT name, coalesce(upper(trim(text, ' ')), ''), count(*)
        FROM batch_data_raw UNPIVOT INCLUDE NULLS (text FOR name IN (batch_number, plant_name, sku_code))
        GROUP BY ALL""")
    counts = {(name, value): count for name, value, count in exact.fetchall()}
    heavy_hitters = collect_sorted_tuples(approx_heavy_keys(spark, folder))
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, count in counts.items() if count >= 0.01 * row_count
    }
    for name, value, estimate, total in heavy_hitters:
        assert total == row_count
        assert (
            abs(estimate - counts[name, value])
            <= 0.005 * row_count
            <= counts[name, value]
        )


def test_finds_heavy_hitter_in_high_cardinality_column(spark):
    batch_number_expr = "CASE WHEN id % 100 = 0 THEN NULL WHEN id % 250 = 1 THEN 'light' ELSE string(id) END AS batch_number"
    raw_df = spark.range(400_000).selectExpr(
        batch_number_expr, "string(id) AS plant_name", "string(-id) AS sku_code"
    )
    assert collect_sorted_tuples(find_heavy_hitters(raw_df)) == [
        ("batch_number", "", pytest.approx(4000, abs=400), 400_000)
    ]


def test_audit_sample_covers_every_stratum_without_date_bias(spark, folder):
    connection = connect_duckdb(folder)
    connection.register(
        "drawn", queries.sample_batches_for_audit(spark, folder).toArrow()
    )
    strata = connection.sql("""
        SELECT count(*), count(weight), sum(weight), max(stratum_facts), count(weight) FILTER (early), avg(early::INT)
        FROM (
            SELECT *, ntile(2) OVER (PARTITION BY plant_id, category ORDER BY date_id) = 1 AS early
            FROM dw_fact JOIN dw_product USING (product_id)
        ) LEFT JOIN drawn USING (batch_id, plant_id, product_id, date_id, category)
        GROUP BY plant_id, category""").fetchall()
    for fact_count, sample_size, total_weight, stratum_size, _, _ in strata:
        assert (sample_size, total_weight, stratum_size) == (
            ceil(fact_count / 50),
            pytest.approx(fact_count),
            fact_count,
        )
    early_excess = sum(
        early_count - sample_size * early_fraction
        for _, sample_size, _, _, early_count, early_fraction in strata
    )
    assert abs(early_excess) <= 5 * sqrt(sum(stratum[1] for stratum in strata) / 4)
