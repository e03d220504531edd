"""Test the synthetic data jobs: defect rates, determinism, and round-trip loading of a generated extract."""

from collections import Counter
from datetime import date
from math import sqrt

import pytest

from lotstar.operators.name_rules import NameRules
from lotstar.plans.export import as_text, flatten_star
from lotstar.plans.star import load_extract
from lotstar.reports.efficiency import adjusted_performance
from lotstar.schema import (
    BATCHES,
    DATES,
    FACT_KEY,
    FACTS,
    MEASURES,
    NAME_RULES,
    PLANT_RULES,
    PLANTS,
    PRODUCTS,
    STAR,
    TEXT_COLUMNS,
)
from lotstar.sources.tables import read_star, read_table
from lotstar.synthetic.defects import DefectRates, inject_defects
from lotstar.synthetic.queries import (
    build_dirty_test_extract,
    build_production_grid,
    generate_planned_extract,
)
from tests.company import COMPANY_TABLES
from tests.support import collect_dicts, collect_sorted_tuples, write_tables


def assert_rate(count, trials, rate):
    assert abs(count - trials * rate) <= 5 * sqrt(trials * rate * (1 - rate)) + 1


def index_by_fact_key(df):
    return {tuple(row[column] for column in FACT_KEY): row for row in collect_dicts(df)}


def get_case_variants(text):
    alternating = "".join(
        (letter.upper(), letter.lower())[index % 2] for index, letter in enumerate(text)
    )
    return [text.lower(), text.upper(), text.title(), alternating]


@pytest.fixture(scope="module")
def clean_and_dirty(spark, sample_folder):
    clean = index_by_fact_key(
        as_text(flatten_star(read_star(spark, sample_folder)), FACT_KEY)
    )
    dirty = index_by_fact_key(build_dirty_test_extract(spark, sample_folder))
    assert clean.keys() == dirty.keys()
    return [(clean[key], dirty[key]) for key in clean]


@pytest.mark.parametrize(
    "column", [column for column in TEXT_COLUMNS if column != "region"]
)
def test_text_is_only_padded_and_recased_at_configured_rates(clean_and_dirty, column):
    padded_count = recased_count = change_probability_sum = 0
    for clean, dirty in clean_and_dirty:
        is_padded = len(dirty[column]) > len(clean[column])
        text = f"  {clean[column]}   " if is_padded else clean[column]
        assert dirty[column] in [text, *get_case_variants(text)]
        padded_count += is_padded
        recased_count += dirty[column] != text
        change_probability_sum += (
            sum(variant != text for variant in get_case_variants(text)) / 4
        )
    assert_rate(padded_count, len(clean_and_dirty), 0.12)
    assert_rate(
        recased_count,
        len(clean_and_dirty),
        0.18 * change_probability_sum / len(clean_and_dirty),
    )


@pytest.mark.parametrize("column", MEASURES)
def test_one_percent_of_measure_values_are_corrupted(clean_and_dirty, column):
    changed = [
        (clean[column], dirty[column])
        for clean, dirty in clean_and_dirty
        if clean[column] != dirty[column]
    ]
    assert all(
        corrupted == ("150.00" if column == "quality_test_score" else f"-{original}")
        for original, corrupted in changed
    )
    assert_rate(len(changed), len(clean_and_dirty), 0.01)


def test_regions_are_replaced_with_their_synonyms(clean_and_dirty):
    region_counts = Counter(
        dirty["region"].strip().lower()
        for clean, dirty in clean_and_dirty
        if clean["region"] == "Kor-Amun"
    )
    assert region_counts.keys() == {"kor-amun", "kor amun", "koramun"}
    assert_rate(region_counts["koramun"], region_counts.total(), 0.2 / 3)


def test_dates_are_unchanged_and_one_percent_of_rows_are_duplicated(clean_and_dirty):
    assert all(
        clean["production_date"] == dirty["production_date"]
        for clean, dirty in clean_and_dirty
    )
    assert_rate(
        sum(dirty["copies"] - 1 for _, dirty in clean_and_dirty),
        len(clean_and_dirty),
        0.01,
    )


def test_defects_depend_on_seed_and_rates_but_not_partitioning(spark, small_folder):
    clean_df = flatten_star(read_star(spark, small_folder))
    rules_df = read_table(spark, small_folder, NAME_RULES)
    rates = DefectRates(missing_text=0.3, missing_number=0.6)
    dirty = index_by_fact_key(inject_defects(clean_df, FACT_KEY, rules_df, rates))
    assert (
        index_by_fact_key(
            inject_defects(clean_df.repartition(5), FACT_KEY, rules_df, rates)
        )
        == dirty
    )
    assert (
        index_by_fact_key(inject_defects(clean_df, FACT_KEY, rules_df, rates, seed=1))
        != dirty
    )
    assert_rate(sum(not row["city"].strip() for row in dirty.values()), len(dirty), 0.3)
    assert_rate(sum(not row["waste_kg"] for row in dirty.values()), len(dirty), 0.6)


def test_planned_extract_covers_entire_production_grid(spark, small_folder):
    batch_numbers_df = (
        generate_planned_extract(spark, small_folder)
        .selectExpr("upper(trim(batch_number))")
        .distinct()
    )
    assert collect_sorted_tuples(batch_numbers_df) == collect_sorted_tuples(
        build_production_grid(spark, small_folder).select("batch_number")
    )


def test_loading_three_year_extract_cleans_all_injected_defects(
    spark, warehouse, tmp_path
):
    folder = write_tables(tmp_path, COMPANY_TABLES)
    extract_df = generate_planned_extract(
        spark, folder, date(2023, 1, 1), date(2025, 12, 31)
    )
    grid_size = 1096 * 3 * 8 * 2
    assert_rate(extract_df.count() - grid_size, grid_size, 0.01)

    load_extract(
        warehouse,
        extract_df,
        NameRules(read_table(spark, folder, NAME_RULES)),
        strict=True,
    )
    star = read_star(spark, warehouse.folder.path)
    assert [star[table].count() for table in STAR] == [grid_size, 3, 8, 1096, grid_size]
    for dimension in (PLANTS, PRODUCTS):
        assert collect_sorted_tuples(
            star[dimension].drop(dimension.id_column)
        ) == sorted(member[1:] for member in COMPANY_TABLES[dimension])
    days_by_season = dict(collect_sorted_tuples(star[DATES].groupBy("season").count()))
    assert days_by_season == {
        "Winter": 271,
        "Spring": 276,
        "Summer": 276,
        "Autumn": 273,
    }
    assert_rate(
        star[BATCHES].filter("batch_number LIKE 'b%'").count(), grid_size, 0.18 / 4
    )
    in_range_condition = """(units_produced = 0 OR units_produced BETWEEN 800 AND 2200)
        AND units_rejected <= 0.06 * units_produced AND quality_test_score BETWEEN 72 AND 100"""
    assert star[FACTS].filter(in_range_condition).count() == grid_size

    # After adjusting for the plan factors, each plant's means match the range midpoints, less the 1% of corrupted values.
    factors_df = read_table(spark, folder, PLANT_RULES)
    for _, _, *baselines in collect_sorted_tuples(
        adjusted_performance(star[FACTS], star[DATES], star[PLANTS], factors_df)
    ):
        assert baselines == pytest.approx(
            [70 * 0.99, 7.1 * 0.99, 200 * 0.99, 3400 * 0.99, 84.1], rel=0.02
        )
