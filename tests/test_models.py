"""Tests for the models on held-out years, injected effects and degenerate input."""

from collections import defaultdict
from dataclasses import replace
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least

from lotstar.models import anomalies, emissions, queries, rejects
from lotstar.models.clusters import cluster_footprints
from lotstar.models.effects import fit_plant_product_effects
from lotstar.models.forecast import forecast_energy
from lotstar.models.training import (
    build_model_input,
    load_model,
    save_model,
    train_test_split_by_year,
)
from lotstar.reports.facts import HAS_PRODUCTION
from lotstar.schema import BATCHES, DATES, FACT_KEY, FACTS, PLANTS, PRODUCTS, RESOURCES
from lotstar.sources.tables import read_table, read_tables
from tests.rows import date_id, date_row, fact_row
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)


def build_minimal_star(spark, facts):
    """Build model input from the facts and minimal dimensions, with even batch IDs in shift A and odd in shift B."""
    tables = {
        FACTS: facts,
        DATES: [date_row(date(year, 3, 4)) for year in (2023, 2024)],
        BATCHES: [
            (batch_id, f"B-{batch_id}", "AB"[batch_id % 2], "L1")
            for batch_id in range(200)
        ],
        PLANTS: [
            (plant_id, f"Plant {plant_id}", "Elmsby", "Norland", "Fells", "Boreas")
            for plant_id in (1, 2)
        ],
        PRODUCTS: [
            (product_id, f"FG-{product_id}", "Oat Thins", "Crackers", "Savoury", "Tin")
            for product_id in (1, 2)
        ],
    }
    return build_model_input(
        {table: create_df(spark, table, rows) for table, rows in tables.items()},
        HAS_PRODUCTION,
    )


def columns(df, *column_names):
    return np.array(collect_sorted_tuples(df.select(*column_names)), dtype=float).T


def test_high_reject_model_meets_auc_and_brier_thresholds_on_held_out_year(
    spark, sample_folder
):
    base_rate, held_out_count = (
        connect_duckdb(sample_folder)
        .sql(
            """
        SELECT avg((25 * units_rejected > units_produced)::INT) FILTER (date_id < 20240000),
            count_if(date_id > 20240000)
        FROM dw_fact WHERE units_produced > 0 AND quality_test_score > 0 AND date_id > 20000101"""
        )
        .fetchall()[0]
    )
    probability, labels = columns(
        queries.predict_high_reject_batches(spark, sample_folder),
        "probability",
        "high_reject",
    )
    assert len(labels) == held_out_count
    assert (probability[labels == 1][:, None] > probability[labels == 0]).mean() >= 0.8
    assert np.mean((probability - labels) ** 2) <= 0.9 * np.mean(
        (base_rate - labels) ** 2
    )


@pytest.mark.parametrize(
    "past_rejects, expected", [([], 0.5), ([0, 1], 0), ([900, 2**31 - 1], 1)]
)
def test_high_reject_model_handles_empty_or_single_class_training_data(
    spark, warehouse, past_rejects, expected
):
    train_rows = [
        fact_row(batch_id, date_id=20230304, units_rejected=units)
        for batch_id, units in enumerate(past_rejects)
    ]
    train_df, test_df = train_test_split_by_year(
        build_minimal_star(spark, [*train_rows, fact_row(9, plant_id=2)])
    )
    save_model(warehouse, "rejects", rejects.fit_high_reject_model(train_df))
    scored_df = rejects.predict_high_rejects(load_model(warehouse, "rejects"), test_df)
    assert collect_sorted_tuples(scored_df.select("batch_id", "probability")) == [
        (9, pytest.approx(expected, abs=0.01))
    ]


def test_model_scores_in_session_with_observed_metrics(spark, small_folder):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        queries.predict_high_reject_batches(spark, small_folder)
        .filter("probability > 0")
        .count()
        > 0
    )


def test_emissions_model_outperforms_constant_rate_baseline(spark, sample_folder):
    conn = connect_duckdb(sample_folder)
    conn.register(
        "scored", queries.model_batch_emissions(spark, sample_folder).toArrow()
    )
    model_mae, baseline_mae, unscored_count = conn.sql("""
        WITH facts AS (SELECT *, carbon_emissions_kg_co2e AS kg FROM dw_fact WHERE units_produced > 0),
        rate AS (SELECT sum(kg) / sum(units_produced) FROM facts WHERE kg > 0 AND date_id BETWEEN 20010000 AND 20240000)
        SELECT avg(abs(predicted - reported)) FILTER (kg > 0),
            avg(abs(units_produced * (FROM rate) - kg)) FILTER (kg > 0),
            count(*) - count_if(predicted > 0)
        FROM facts LEFT JOIN scored USING (batch_id, plant_id, product_id, date_id)
        WHERE date_id > 20240000""").fetchall()[0]
    assert unscored_count == 0
    assert model_mae <= 0.4 * baseline_mae


@pytest.mark.parametrize(
    "past_kg, expected", [([], 0), ([0], 0), ([50], 100), ([40, 62.5], 102.5)]
)
def test_saved_emissions_model_scores_unseen_plants_and_products(
    spark, warehouse, past_kg, expected
):
    train_rows = [
        fact_row(batch_id, date_id=20230304, carbon_emissions_kg_co2e=kg)
        for batch_id, kg in enumerate(past_kg)
    ]
    unseen_row = fact_row(9, plant_id=2, product_id=2, units_produced=2000)
    train_df, test_df = train_test_split_by_year(
        build_minimal_star(spark, [*train_rows, unseen_row])
    )
    save_model(warehouse, "emissions", emissions.fit_emissions_model(train_df))
    scored_df = emissions.predict_emissions(load_model(warehouse, "emissions"), test_df)
    assert collect_sorted_tuples(scored_df.select("predicted")) == [
        (pytest.approx(expected),)
    ]


def test_low_volume_products_are_fitted_with_a_shared_coefficient(spark, monkeypatch):
    monkeypatch.setattr(emissions, "_DESIGN", replace(emissions._DESIGN, max_levels=1))
    monkeypatch.setattr(
        rejects,
        "_REJECT_RATE_DESIGN",
        replace(rejects._REJECT_RATE_DESIGN, max_levels=1),
    )
    defaults = {
        "date_id": 20230304,
        "carbon_emissions_kg_co2e": 50,
        "units_rejected": 10,
    }
    rare_product = {
        "product_id": 2,
        "carbon_emissions_kg_co2e": 200,
        "units_rejected": 50,
    }
    facts = [
        fact_row(batch_id, **defaults | (rare_product if batch_id < 25 else {}))
        for batch_id in range(100)
    ]
    star = build_minimal_star(spark, [*facts, fact_row(100, **rare_product)])
    train_df, test_df = train_test_split_by_year(star)

    model = emissions.fit_emissions_model(train_df)
    assert list(map(len, model.stages[1].labelsArray)) == [1, 1, 1]
    assert collect_sorted_tuples(
        emissions.predict_emissions(model, test_df).select("predicted")
    ) == [(pytest.approx(200, rel=0.02),)]
    product_mix_df = rejects.explain_reject_changes(star).filter(
        "factor = 'product_mix'"
    )
    # The product's share rises by 0.75 and its reject rate is 0.04 higher; ridge shrinks the effect to 94% on this small sample.
    assert collect_sorted_tuples(product_mix_df.select("contribution")) == [
        (pytest.approx(0.75 * 0.04 * 0.94, abs=5e-4),)
    ]


def test_reject_increase_from_shift_mix_is_attributed_to_shift(spark):
    def build_facts(date_key, batch_ids):
        return [
            fact_row(
                batch_id,
                date_id=date_key,
                product_id=product_id,
                units_rejected=10 + 40 * (batch_id % 2),
            )
            for batch_id in batch_ids
            for product_id in (1, 2)
        ]

    facts = build_facts(20230304, [*range(0, 150, 2), *range(1, 50, 2)])
    facts += build_facts(20240304, [*range(0, 50, 2), *range(1, 150, 2)])
    contributions_df = rejects.explain_reject_changes(build_minimal_star(spark, facts))
    expected = dict.fromkeys([*rejects.FACTORS, "unexplained"], 0) | {"shift": 0.02}
    assert dict(
        collect_sorted_tuples(contributions_df.select("factor", "contribution"))
    ) == pytest.approx(expected, abs=5e-4)


def test_contributions_sum_to_rate_change_and_explain_most_of_it(spark, large_folder):
    grouped = queries.explain_reject_drivers(spark, large_folder).groupBy(
        "plant_id", "year", "rate_change"
    )
    totals_df = grouped.agg(
        F.sum("contribution"), expr("sum(contribution * int(factor = 'unexplained'))")
    )
    rate_change, total_contribution, residual = columns(
        totals_df, *totals_df.columns[2:]
    )
    assert total_contribution == pytest.approx(rate_change)
    assert np.abs(residual).sum() < 0.5 * np.abs(rate_change).sum()


def test_small_sample_residuals_are_consistent_with_standard_errors(
    spark, sample_folder
):
    residuals_df = queries.explain_reject_drivers(spark, sample_folder).filter(
        "factor = 'unexplained' AND standard_error > 0"
    )
    contribution, standard_error = columns(
        residuals_df, "contribution", "standard_error"
    )
    assert len(standard_error) > 50
    assert 0.7 < np.sqrt(np.mean((contribution / standard_error) ** 2)) < 1.4


def compute_monthly_forecasts(spark, kwh_by_plant_and_year):
    """Return each plant's mean monthly forecast for 2024, given a constant monthly kWh per plant and year."""
    month_starts = {
        (year, month): date(year, month, 1)
        for _, year in kwh_by_plant_and_year
        for month in range(1, 13)
    }
    facts = [
        fact_row(
            1,
            plant_id=plant_id,
            date_id=date_id(month_starts[year, month]),
            energy_kwh=kwh,
        )
        for (plant_id, year), kwh in kwh_by_plant_and_year.items()
        for month in range(1, 13)
    ]
    forecast_df = forecast_energy(
        create_df(spark, FACTS, facts),
        create_df(spark, DATES, map(date_row, month_starts.values())),
        year=2024,
    )
    return dict(
        collect_sorted_tuples(forecast_df.groupBy("plant_id").avg("forecast_kwh"))
    )


def test_forecast_uses_full_history_but_is_unaffected_by_mistyped_year(spark):
    closed_plant_kwh = {(1, year): 500 for year in (2018, 2019, 2020)}
    constant_kwh = {
        (plant_id, year): 100 for plant_id in (2, 3, 4) for year in range(2019, 2024)
    }
    forecasts = compute_monthly_forecasts(
        spark, closed_plant_kwh | constant_kwh | {(3, 2018): 400, (4, 202): 900}
    )
    assert 50 < forecasts[1] < 500
    assert forecasts[3] > 110
    assert (forecasts[2], forecasts[4]) == pytest.approx((100, 100))


def test_forecast_tracks_steep_growth_and_is_robust_to_outlier_plant(spark):
    tripling_kwh = {
        (plant_id, year): 3 ** (year - 2020)
        for plant_id in (1, 2, 3)
        for year in (2022, 2023)
    }
    assert compute_monthly_forecasts(
        spark, tripling_kwh | {(4, 2022): 1, (4, 2023): 10**9}
    )[1] == pytest.approx(81)


def test_forecast_outperforms_seasonal_naive_baseline_without_data_leakage(
    spark, sample_folder
):
    forecast_df = queries.forecast_plant_energy(spark, sample_folder)
    actual, last_year, predicted = columns(
        forecast_df, "actual_kwh", "last_year_kwh", "forecast_kwh"
    )
    assert np.abs(predicted - actual).sum() <= 0.85 * np.abs(last_year - actual).sum()

    facts_df, dates_df = read_tables(spark, sample_folder, FACTS, DATES)
    history_only_forecast_df = forecast_energy(
        facts_df.filter("date_id < 20240000"), dates_df, year=2024
    )
    assert_same_rows(
        collect_sorted_tuples(history_only_forecast_df.drop("actual_kwh")),
        collect_sorted_tuples(forecast_df.drop("actual_kwh")),
    )


def test_forecast_returns_twelve_months_with_exact_totals_per_plant_with_history(
    spark, awkward_folder
):
    expected = connect_duckdb(awkward_folder).sql("""
        WITH facts AS (SELECT * FROM dw_fact JOIN dw_date USING (date_id) WHERE year > 2000)
        SELECT plant_id, month, 2024, coalesce(sum(energy_kwh) FILTER (year = 2024), 0),
            coalesce(sum(energy_kwh) FILTER (year = 2023), 0)
        FROM (SELECT DISTINCT plant_id, unnest(range(1, 13)) AS month FROM facts WHERE year < 2024)
        LEFT JOIN facts USING (plant_id, month) GROUP BY ALL""")
    forecast_rows = collect_sorted_tuples(
        queries.forecast_plant_energy(spark, awkward_folder)
    )
    assert_same_rows([row[:-1] for row in forecast_rows], expected.fetchall())
    assert all(0 <= row[-1] < np.inf for row in forecast_rows)


def assert_marginals_match(rows):
    for id_column, factor_column in (
        ("plant_id", "plant_factor"),
        ("product_id", "product_factor"),
    ):
        actual, fitted, factors = (
            defaultdict(float),
            defaultdict(float),
            defaultdict(set),
        )
        for row in rows:
            actual[row[id_column]] += float(row["energy_kwh"])
            fitted[row[id_column]] += (
                row["units_produced"] * row["plant_factor"] * row["product_factor"]
            )
            factors[row[id_column]].add(row[factor_column])
        assert fitted == pytest.approx(actual, rel=1e-9)
        assert all(len(values) == 1 and min(values) > 0 for values in factors.values())


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"])
def test_fitted_energy_matches_plant_and_product_totals(spark, request, folder):
    assert_marginals_match(
        collect_dicts(
            queries.separate_plant_product_effects(
                spark, request.getfixturevalue(folder)
            )
        )
    )


def test_effects_fit_exactly_on_chain_graph_and_disconnected_component(spark):
    rng = Random(2)
    chain_facts = [
        fact_row(
            1,
            plant_id=plant_id,
            product_id=plant_id + offset,
            energy_kwh=rng.randrange(50, 900),
        )
        for plant_id in range(8)
        for offset in (0, 1)
    ]
    rows = collect_dicts(
        fit_plant_product_effects(
            create_df(
                spark, FACTS, [*chain_facts, fact_row(1, plant_id=50, product_id=50)]
            )
        )
    )
    assert [row["fitted_kwh"] for row in rows] == pytest.approx(
        [float(row["energy_kwh"]) for row in rows], rel=1e-8
    )


@pytest.mark.parametrize("folder", ["sample_folder", "small_folder"])
def test_clustering_converges_with_low_inertia(spark, request, folder):
    folder = request.getfixturevalue(folder)
    measured_df = read_table(spark, folder, FACTS).filter(
        least("units_produced", *RESOURCES) > 0
    )
    clustered_df = measured_df.join(
        queries.cluster_batch_profiles(spark, folder), list(FACT_KEY), "full"
    )
    labels, distance, units, *resources = columns(
        clustered_df, "cluster", "distance", "units_produced", *RESOURCES
    )
    points = np.log(resources / units).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distance == pytest.approx(
        centroid_distances[np.arange(len(points)), labels.astype(int)]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (distance**2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize(
    "wastes, sizes",
    [
        ([], []),
        ([4, 4, 4], [3]),
        ([1, 1, 9], [1, 2]),
        ([1, 1, 1.00001, 1.00002, 1.00003, 9000], [1, 1, 1, 1, 2]),
    ],
)
def test_creates_one_cluster_per_distinct_point_up_to_five(spark, wastes, sizes):
    facts_df = create_df(
        spark,
        FACTS,
        [fact_row(batch_id, waste_kg=waste) for batch_id, waste in enumerate(wastes)],
    )
    assignments_df, centroids_df = cluster_footprints(facts_df)
    assert [
        size for (size,) in collect_sorted_tuples(centroids_df.select("facts"))
    ] == sizes
    assert collect_sorted_tuples(assignments_df.select("distance")) == [
        (pytest.approx(0, abs=1e-9),)
    ] * len(wastes)


def test_anomaly_detection_flags_water_leak_and_broken_correlation_but_not_missing_reading(
    spark,
):
    rng = Random(4)
    typical_readings = {
        "carbon_emissions_kg_co2e": 60,
        "energy_kwh": 200,
        "waste_kg": 4,
        "water_liters": 900,
    }

    def build_normal_fact(batch_id):
        plant_id = 1 + batch_id % 2
        load_factor = rng.gauss(1, 0.1)
        scaled_readings = typical_readings | {
            "carbon_emissions_kg_co2e": 60 * load_factor * plant_id,
            "energy_kwh": 200 * load_factor,
        }
        readings = {
            name: round(value * rng.gauss(1, 0.01), 3)
            for name, value in scaled_readings.items()
        }
        score = round(rng.gauss(88, 2), 2)
        rejected = rng.randrange(15, 25)
        return fact_row(
            batch_id,
            plant_id=plant_id,
            quality_test_score=score,
            units_rejected=rejected,
            **readings,
        )

    injected_facts = [
        fact_row(-1, **typical_readings | {"water_liters": 2000}),
        fact_row(
            -2, **typical_readings | {"carbon_emissions_kg_co2e": 69, "energy_kwh": 175}
        ),
        fact_row(
            -3,
            **typical_readings
            | {
                "carbon_emissions_kg_co2e": 72,
                "energy_kwh": 0,
                "quality_test_score": 100,
            },
        ),
    ]
    facts_df = create_df(
        spark, FACTS, [*map(build_normal_fact, range(1000)), *injected_facts]
    )
    ranked_df = anomalies.rank_anomalies(facts_df, anomalies.fit_baseline(facts_df))
    anomaly_rows = collect_sorted_tuples(
        ranked_df.select("anomaly_rank", "batch_id", "main_signal")
    )
    assert [row[:2] for row in anomaly_rows] == [(1, -1), (2, -2)]
    assert anomaly_rows[0][2] == "water"


@pytest.mark.parametrize("noisy_batches", [60, 3000])
def test_anomaly_detection_uses_per_product_variance(spark, noisy_batches):
    rng = Random(5)

    def build_fact(batch_id, product_id, sigma, water_multiplier=1):
        readings = {
            name: round(100 * rng.lognormvariate(0, sigma), 3) for name in RESOURCES
        }
        readings["water_liters"] *= water_multiplier
        score = round(rng.gauss(88, 2), 2)
        rejected = rng.randrange(15, 25)
        return fact_row(
            batch_id,
            product_id=product_id,
            quality_test_score=score,
            units_rejected=rejected,
            **readings,
        )

    low_variance_facts = [
        *(build_fact(batch_id, 1, 0.01) for batch_id in range(2000)),
        build_fact(-1, 1, 0.01, water_multiplier=2),
    ]
    facts_df = create_df(
        spark,
        FACTS,
        [
            *low_variance_facts,
            *(build_fact(batch_id, 2, 0.3) for batch_id in range(noisy_batches)),
        ],
    )
    ranked_df = anomalies.rank_anomalies(facts_df, anomalies.fit_baseline(facts_df))
    top_anomaly, *false_positives = collect_sorted_tuples(
        ranked_df.select("anomaly_rank", "product_id", "batch_id", "main_signal")
    )
    assert top_anomaly == (1, 1, -1, "water")
    assert len(false_positives) <= 3


@pytest.mark.parametrize(
    "query, result",
    [
        (queries.predict_high_reject_batches, "probability"),
        (queries.model_batch_emissions, "predicted"),
        (queries.explain_reject_drivers, "contribution"),
        (queries.cluster_batch_profiles, "distance"),
        (queries.detect_anomalous_batches, "distance"),
    ],
)
def test_edge_case_facts_produce_finite_results(spark, awkward_folder, query, result):
    assert np.isfinite(columns(query(spark, awkward_folder), result)).all()


def test_train_and_test_splits_do_not_recompute_join(spark):
    for split_df in train_test_split_by_year(
        build_minimal_star(spark, [fact_row(1), fact_row(2, date_id=20230304)])
    ):
        assert "Join" not in split_df._jdf.queryExecution().optimizedPlan().toString()
