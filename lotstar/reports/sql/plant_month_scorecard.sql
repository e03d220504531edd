SELECT plant_id, year, month, plant_name, count(*) AS facts, count(DISTINCT batch_id) AS batches,
    sum(units_produced)::BIGINT AS units_produced, sum(units_rejected)::BIGINT AS units_rejected,
    sum(units_rejected) / nullif(sum(units_produced), 0) AS reject_rate, avg(quality_test_score) AS mean_quality,
    sum(COLUMNS('^(carbon|waste|energy|water)_.*'))::DECIMAL(28, 6),
    1000 * sum(carbon_emissions_kg_co2e)::DOUBLE / nullif(sum(units_produced), 0) AS emissions_per_1000,
    1000 * sum(waste_kg)::DOUBLE / nullif(sum(units_produced), 0) AS waste_per_1000,
    1000 * sum(energy_kwh)::DOUBLE / nullif(sum(units_produced), 0) AS energy_per_1000,
    1000 * sum(water_liters)::DOUBLE / nullif(sum(units_produced), 0) AS water_per_1000
FROM dw_fact JOIN dw_date USING (date_id) JOIN dw_plant USING (plant_id)
GROUP BY ALL
