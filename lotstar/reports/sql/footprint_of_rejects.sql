SELECT product_line, (floor(quality_test_score / 5) * 5)::INT AS band, count(*) AS facts,
    sum(units_produced)::BIGINT AS units_produced, sum(units_rejected)::BIGINT AS units_rejected,
    sum(carbon_emissions_kg_co2e::DOUBLE * units_rejected / units_produced) AS reject_emissions,
    sum(waste_kg::DOUBLE * units_rejected / units_produced) AS reject_waste,
    sum(energy_kwh::DOUBLE * units_rejected / units_produced) AS reject_energy,
    sum(water_liters::DOUBLE * units_rejected / units_produced) AS reject_water
FROM dw_fact JOIN dw_product USING (product_id)
WHERE units_produced > 0
GROUP BY ALL
