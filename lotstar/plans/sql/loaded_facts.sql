-- The facts that result from loading the relation `cleaned` in the order of its `load_key`.
SELECT batch_number, plant_name, city, country, sku_code, date_id,
    CASE WHEN month(production_date) IN (12, 1, 2) THEN 'Winter'
         WHEN month(production_date) <= 5 THEN 'Spring'
         WHEN month(production_date) <= 8 THEN 'Summer'
         ELSE 'Autumn' END AS season,
    units_produced, units_rejected, quality_test_score,
    carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters, load_key
FROM $staged_rows
QUALIFY row_number() OVER (
    PARTITION BY batch_number, plant_name, city, country, sku_code, date_id
    ORDER BY load_key, units_produced, units_rejected, quality_test_score,
        carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters) = 1
