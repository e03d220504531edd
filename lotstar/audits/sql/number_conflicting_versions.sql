WITH versions AS (
    SELECT production_date, batch_number, plant_name, sku_code, shift, line_number,
        units_produced, units_rejected, quality_test_score,
        carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters,
        min(received_at) AS first_received, count(*) AS row_count
    FROM $cleaned_extract
    GROUP BY ALL
)
SELECT production_date, batch_number, plant_name, sku_code, shift, line_number,
    row_number() OVER (grain ORDER BY first_received, units_produced, units_rejected, quality_test_score,
        carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters)::INT AS version_no,
    * EXCLUDE (production_date, batch_number, plant_name, sku_code, shift, line_number)
FROM versions
WINDOW grain AS (PARTITION BY production_date, batch_number, plant_name, sku_code, shift, line_number)
QUALIFY count(*) OVER grain > 1
