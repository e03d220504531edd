SELECT * EXCLUDE (too_long), count(*) OVER grain AS copies
FROM $cleaned_extract
WINDOW grain AS (PARTITION BY production_date, batch_number, plant_name, sku_code, shift, line_number)
QUALIFY row_number() OVER (
    grain ORDER BY received_at, city, country, region, continent,
        product_name, product_line, category, packaging_type,
        units_produced, units_rejected, quality_test_score,
        carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters) = 1
