-- One row of the relation `cleaned` per `load_key` and grain.
SELECT * FROM cleaned
WHERE NOT too_long
QUALIFY row_number() OVER (
    PARTITION BY load_key, production_date, batch_number, plant_name, sku_code, shift, line_number
    ORDER BY city, country,
        units_produced, units_rejected, quality_test_score,
        carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters,
        region, continent, product_name, product_line, category, packaging_type) = 1
