SELECT full_date::VARCHAR AS production_date, batch_number, shift, line_number,
    plant_name, city, country, region, continent, sku_code, product_name, product_line, category, packaging_type,
    units_produced::VARCHAR AS units_produced,
    units_rejected::VARCHAR AS units_rejected,
    round(quality_test_score, 2)::VARCHAR AS quality_test_score,
    round(carbon_emissions_kg_co2e, 3)::VARCHAR AS carbon_emissions_kg_co2e,
    round(waste_kg, 3)::VARCHAR AS waste_kg,
    round(energy_kwh, 3)::VARCHAR AS energy_kwh,
    round(water_liters, 1)::VARCHAR AS water_liters
FROM $flat_star
