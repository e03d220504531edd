WITH counting AS (
    SELECT * FROM $cleaned_extract
    QUALIFY row_number() OVER (
        PARTITION BY production_date, batch_number, plant_name, sku_code, shift, line_number
        ORDER BY received_at, units_produced, units_rejected, quality_test_score,
            carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters) = 1
)
SELECT plant_name, production_date, count(*) AS reports, sum(COLUMNS('^units_.*'))::BIGINT,
    sum(COLUMNS('^(carbon|waste|energy|water)_.*'))::DECIMAL(28, 6)
FROM counting
GROUP BY ALL
