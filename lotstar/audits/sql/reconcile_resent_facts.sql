WITH latest AS (
    SELECT batch_id, plant_id, product_id, kept.date_id, received_at,
        [kept.units_produced, kept.units_rejected, kept.quality_test_score, kept.carbon_emissions_kg_co2e,
         kept.waste_kg, kept.energy_kwh, kept.water_liters]::DECIMAL(18, 6)[] AS stored_values,
        [sent.units_produced, sent.units_rejected, sent.quality_test_score, sent.carbon_emissions_kg_co2e,
         sent.waste_kg, sent.energy_kwh, sent.water_liters]::DECIMAL(18, 6)[] AS resent_values
    FROM $cleaned_extract AS sent
    JOIN $flat_star AS kept USING (batch_number, plant_name, city, country, sku_code)
    WHERE production_date = full_date
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, plant_id, product_id, kept.date_id ORDER BY received_at DESC, resent_values) = 1
)
SELECT * FROM (
    SELECT batch_id, plant_id, product_id, date_id,
        unnest(['units_produced', 'units_rejected', 'quality_test_score', 'carbon_emissions_kg_co2e',
                'waste_kg', 'energy_kwh', 'water_liters']) AS measure,
        unnest(stored_values) AS stored_value, unnest(resent_values) AS resent_value, received_at
    FROM latest
)
WHERE stored_value <> resent_value
