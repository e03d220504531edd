SELECT column_name, text AS value, count(*) AS row_count, min(received_at) AS first_received
FROM $raw_values
WHERE CASE
    WHEN column_name = 'production_date'
        THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND (text LIKE '0000%' OR try_cast(text AS DATE) IS NULL)
    WHEN column_name LIKE 'units%' THEN regexp_full_match(text, '-?\d+') AND try_cast(text AS INT) IS NULL
    WHEN NOT coalesce(regexp_full_match(text, '-?\d+([.,]\d+)?'), false) THEN false
    WHEN column_name = 'quality_test_score' THEN try_cast(replace(text, ',', '.') AS DECIMAL(10, 4)) IS NULL
    WHEN column_name IN ('carbon_emissions_kg_co2e', 'waste_kg', 'energy_kwh', 'water_liters')
        THEN try_cast(replace(text, ',', '.') AS DECIMAL(18, 6)) IS NULL
END
GROUP BY ALL
