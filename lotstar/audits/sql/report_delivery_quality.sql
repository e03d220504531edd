WITH texts AS (SELECT column_name, coalesce(text, '') AS text FROM $raw_values WHERE column_name = 'plant_name'),
parsed AS (
    SELECT coalesce(trim(plant_name, ' '), '') AS text, received_at, made_on IS NULL AS bad_date,
        len(list_filter([batch_number, plant_name, sku_code], lambda key: trim(key, ' ') <> '')) < 3 AS missing_key,
        try_cast(regexp_extract(COLUMNS('^units_.*'), '^ *(-?\d+) *\z', 1) AS INT),
        try_cast(replace(regexp_extract(quality_test_score, '^ *(-?\d+([.,]\d+)?) *\z', 1), ',', '.')
                 AS DECIMAL(10, 4)) AS score,
        try_cast(replace(regexp_extract(COLUMNS('^(carbon|waste|energy|water)_.*'), '^ *(-?\d+([.,]\d+)?) *\z', 1),
                         ',', '.') AS DECIMAL(18, 6))
    FROM $dated_extract
),
checked AS (
    SELECT *,
        (units_rejected BETWEEN 0 AND units_produced AND score BETWEEN 0 AND 100 AND carbon_emissions_kg_co2e >= 0
            AND waste_kg >= 0 AND energy_kwh >= 0 AND water_liters >= 0) IS NOT TRUE AS repaired
    FROM parsed
)
SELECT clean AS plant_name, date_trunc('month', received_at)::DATE AS month, count(*) AS row_count,
    count(*) FILTER (bad_date) AS bad_date_rows,
    count(*) FILTER (missing_key) AS missing_key_rows,
    count(*) FILTER (repaired) AS repaired_measure_rows,
    count(*) FILTER (bad_date OR missing_key OR repaired) AS faulty_rows,
    faulty_rows / row_count AS faulty_share
FROM checked JOIN $text_dictionary USING (text)
GROUP BY clean, month
