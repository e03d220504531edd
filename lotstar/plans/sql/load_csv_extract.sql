WITH fields AS (
    SELECT file_id, unnest(written) AS field, generate_subscripts(written, 1) - 1 AS place
    FROM (
        SELECT file_id, regexp_extract_all(body, '("(?:[^"]|"")*"|[^",\r\n]*)(?:,|\r?\n)', 1) AS written
        FROM $csv_bodies WHERE is_good
    )
),
records AS (
    SELECT file_id,
        list(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, '')) ORDER BY place) AS f
    FROM fields GROUP BY file_id, place // 21
)
SELECT file_id, f[1] AS production_date, f[2] AS batch_number, f[3] AS shift, f[4] AS line_number,
    f[5] AS plant_name, f[6] AS city, f[7] AS country, f[8] AS region, f[9] AS continent,
    f[10] AS sku_code, f[11] AS product_name, f[12] AS product_line, f[13] AS category, f[14] AS packaging_type,
    f[15] AS units_produced, f[16] AS units_rejected, f[17] AS quality_test_score,
    f[18] AS carbon_emissions_kg_co2e, f[19] AS waste_kg, f[20] AS energy_kwh, f[21] AS water_liters
FROM records
