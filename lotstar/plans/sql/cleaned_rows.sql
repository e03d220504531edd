-- The relation `raw` cleaned row for row, with `received_at` kept and `too_long` added.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM raw),
texts AS (
    SELECT row_id, column_name, coalesce(trim(written, ' '), '') AS text
    FROM numbered UNPIVOT INCLUDE NULLS (written FOR column_name IN (
        batch_number, shift, line_number, plant_name, city, country, region, continent,
        sku_code, product_name, product_line, category, packaging_type))
),
clean_texts AS (
    SELECT row_id, map(list(column_name), list(clean)) AS value, bool_or(length(clean) > max_allowed) AS too_long
    FROM texts JOIN $text_dictionary USING (column_name, text)
    GROUP BY row_id
),
shaped AS (
    SELECT row_id, received_at,
        regexp_extract(trim(production_date, ' '), '^\d{4}-\d\d-\d\d\z') AS iso,
        regexp_extract(trim(COLUMNS('^units_.*'), ' '), '^-?\d+\z'),
        replace(regexp_extract(trim(COLUMNS('^(quality|carbon|waste|energy|water)_.*'), ' '),
                               '^-?\d+([.,]\d+)?\z'), ',', '.')
    FROM numbered
),
typed AS (
    SELECT row_id, received_at,
        coalesce(try_cast(if(iso LIKE '0000%', NULL, iso) AS DATE), DATE '2000-01-01') AS production_date,
        greatest(try_cast(COLUMNS('^units_.*') AS INT), 0),
        greatest(try_cast(quality_test_score AS DECIMAL(10, 4)), 0) AS score,
        greatest(try_cast(COLUMNS('^(carbon|waste|energy|water)_.*') AS DECIMAL(18, 6)), 0)
    FROM shaped
)
SELECT production_date, strftime(production_date, '%Y%m%d')::INT AS date_id,
    value['batch_number'] AS batch_number, value['shift'] AS shift, value['line_number'] AS line_number,
    value['plant_name'] AS plant_name, value['city'] AS city, value['country'] AS country,
    value['region'] AS region, value['continent'] AS continent,
    value['sku_code'] AS sku_code, value['product_name'] AS product_name, value['product_line'] AS product_line,
    value['category'] AS category, value['packaging_type'] AS packaging_type,
    units_produced, least(units_rejected, units_produced) AS units_rejected,
    least(score, 100)::DECIMAL(10, 4) AS quality_test_score,
    carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters, received_at, too_long
FROM typed JOIN clean_texts USING (row_id)
