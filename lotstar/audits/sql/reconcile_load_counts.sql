WITH cleaned AS MATERIALIZED (
    SELECT *, 1 AS load_key, date_trunc('month', production_date)::DATE AS month FROM $cleaned_extract
),
arrived AS (
    SELECT month, count(*) AS raw_rows, count(*) FILTER (too_long) AS too_long_rows FROM cleaned GROUP BY month
),
staged AS (
    SELECT month, count(*) AS grains,
        count(DISTINCT (batch_number, plant_name, city, country, sku_code, date_id)) AS facts
    FROM $staged_rows
    GROUP BY month
)
SELECT month, raw_rows, too_long_rows, raw_rows - too_long_rows - coalesce(grains, 0) AS duplicate_rows,
    coalesce(grains, 0) AS staged_rows, coalesce(grains - facts, 0) AS collapsed_rows, coalesce(facts, 0) AS fact_rows
FROM arrived LEFT JOIN staged USING (month)
