WITH ids AS (
    SELECT table_name, column_name, id
    FROM (SELECT 'dw_fact' AS table_name, * FROM dw_fact UNION ALL SELECT 'fact_backfill', * FROM fact_backfill)
    UNPIVOT (id FOR column_name IN (batch_id, plant_id, product_id, date_id))
),
members AS (
    SELECT 'batch_id' AS column_name, batch_id AS id FROM dw_batch
    UNION ALL SELECT 'plant_id', plant_id FROM dw_plant
    UNION ALL SELECT 'product_id', product_id FROM dw_product
    UNION ALL SELECT 'date_id', date_id FROM dw_date
)
SELECT table_name, column_name, id AS orphan_id, count(*) AS row_count
FROM ids ANTI JOIN members USING (column_name, id)
GROUP BY ALL
