SELECT production_date, batch_number, plant_name, city, country, sku_code, batch_id, plant_id, product_id, date_id,
    list_count([batch_id, plant_id, product_id, date_id]) = 4 AS resolved, row_count
FROM (
    SELECT production_date, batch_number, plant_name, city, country, sku_code, count(*) AS row_count
    FROM $cleaned_extract
    GROUP BY ALL
)
LEFT JOIN dw_batch USING (batch_number)
LEFT JOIN dw_plant USING (plant_name, city, country)
LEFT JOIN dw_product USING (sku_code)
LEFT JOIN dw_date ON full_date = production_date
