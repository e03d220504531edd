SELECT * FROM dw_fact
JOIN dw_batch USING (batch_id)
JOIN dw_plant USING (plant_id)
JOIN dw_product USING (product_id)
JOIN dw_date USING (date_id)
