SELECT plant_id, year,
    row_number() OVER (PARTITION BY plant_id, year
        ORDER BY units_rejected / units_produced DESC, quality_test_score, batch_id, product_id, date_id)::INT
        AS position,
    batch_number, shift, sku_code, full_date, units_rejected / units_produced AS reject_rate, quality_test_score
FROM dw_fact JOIN dw_date USING (date_id) JOIN dw_batch USING (batch_id) JOIN dw_product USING (product_id)
WHERE units_produced > 0
QUALIFY position <= 10
