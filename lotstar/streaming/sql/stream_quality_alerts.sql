WITH limits AS (
    SELECT sku_code, avg(quality_test_score) - 3 * stddev_samp(quality_test_score) AS lower_limit
    FROM dw_fact JOIN dw_product USING (product_id)
    WHERE quality_test_score > 0
    GROUP BY sku_code
),
scores AS (
    SELECT coalesce(nullif(trim(batch_number, ' '), ''), 'B-UNKNOWN') AS batch_number,
        upper(trim(sku_code, ' ')) AS sku_code, received_at,
        try_cast(replace(regexp_extract(quality_test_score, '^ *(\d+([.,]\d+)?) *\z', 1), ',', '.') AS DECIMAL(10, 4))
            AS score
    FROM batch_data_raw
)
SELECT batch_number, sku_code, min(score) AS lowest_score, lower_limit, min(received_at) AS first_received
FROM scores JOIN limits USING (sku_code)
WHERE score > 0 AND score <= 100 AND score < lower_limit
GROUP BY ALL
