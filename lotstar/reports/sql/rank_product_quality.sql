SELECT *, rank() OVER (PARTITION BY year, category ORDER BY reject_rate)::INT AS category_rank
FROM (
    SELECT year, sku_code, category, count(*) AS facts, sum(units_rejected) / sum(units_produced) AS reject_rate,
        sum(quality_test_score::DOUBLE * units_produced) FILTER (quality_test_score > 0)
            / sum(units_produced) FILTER (quality_test_score > 0) AS weighted_quality
    FROM dw_fact JOIN dw_date USING (date_id) JOIN dw_product USING (product_id)
    WHERE units_produced > 0
    GROUP BY ALL
)
