WITH days AS (
    SELECT *, unnest(generate_series(DATE '2025-01-01', DATE '2025-01-14', INTERVAL 1 DAY))::DATE AS production_date
    FROM (SELECT DISTINCT plant_id, product_id FROM dw_fact)
),
slots AS (SELECT *, unnest(['A', 'B']) AS shift FROM days)
SELECT production_date, plant_id, product_id, shift,
    printf('B-%s-%07d', strftime(production_date, '%Y%m%d'),
           row_number() OVER (ORDER BY production_date, plant_id, product_id, shift)) AS batch_number,
    sku_code,
    coalesce(emission_mult, 1) AS emission_mult,
    coalesce(waste_mult, 1) AS waste_mult,
    coalesce(quality_bonus, 0) AS quality_bonus
FROM slots JOIN dw_plant USING (plant_id) JOIN dw_product USING (product_id) LEFT JOIN plant_rules USING (plant_name)
