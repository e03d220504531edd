-- Every column but the surrogate id, whose values carry no meaning.
WITH offered AS (
    SELECT sku_code, product_name, product_line, category, packaging_type, true AS inserted, count(*) AS votes
    FROM $cleaned_extract
    WHERE length(sku_code) <= 50 AND length(product_name) <= 255
        AND greatest(length(product_line), length(category), length(packaging_type)) <= 100
    GROUP BY ALL
)
SELECT * EXCLUDE (votes), count(*) FILTER (inserted) OVER member AS variants
FROM (SELECT * FROM offered UNION ALL SELECT * EXCLUDE (product_id), false, 0 FROM dw_product)
WINDOW member AS (PARTITION BY sku_code)
QUALIFY row_number() OVER (
    member ORDER BY inserted, votes DESC, product_name, product_line, category, packaging_type) = 1
