WITH daily AS (
    SELECT sku_code, production_date AS valid_from, product_name, product_line, category, packaging_type
    FROM $cleaned_extract
    WHERE production_date != DATE '2000-01-01'
      AND NOT EXISTS (
          SELECT 1 FROM $text_columns
          JOIN (VALUES ('sku_code', sku_code), ('product_name', product_name), ('product_line', product_line),
                       ('category', category), ('packaging_type', packaging_type)) AS own(column_name, value)
          USING (column_name)
          WHERE value = placeholder OR length(value) > max_allowed)
    GROUP BY sku_code, production_date, product_name, product_line, category, packaging_type
    QUALIFY row_number() OVER (
        PARTITION BY sku_code, production_date
        ORDER BY count(*) DESC, product_name, product_line, category, packaging_type) = 1
),
changes AS (
    SELECT * FROM (
        SELECT * FROM daily
        UNION ALL
        SELECT sku_code, DATE '2000-01-01', product_name, product_line, category, packaging_type FROM dw_product)
    QUALIFY [product_name, product_line, category, packaging_type] IS DISTINCT FROM
        lag([product_name, product_line, category, packaging_type]) OVER (PARTITION BY sku_code ORDER BY valid_from)
)
SELECT sku_code, (row_number() OVER by_date)::INT AS version, product_id,
    product_name, product_line, category, packaging_type, valid_from, lead(valid_from) OVER by_date AS valid_to
FROM changes LEFT JOIN (SELECT sku_code, product_id FROM dw_product) USING (sku_code)
WINDOW by_date AS (PARTITION BY sku_code ORDER BY valid_from)
