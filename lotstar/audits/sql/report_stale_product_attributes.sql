WITH offered AS (
    SELECT upper(trim(sku_code, ' ')) AS sku_code, attribute, received_at,
        array_to_string(list_transform(
            regexp_extract_all(lower(trim(written, ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
            lambda run: upper(run[1]) || run[2:]), '') AS offered_value
    FROM batch_data_raw UNPIVOT (written FOR attribute IN (product_name, product_line, category, packaging_type))
    WHERE trim(written, ' ') <> '' AND trim(sku_code, ' ') <> ''
),
kept AS (
    SELECT * FROM dw_product
    UNPIVOT (stored_value FOR attribute IN (product_name, product_line, category, packaging_type))
)
SELECT sku_code, attribute, offered_value, stored_value,
    count(*) AS row_count, min(received_at) AS first_received, max(received_at) AS last_received
FROM offered JOIN kept USING (sku_code, attribute)
WHERE offered_value <> stored_value
GROUP BY ALL
