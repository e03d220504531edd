WITH offered AS (
    SELECT
        CASE WHEN attribute IN ('shift', 'line_number') THEN 'batch'
             WHEN attribute IN ('region', 'continent') THEN 'plant'
             ELSE 'product' END AS dimension,
        CASE dimension WHEN 'batch' THEN batch_number WHEN 'plant' THEN plant_name ELSE sku_code END AS member,
        if(dimension = 'plant', city, '') AS city, if(dimension = 'plant', country, '') AS country, attribute, text
    FROM $cleaned_extract UNPIVOT (text FOR attribute IN (
        shift, line_number, region, continent, product_name, product_line, category, packaging_type))
)
SELECT dimension, member, city, country, attribute, count(*) AS value_count,
    first(text ORDER BY row_count DESC, text) AS top_value, max(row_count) AS top_rows,
    sum(row_count)::BIGINT AS total_rows
FROM (SELECT *, count(*) AS row_count FROM offered GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
