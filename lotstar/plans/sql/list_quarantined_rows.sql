SELECT * EXCLUDE (received_at, too_long), count(*) AS copies,
    concat_ws(', ',
        if(length(batch_number) > 80, 'batch_number', NULL),
        if(length(shift) > 20, 'shift', NULL),
        if(length(line_number) > 50, 'line_number', NULL),
        if(length(plant_name) > 255, 'plant_name', NULL),
        if(length(city) > 100, 'city', NULL),
        if(length(country) > 100, 'country', NULL),
        if(length(region) > 100, 'region', NULL),
        if(length(continent) > 100, 'continent', NULL),
        if(length(sku_code) > 50, 'sku_code', NULL),
        if(length(product_name) > 255, 'product_name', NULL),
        if(length(product_line) > 100, 'product_line', NULL),
        if(length(category) > 100, 'category', NULL),
        if(length(packaging_type) > 100, 'packaging_type', NULL)) AS too_long
FROM $cleaned_extract AS cleaned
WHERE cleaned.too_long
GROUP BY ALL
