SELECT file_id,
    CASE WHEN content IS NULL THEN 'missing' WHEN content = '' THEN 'empty' WHEN is_good THEN 'good' ELSE 'bad' END
        AS status,
    if(status = 'good', len(string_split(regexp_replace(body, '"[^"]*"', '', 'g'), chr(10))) - 1, NULL) AS records,
    coalesce(lower(regexp_extract(content, '^\x{FEFF}?([^\r\n]*)(\r?\n|\z)', 1)) =
        'production_date,batch_number,shift,line_number,plant_name,city,country,region,continent,sku_code,'
        || 'product_name,product_line,category,packaging_type,units_produced,units_rejected,quality_test_score,'
        || 'carbon_emissions_kg_co2e,waste_kg,energy_kwh,water_liters', false) AS header_matches,
    if(content <> '', nullif(min(file_id) OVER (PARTITION BY content), file_id), NULL) AS copy_of
FROM $csv_bodies
