SELECT batch_number, plant_name, city, country, sku_code, date_id,
    count(*) AS slots, sum(units)::BIGINT AS reported_units,
    (sum(units) - max(units))::BIGINT AS least_units_lost, (sum(units) - min(units))::BIGINT AS most_units_lost
FROM (
    SELECT batch_number, plant_name, city, country, sku_code, date_id, shift, line_number, max(units_produced) AS units
    FROM $cleaned_extract
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
