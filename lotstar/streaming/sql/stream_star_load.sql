-- The keys only: ids, and which row supplies the measures, depend on the order of arrival.
SELECT DISTINCT batch_number, plant_name, city, country, sku_code, date_id,
    batch_number NOT IN (SELECT batch_number FROM dw_batch) AS new_batch
FROM $cleaned_extract
ANTI JOIN $flat_star USING (batch_number, plant_name, city, country, sku_code, date_id)
WHERE NOT too_long
