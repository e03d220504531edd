-- Every column but the surrogate ids, whose values carry no meaning. The order of the files rides in `received_at`.
WITH raw AS (
    SELECT records.*, {'received_at': received_at, 'file_id': file_id, 'file_name': file_name} AS received_at
    FROM $load_csv_extract AS records JOIN extract_files USING (file_id)
),
cleaned AS (SELECT *, received_at AS load_key FROM $cleaned_rows)
SELECT * EXCLUDE (season, load_key), load_key.file_id, load_key.file_name,
    batch_number NOT IN (SELECT batch_number FROM dw_batch) AS new_batch,
    [plant_name, city, country] NOT IN (SELECT [plant_name, city, country] FROM dw_plant) AS new_plant,
    sku_code NOT IN (SELECT sku_code FROM dw_product) AS new_product
FROM $loaded_facts
ANTI JOIN $flat_star USING (batch_number, plant_name, city, country, sku_code, date_id)
