-- Every column but the surrogate ids, whose values carry no meaning.
SELECT * EXCLUDE (season),
    batch_number NOT IN (SELECT batch_number FROM dw_batch) AS new_batch,
    [plant_name, city, country] NOT IN (SELECT [plant_name, city, country] FROM dw_plant) AS new_plant,
    sku_code NOT IN (SELECT sku_code FROM dw_product) AS new_product
FROM $load_star_schema
ANTI JOIN $flat_star USING (batch_number, plant_name, city, country, sku_code, date_id)
