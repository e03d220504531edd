-- Every column but the surrogate ids, whose values carry no meaning.
WITH batches AS (SELECT * FROM (SELECT DISTINCT * FROM mart_batch) QUALIFY count(*) OVER (PARTITION BY batch_id) = 1),
plants AS (SELECT * FROM (SELECT DISTINCT * FROM mart_plant) QUALIFY count(*) OVER (PARTITION BY plant_id) = 1),
products AS (SELECT * FROM (SELECT DISTINCT * FROM mart_product) QUALIFY count(*) OVER (PARTITION BY product_id) = 1),
dates AS (SELECT * FROM (SELECT DISTINCT * FROM mart_date) QUALIFY count(*) OVER (PARTITION BY date_id) = 1),
joined AS (
    SELECT * FROM mart_fact
    JOIN batches USING (batch_id) JOIN plants USING (plant_id) JOIN products USING (product_id) JOIN dates USING (date_id)
),
valid AS (
    SELECT * FROM joined
    WHERE COLUMNS(*) IS NOT NULL
      AND length(rtrim(COLUMNS('^(shift|season)$'), ' ')) <= 20
      AND length(rtrim(COLUMNS('^(line_number|sku_code)$'), ' ')) <= 50
      AND length(rtrim(batch_number, ' ')) <= 80
      AND length(rtrim(COLUMNS('^(city|country|region|continent|product_line|category|packaging_type)$'), ' ')) <= 100
      AND length(rtrim(COLUMNS('^(plant_name|product_name)$'), ' ')) <= 255
),
stored AS (SELECT * FROM dw_fact JOIN dw_batch USING (batch_id) JOIN dw_plant USING (plant_id) JOIN dw_product USING (product_id))
SELECT batch_number, plant_name, city, country, sku_code, date_id,
    batch_number NOT IN (SELECT batch_number FROM dw_batch) AS new_batch,
    [plant_name, city, country] NOT IN (SELECT [plant_name, city, country] FROM dw_plant) AS new_plant,
    sku_code NOT IN (SELECT sku_code FROM dw_product) AS new_product,
    unnest(min(struct_pack(units_produced, units_rejected, quality_test_score,
        carbon_emissions_kg_co2e, waste_kg, energy_kwh, water_liters))),
    count(*) AS offered_rows
FROM valid ANTI JOIN stored USING (batch_number, plant_name, city, country, sku_code, date_id)
GROUP BY batch_number, plant_name, city, country, sku_code, date_id
