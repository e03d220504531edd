WITH marked AS (
    SELECT units_produced, carbon_emissions_kg_co2e,
        batch_id IN (SELECT batch_id FROM dw_batch WHERE batch_number = 'B-UNKNOWN') AS dw_batch,
        plant_id IN (
            SELECT plant_id FROM dw_plant
            WHERE plant_name = 'Unknown Plant' OR city = 'Unknown City' OR country = 'Unknown Country') AS dw_plant,
        product_id IN (SELECT product_id FROM dw_product WHERE sku_code = 'UNKNOWN_SKU') AS dw_product,
        date_id IN (SELECT date_id FROM dw_date WHERE full_date = DATE '2000-01-01') AS dw_date
    FROM dw_fact
)
SELECT dimension, count(*) FILTER (is_unknown) AS facts,
    sum(if(is_unknown, units_produced, 0)) / nullif(sum(units_produced), 0) AS units_share,
    sum(if(is_unknown, carbon_emissions_kg_co2e, 0))::DOUBLE / nullif(sum(carbon_emissions_kg_co2e), 0)
        AS emissions_share
FROM marked UNPIVOT (is_unknown FOR dimension IN (dw_batch, dw_plant, dw_product, dw_date))
GROUP BY dimension
