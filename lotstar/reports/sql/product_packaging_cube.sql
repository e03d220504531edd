SELECT category, product_line, packaging_type, count(DISTINCT batch_id) AS batches,
    sum(units_produced)::BIGINT AS units_produced, sum(waste_kg)::DECIMAL(28, 6) AS waste_kg,
    1000 * sum(waste_kg)::DOUBLE / nullif(sum(units_produced), 0) AS waste_per_1000,
    1000 * sum(carbon_emissions_kg_co2e)::DOUBLE / nullif(sum(units_produced), 0) AS emissions_per_1000
FROM dw_fact JOIN dw_product USING (product_id)
GROUP BY CUBE (category, product_line, packaging_type)
HAVING count(*) > 0
