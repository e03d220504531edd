WITH totals AS (
    SELECT year,
        CASE WHEN continent IS NULL THEN 'total' WHEN country IS NULL THEN 'continent'
             WHEN region IS NULL THEN 'country' WHEN plant_id IS NULL THEN 'region' ELSE 'plant' END AS level,
        continent, country, region, plant_id, count(*) AS facts, sum(units_produced)::BIGINT AS units_produced,
        sum(COLUMNS('^(carbon|waste|energy|water)_.*'))::DECIMAL(28, 6)
    FROM dw_fact JOIN dw_date USING (date_id) JOIN dw_plant USING (plant_id)
    GROUP BY year, ROLLUP (continent, country, region, plant_id)
)
SELECT totals.*,
    totals.carbon_emissions_kg_co2e::DOUBLE / nullif(company.carbon_emissions_kg_co2e, 0) AS emissions_share
FROM totals JOIN totals AS company ON company.year = totals.year AND company.level = 'total'
