SELECT plant_id, product_line, count(*) AS days, avg(y) AS mean_intensity,
    if(count(*) > 1, regr_slope(y, x), NULL) AS slope_per_year,
    if(count(*) > 1, regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT plant_id, product_line, (full_date - DATE '2023-01-01') / 365.25::DOUBLE AS x,
        1000 * sum(carbon_emissions_kg_co2e)::DOUBLE / sum(units_produced) AS y
    FROM $dated_facts JOIN dw_product USING (product_id)
    WHERE units_produced > 0 AND carbon_emissions_kg_co2e > 0
    GROUP BY ALL
)
GROUP BY ALL
